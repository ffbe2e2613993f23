-- The target without its audit columns.
SELECT emp_id, first_name, last_name, full_name, gender_code, salary, dept_code, dept_name,
       work_city, blood_group, hire_dt, email, loaded_at
FROM staff_target
