-- The type 2 history of staff per employee and department; every updated_at is one load.
WITH r AS (SELECT DISTINCT * FROM staff_source),
     c AS (SELECT *, row_number() OVER w = 1
                  OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w
                  OR salary IS DISTINCT FROM lag(salary) OVER w OR city IS DISTINCT FROM lag(city) OVER w
                  OR blood_group IS DISTINCT FROM lag(blood_group) OVER w AS opens
           FROM r WINDOW w AS (PARTITION BY emp_id, dept_code ORDER BY updated_at)),
     v AS (SELECT *, lead(updated_at) OVER (PARTITION BY emp_id, dept_code ORDER BY updated_at) AS next FROM c WHERE opens)
SELECT emp_id AS target_emp_id, first_name AS target_first_name, last_name AS target_last_name, gender AS target_gender,
       salary AS target_salary, dept_code AS target_dept_code, city AS target_city, blood_group AS target_blood_group,
       hire_date AS target_hire_date, email AS target_email, updated_at AS target_updated_at, batch_id AS target_batch_id,
       hash_key AS target_hash_key, CASE WHEN next IS NULL THEN 'Y' ELSE 'N' END AS active_status,
       updated_at AS start_date, coalesce(next, TIMESTAMP '9999-12-31 00:00:00') AS end_date
FROM v
