-- Target rows whose non-NULL dept_code is not in the department lookup.
SELECT emp_id, dept_code FROM staff_target t
WHERE dept_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dept_lookup d WHERE d.dept_code = t.dept_code)
