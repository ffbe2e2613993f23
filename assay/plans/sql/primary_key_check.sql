-- (emp_id, dept_code) tuples of the target with a NULL part or in several rows.
SELECT emp_id, dept_code, count(*) AS occurrences,
       CASE WHEN emp_id IS NULL OR dept_code IS NULL THEN 'null_part' ELSE 'repeated' END AS reason
FROM staff_target GROUP BY emp_id, dept_code
HAVING emp_id IS NULL OR dept_code IS NULL OR count(*) > 1
