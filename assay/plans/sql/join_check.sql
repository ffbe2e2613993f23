-- Employees whose dept_name values differ from the lookup names of their source departments.
WITH e AS (SELECT DISTINCT s.emp_id, d.dept_name AS v, 1 AS p FROM staff_source s LEFT JOIN dept_lookup d ON d.dept_code = s.dept_code),
     a AS (SELECT DISTINCT emp_id, dept_name AS v, 1 AS p FROM staff_target),
     k AS (SELECT emp_id FROM e INTERSECT SELECT emp_id FROM a),
     m AS (SELECT coalesce(e.emp_id, a.emp_id) AS emp_id, e.p AS ep, a.p AS ap
           FROM e FULL JOIN a ON e.emp_id = a.emp_id AND e.v IS NOT DISTINCT FROM a.v)
SELECT DISTINCT emp_id FROM m WHERE (ep IS NULL OR ap IS NULL) AND emp_id IN (SELECT emp_id FROM k)
