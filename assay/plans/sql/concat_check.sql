-- Employees whose full_name values differ from first_name, space, last_name of their source rows.
WITH e AS (SELECT DISTINCT s.emp_id, CASE WHEN s.first_name IS NULL AND s.last_name IS NULL THEN NULL WHEN s.first_name IS NULL THEN s.last_name WHEN s.last_name IS NULL THEN s.first_name ELSE s.first_name || ' ' || s.last_name END AS v, 1 AS p FROM staff_source s),
     a AS (SELECT DISTINCT emp_id, full_name AS v, 1 AS p FROM staff_target),
     k AS (SELECT emp_id FROM e INTERSECT SELECT emp_id FROM a),
     m AS (SELECT coalesce(e.emp_id, a.emp_id) AS emp_id, e.p AS ep, a.p AS ap
           FROM e FULL JOIN a ON e.emp_id = a.emp_id AND e.v IS NOT DISTINCT FROM a.v)
SELECT DISTINCT emp_id FROM m WHERE (ep IS NULL OR ap IS NULL) AND emp_id IN (SELECT emp_id FROM k)
