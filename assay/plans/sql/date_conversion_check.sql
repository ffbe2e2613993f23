-- Employees whose hire_dt values differ from their hire_date text read as dd/MM/yyyy.
WITH e AS (SELECT DISTINCT s.emp_id, CASE WHEN regexp_full_match(s.hire_date, '\d{2}/\d{2}/\d{4}') AND TRY_CAST(substr(s.hire_date, 7, 4) AS INT) >= 1 THEN CAST(try_strptime(s.hire_date, '%d/%m/%Y') AS DATE) END AS v, 1 AS p FROM staff_source s),
     a AS (SELECT DISTINCT emp_id, hire_dt AS v, 1 AS p FROM staff_target),
     k AS (SELECT emp_id FROM e INTERSECT SELECT emp_id FROM a),
     m AS (SELECT coalesce(e.emp_id, a.emp_id) AS emp_id, e.p AS ep, a.p AS ap
           FROM e FULL JOIN a ON e.emp_id = a.emp_id AND e.v IS NOT DISTINCT FROM a.v)
SELECT DISTINCT emp_id FROM m WHERE (ep IS NULL OR ap IS NULL) AND emp_id IN (SELECT emp_id FROM k)
