-- Employees whose expected routes differ from the tables that hold them.
WITH k AS (
  SELECT emp_id, max(et) AS et, max(er) AS er, max(xt) AS xt, max(xr) AS xr FROM (
    SELECT emp_id, CASE WHEN salary > 0 THEN 1 ELSE 0 END AS et, CASE WHEN salary > 0 THEN 0 ELSE 1 END AS er, 0 AS xt, 0 AS xr FROM staff_source
    UNION ALL SELECT emp_id, 0, 0, 1, 0 FROM staff_target
    UNION ALL SELECT emp_id, 0, 0, 0, 1 FROM staff_rejects) GROUP BY emp_id),
s AS (SELECT emp_id,
             concat_ws(',', CASE WHEN er = 1 THEN 'rejects' END, CASE WHEN et = 1 THEN 'target' END) AS expected,
             concat_ws(',', CASE WHEN xr = 1 THEN 'rejects' END, CASE WHEN xt = 1 THEN 'target' END) AS actual
      FROM k)
SELECT emp_id, expected, actual FROM s WHERE expected <> actual
