-- Whole-row bag difference in both directions over the compared columns.
WITH c AS (
  SELECT emp_id, first_name, last_name, salary, dept_code, blood_group, email,
         sum(s) AS n, sum(t) AS m FROM (
    SELECT emp_id, first_name, last_name, salary, dept_code, blood_group, email, 1 AS s, 0 AS t FROM staff_source
    UNION ALL
    SELECT emp_id, first_name, last_name, salary, dept_code, blood_group, email, 0, 1 FROM staff_target)
  GROUP BY ALL)
SELECT emp_id, first_name, last_name, salary, dept_code, blood_group, email,
       CASE WHEN n > m THEN 'source_only' ELSE 'target_only' END AS side,
       CAST(abs(n - m) AS BIGINT) AS copies
FROM c WHERE n <> m
