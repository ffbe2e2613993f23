-- Employees whose target row count differs from their positive-salary source rows.
WITH c AS (
  SELECT emp_id, sum(e) AS expected_count, sum(a) AS actual_count FROM (
    SELECT emp_id, CASE WHEN salary > 0 THEN 1 ELSE 0 END AS e, 0 AS a FROM staff_source
    UNION ALL SELECT emp_id, 0, 1 FROM staff_target) GROUP BY emp_id)
SELECT emp_id, CAST(expected_count AS BIGINT) AS expected_count, CAST(actual_count AS BIGINT) AS actual_count
FROM c WHERE expected_count <> actual_count
