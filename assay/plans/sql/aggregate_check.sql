-- Departments whose row count or salary total differs: positive-salary source rows vs all target rows.
WITH c AS (
  SELECT dept_code, sum(sr) AS source_rows, sum(tr) AS target_rows,
         coalesce(sum(ss), 0) AS source_salary, coalesce(sum(ts), 0) AS target_salary FROM (
    SELECT dept_code, 1 AS sr, 0 AS tr, salary AS ss, NULL::BIGINT AS ts FROM staff_source WHERE salary > 0
    UNION ALL SELECT dept_code, 0, 1, NULL, salary FROM staff_target) GROUP BY dept_code)
SELECT dept_code, CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CAST(source_salary AS BIGINT) AS source_salary, CAST(target_salary AS BIGINT) AS target_salary
FROM c WHERE source_rows <> target_rows OR source_salary <> target_salary
