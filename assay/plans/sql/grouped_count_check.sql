-- Row counts per dept_code on both sides, their difference and a verdict.
WITH c AS (
  SELECT dept_code, sum(s) AS source_rows, sum(t) AS target_rows FROM (
    SELECT dept_code, 1 AS s, 0 AS t FROM staff_source
    UNION ALL SELECT dept_code, 0, 1 FROM staff_target) GROUP BY dept_code)
SELECT dept_code, CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CAST(target_rows - source_rows AS BIGINT) AS difference,
       CASE WHEN target_rows = source_rows THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
