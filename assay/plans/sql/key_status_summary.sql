-- Row counts per emp_id on both sides with a status.
WITH k AS (
  SELECT emp_id, sum(s) AS source_rows, sum(t) AS target_rows FROM (
    SELECT emp_id, 1 AS s, 0 AS t FROM staff_source
    UNION ALL SELECT emp_id, 0, 1 FROM staff_target) GROUP BY emp_id)
SELECT emp_id, CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CASE WHEN target_rows = 0 THEN 'only_source' WHEN source_rows = 0 THEN 'only_target'
            WHEN source_rows = 1 AND target_rows = 1 THEN 'matched' ELSE 'repeated' END AS status
FROM k
