-- Source employees whose latest load is missing or older than their latest change.
WITH s AS (SELECT emp_id, max(updated_at) AS latest_source FROM staff_source GROUP BY emp_id),
     t AS (SELECT emp_id, max(loaded_at) AS latest_target FROM staff_target GROUP BY emp_id)
SELECT s.emp_id, s.latest_source, t.latest_target
FROM s LEFT JOIN t ON s.emp_id IS NOT DISTINCT FROM t.emp_id
WHERE t.latest_target IS NULL OR t.latest_target < s.latest_source
