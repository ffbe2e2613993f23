-- Per customer and problem, how often the history breaks an invariant.
WITH c AS (SELECT *, count(*) AS copies FROM customer_history GROUP BY ALL),
w AS (SELECT *, lag(end_date) OVER (PARTITION BY target_customer_id ORDER BY start_date, end_date) AS prev_end FROM c),
k AS (SELECT target_customer_id,
             sum(copies - 1) AS repeated,
             count_if(active_status = 'Y') AS open_rows,
             count_if((active_status = 'Y' AND end_date <> TIMESTAMP '9999-12-31 00:00:00')
                      OR (active_status = 'N' AND end_date = TIMESTAMP '9999-12-31 00:00:00')) AS bad_end,
             count_if(end_date <= start_date) AS bad_interval,
             count_if(prev_end < start_date) AS gap,
             count_if(prev_end > start_date) AS overlap
      FROM w GROUP BY target_customer_id),
p AS (
  SELECT target_customer_id, 'repeated' AS problem, repeated AS occurrences FROM k
  UNION ALL SELECT target_customer_id, 'several_open', CASE WHEN open_rows > 1 THEN open_rows ELSE 0 END FROM k
  UNION ALL SELECT target_customer_id, 'no_open', CASE WHEN open_rows = 0 THEN 1 ELSE 0 END FROM k
  UNION ALL SELECT target_customer_id, 'bad_end', bad_end FROM k
  UNION ALL SELECT target_customer_id, 'bad_interval', bad_interval FROM k
  UNION ALL SELECT target_customer_id, 'gap', gap FROM k
  UNION ALL SELECT target_customer_id, 'overlap', overlap FROM k)
SELECT target_customer_id, problem, CAST(occurrences AS BIGINT) AS occurrences FROM p WHERE occurrences > 0
