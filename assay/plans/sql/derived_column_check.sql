-- Target rows whose full_name is not first_name, space, last_name (NULL parts left out).
WITH e AS (
  SELECT emp_id, full_name,
         CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
              WHEN first_name IS NULL THEN last_name WHEN last_name IS NULL THEN first_name
              ELSE first_name || ' ' || last_name END AS expected
  FROM staff_target)
SELECT emp_id, expected, full_name AS actual FROM e WHERE expected IS DISTINCT FROM full_name
