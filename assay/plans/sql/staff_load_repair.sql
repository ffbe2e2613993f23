-- Deletes and inserts after which staff_target holds exactly what the load rules demand.
WITH g AS (SELECT source_value, arg_min(target_value, mapping_id) AS gender_code
           FROM code_mappings WHERE mapping_name = 'gender' GROUP BY source_value),
     e AS (SELECT emp_id, first_name, last_name,
                  CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL THEN concat_ws(' ', first_name, last_name) END AS full_name,
                  gender_code, salary, s.dept_code, dept_name, city AS work_city, blood_group,
                  CASE WHEN regexp_full_match(hire_date, '\d{2}/\d{2}/\d{4}') AND TRY_CAST(substr(hire_date, 7, 4) AS INT) >= 1
                       THEN CAST(try_strptime(hire_date, '%d/%m/%Y') AS DATE) END AS hire_dt, email
           FROM staff_source s LEFT JOIN dept_lookup d ON d.dept_code = s.dept_code LEFT JOIN g ON g.source_value = s.gender
           WHERE salary > 0),
     b AS (SELECT *, 1 AS n FROM e UNION ALL
           SELECT emp_id, first_name, last_name, full_name, gender_code, salary, dept_code, dept_name, work_city, blood_group,
                  hire_dt, email, -1 FROM staff_target),
     d AS (SELECT * EXCLUDE (n), sum(n) AS n FROM b GROUP BY ALL)
SELECT * EXCLUDE (n), CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS action, CAST(abs(n) AS BIGINT) AS copies
FROM d WHERE n <> 0
