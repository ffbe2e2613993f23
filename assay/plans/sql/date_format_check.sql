-- Extract rows whose non-NULL hire_date is not a real dd/MM/yyyy date.
SELECT emp_id, hire_date FROM staff_source
WHERE hire_date IS NOT NULL
  AND NOT (regexp_full_match(hire_date, '\d{2}/\d{2}/\d{4}')
           AND try_strptime(hire_date, '%d/%m/%Y') IS NOT NULL
           AND TRY_CAST(substr(hire_date, 7, 4) AS INT) >= 1)
