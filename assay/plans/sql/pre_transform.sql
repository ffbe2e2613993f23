-- Target cities trimmed of spaces and upper-cased, NULL cities left out.
SELECT emp_id, upper(trim(work_city, ' ')) AS city FROM staff_target WHERE work_city IS NOT NULL
