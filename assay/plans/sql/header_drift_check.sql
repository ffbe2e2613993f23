-- Landed staff files whose header differs from the expected column list.
WITH h AS (
  SELECT file_name, string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS header
  FROM landing_lines WHERE starts_with(file_name, 'landing/staff/') AND line_no = 1),
e AS (SELECT ['emp_id', 'first_name', 'last_name', 'gender', 'salary', 'dept_code', 'city', 'hire_date'] AS expected)
SELECT file_name,
       list_filter(expected, lambda x: NOT list_contains(header, x)) AS missing,
       list_filter(header, lambda x: NOT list_contains(expected, x)) AS extra,
       len(list_filter(expected, lambda x: NOT list_contains(header, x))) = 0
         AND len(list_filter(header, lambda x: NOT list_contains(expected, x))) = 0 AS reordered
FROM h, e WHERE header <> expected
