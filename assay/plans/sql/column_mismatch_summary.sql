-- Per compared column, matched employees that disagree; '*' counts ambiguous employees.
WITH s AS (SELECT DISTINCT emp_id, first_name, last_name, salary, dept_code, blood_group, email FROM staff_source),
     t AS (SELECT DISTINCT emp_id, first_name, last_name, salary, dept_code, blood_group, email FROM staff_target),
     sc AS (SELECT emp_id, count(*) AS n FROM s GROUP BY emp_id),
     tc AS (SELECT emp_id, count(*) AS n FROM t GROUP BY emp_id),
     both_keys AS (SELECT sc.emp_id, sc.n AS sn, tc.n AS tn FROM sc JOIN tc ON sc.emp_id IS NOT DISTINCT FROM tc.emp_id),
     pairs AS (
       SELECT b.emp_id,
              s.first_name AS s_first_name, t.first_name AS t_first_name,
              s.last_name AS s_last_name, t.last_name AS t_last_name,
              CAST(s.salary AS VARCHAR) AS s_salary, CAST(t.salary AS VARCHAR) AS t_salary,
              s.dept_code AS s_dept_code, t.dept_code AS t_dept_code,
              s.blood_group AS s_blood_group, t.blood_group AS t_blood_group,
              s.email AS s_email, t.email AS t_email
       FROM both_keys b
       JOIN s ON s.emp_id IS NOT DISTINCT FROM b.emp_id
       JOIN t ON t.emp_id IS NOT DISTINCT FROM b.emp_id
       WHERE b.sn = 1 AND b.tn = 1),
     diffs AS (
       SELECT emp_id, 'first_name' AS column_name, 'differs' AS outcome, s_first_name AS source_value, t_first_name AS target_value FROM pairs WHERE s_first_name IS DISTINCT FROM t_first_name
       UNION ALL SELECT emp_id, 'last_name', 'differs', s_last_name, t_last_name FROM pairs WHERE s_last_name IS DISTINCT FROM t_last_name
       UNION ALL SELECT emp_id, 'salary', 'differs', s_salary, t_salary FROM pairs WHERE s_salary IS DISTINCT FROM t_salary
       UNION ALL SELECT emp_id, 'dept_code', 'differs', s_dept_code, t_dept_code FROM pairs WHERE s_dept_code IS DISTINCT FROM t_dept_code
       UNION ALL SELECT emp_id, 'blood_group', 'differs', s_blood_group, t_blood_group FROM pairs WHERE s_blood_group IS DISTINCT FROM t_blood_group
       UNION ALL SELECT emp_id, 'email', 'differs', s_email, t_email FROM pairs WHERE s_email IS DISTINCT FROM t_email
       UNION ALL SELECT emp_id, '*', 'ambiguous', NULL, NULL FROM both_keys WHERE sn > 1 OR tn > 1)
, cols AS (SELECT * FROM (VALUES ('first_name'), ('last_name'), ('salary'), ('dept_code'), ('blood_group'), ('email'), ('*')) v(column_name))
SELECT cols.column_name, CAST(count(d.emp_id) AS BIGINT) AS mismatches,
       (SELECT CAST(count(*) AS BIGINT) FROM pairs) AS compared_keys
FROM cols LEFT JOIN diffs d ON d.column_name = cols.column_name
GROUP BY cols.column_name
