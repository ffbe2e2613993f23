-- Employees whose gender_code values differ from their source genders recoded; unmapped flags.
WITH g AS (SELECT source_value, target_value FROM code_mappings WHERE mapping_name = 'gender'),
     e AS (SELECT DISTINCT s.emp_id, g.target_value AS v, 1 AS p FROM staff_source s LEFT JOIN g ON g.source_value = s.gender),
     a AS (SELECT DISTINCT emp_id, gender_code AS v, 1 AS p FROM staff_target),
     k AS (SELECT emp_id FROM e INTERSECT SELECT emp_id FROM a),
     u AS (SELECT s.emp_id, bool_or(s.gender IS NOT NULL AND g.source_value IS NULL) AS unmapped
           FROM staff_source s LEFT JOIN g ON g.source_value = s.gender GROUP BY s.emp_id),
     m AS (SELECT coalesce(e.emp_id, a.emp_id) AS emp_id, e.p AS ep, a.p AS ap
           FROM e FULL JOIN a ON e.emp_id = a.emp_id AND e.v IS NOT DISTINCT FROM a.v)
SELECT DISTINCT m.emp_id, u.unmapped FROM m JOIN u ON u.emp_id = m.emp_id
WHERE (ep IS NULL OR ap IS NULL) AND m.emp_id IN (SELECT emp_id FROM k)
