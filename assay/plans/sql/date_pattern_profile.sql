-- Hire dates that fit each date pattern, and those that fit only that one.
WITH patterns(pattern, shape, iso) AS (VALUES
       ('dd/MM/yyyy', '^(\d{2})/(\d{2})/(\d{4})$', '\3-\2-\1'), ('MM/dd/yyyy', '^(\d{2})/(\d{2})/(\d{4})$', '\3-\1-\2'),
       ('yyyy-MM-dd', '^(\d{4})-(\d{2})-(\d{2})$', '\1-\2-\3'), ('yyyy/MM/dd', '^(\d{4})/(\d{2})/(\d{2})$', '\1-\2-\3'),
       ('dd-MM-yyyy', '^(\d{2})-(\d{2})-(\d{4})$', '\3-\2-\1'), ('dd.MM.yyyy', '^(\d{2})\.(\d{2})\.(\d{4})$', '\3-\2-\1'),
       ('yyyyMMdd', '^(\d{4})(\d{2})(\d{2})$', '\1-\2-\3')),
     r AS (SELECT row_number() OVER () AS id, hire_date FROM staff_source WHERE hire_date IS NOT NULL),
     d AS (SELECT id, pattern, regexp_replace(hire_date, shape, iso) AS day FROM r JOIN patterns ON regexp_matches(hire_date, shape)),
     f AS (SELECT id, pattern, count(*) OVER (PARTITION BY id) AS n FROM d
           WHERE TRY_CAST(day AS DATE) IS NOT NULL AND day NOT LIKE '0000%')
SELECT pattern, count(id) AS matching, count(CASE WHEN n = 1 THEN 1 END) AS only_this
FROM patterns LEFT JOIN f USING (pattern) GROUP BY pattern
UNION ALL
SELECT 'none', count(*), count(*) FROM r WHERE id NOT IN (SELECT id FROM f)
