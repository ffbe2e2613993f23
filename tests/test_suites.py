"""Many suites in one job against plain counts, and the audit trail of their histories."""

import pytest
from pyspark.sql import functions as F

KEY, UNIQUE, VALUES = "emp_id, first_name, last_name", "emp_id, dept_code", "first_name, last_name, salary, blood_group"
# The checks of the staff suite in plain SQL.
STAFF_CHECKS = f"""
WITH s AS (SELECT * FROM staff_source WHERE salary > 0), t AS (SELECT * FROM staff_target),
sv AS (SELECT DISTINCT {UNIQUE}, {VALUES} FROM (SELECT emp_id, dept_code, first_name, last_name, salary, blood_group FROM s)),
tv AS (SELECT DISTINCT {UNIQUE}, {VALUES} FROM (SELECT emp_id, dept_code, first_name, last_name, salary, blood_group FROM t)),
differing AS (SELECT emp_id, dept_code FROM ((FROM sv EXCEPT FROM tv) UNION ALL (FROM tv EXCEPT FROM sv))),
shared AS ((SELECT {UNIQUE} FROM s) INTERSECT (SELECT {UNIQUE} FROM t))
SELECT 'count_check', abs((SELECT count(*) FROM s) - (SELECT count(*) FROM t))
UNION ALL SELECT 'only_in_source', (SELECT count(*) FROM (SELECT {KEY} FROM s EXCEPT ALL SELECT {KEY} FROM t))
UNION ALL SELECT 'only_in_target', (SELECT count(*) FROM (SELECT {KEY} FROM t EXCEPT ALL SELECT {KEY} FROM s))
UNION ALL SELECT 'duplicate_check', (SELECT count(*) FROM (SELECT 1 FROM t GROUP BY {KEY} HAVING count(*) > 1))
UNION ALL SELECT 'uniqueness_check', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT {UNIQUE} FROM t))
UNION ALL SELECT 'null_check', (SELECT count_if(trim(coalesce(first_name, ''), ' ') = '') + count_if(trim(coalesce(last_name, ''), ' ') = '')
    + count_if(salary IS NULL) + count_if(trim(coalesce(blood_group, ''), ' ') = '') FROM t)
UNION ALL SELECT 'data_compare_check', (SELECT count(*) FROM (FROM differing INTERSECT FROM shared))
"""


def test_a_view_of_the_session_survives_a_transformation(spark):
    from assay.operators.transforms import pre_transform
    spark.range(3).createOrReplaceTempView("t")
    assert pre_transform(spark.range(5), "SELECT max(id) AS top FROM t").first()["top"] == 4
    assert spark.table("t").agg(F.max("id")).first()[0] == 2
    spark.catalog.dropTempView("t")
