"""Edge cases of checks, suites and readers, on small made-up tables."""

import csv
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from assay.functions import split_csv_line, strict_date
from assay.operators.history import HistorySpec, load_batch
from assay.operators.profiling import suggest_constraints
from assay.operators.transforms import check_aggregate
from assay.plans import customer, staff


def test_long_quoted_fields_split_like_python_csv(spark):
    # Made-up lines: a quoted field of a megabyte with commas and doubled quotes.
    long = '"' + 'ab,""c"",' * 110_000 + '"'
    lines = [f"1,{long},x", f"{long}", '"",,""""', 'a"b,c']
    got = [r[0] for r in spark.createDataFrame([(s,) for s in lines], "line STRING")
           .select(split_csv_line(F.col("line"))).collect()]
    csv.field_size_limit(10_000_000)
    assert got[:3] == [next(csv.reader([s])) for s in lines[:3]]


def test_dates_in_any_fixed_width_pattern(spark):
    row = spark.sql("SELECT '31.12.2024' a, '30.02.2024' b, '05 Mar 2024' c, '31.12.2024\n' d")
    got = row.select(strict_date(F.col("a"), "dd.MM.yyyy"), strict_date(F.col("b"), "dd.MM.yyyy"),
                     strict_date(F.col("c"), "dd MMM yyyy"), strict_date(F.col("d"), "dd.MM.yyyy")).first()
    assert [str(v) for v in got] == ["2024-12-31", "None", "2024-03-05", "None"]
    with pytest.raises(ValueError, match="unsupported"):
        strict_date(F.col("a"), "d/M/yy")


def test_totals_keep_their_fractions(spark):
    source = spark.sql("SELECT 'a' g, CAST(10.4 AS DECIMAL(9, 1)) v")
    target = spark.sql("SELECT 'a' g, CAST(10.9 AS DECIMAL(9, 1)) v")
    assert check_aggregate(source, target, ["g"], "v").count() == 1


def test_suggested_uniqueness_tests_uniqueness(spark):
    df = spark.range(100).select(F.when(F.col("id") == 0, 1).otherwise(F.col("id")).alias("k"))
    got = suggest_constraints(df, "t").where("constraint = 'unique'").first()
    assert got["coverage"] == 0.98
    assert df.select(F.expr(got["predicate"]).alias("ok")).where("ok").count() == 98


def test_one_load_of_any_table(spark):
    spec = HistorySpec(keys=("id",), tracked=("city",), carried=(), order_by="seen")
    first = load_batch(spark.sql("SELECT * FROM VALUES (1, 'Rome', 1), (1, 'Oslo', 2), (2, 'Bonn', 1) t(id, city, seen)"),
                       None, spec, datetime(2024, 1, 1))
    after = load_batch(spark.sql("SELECT 1 id, 'Bern' city, 3 seen"), first, spec, datetime(2024, 2, 1))
    assert sorted((r.target_id, r.target_city, r.active_status) for r in after.collect()) == [
        (1, "Bern", "Y"), (1, "Oslo", "N"), (2, "Bonn", "Y")]


def test_type_drift_reads_the_files(spark, tmp_path):
    spark.sql("SELECT 1L emp_id, 2L salary, 'x' email").write.parquet(f"{tmp_path}/staff_source.parquet")
    spark.sql("SELECT 1L emp_id, '2' salary, 'x' mail").write.parquet(f"{tmp_path}/staff_target.parquet")
    got = {tuple(r) for r in staff.type_drift_check(spark, str(tmp_path)).collect()}
    assert got == {("salary", "BIGINT", "STRING"), ("email", "STRING", None), ("mail", None, "STRING")}


def test_first_load_filters_the_scan(spark, sf001):
    plan = customer.scd2_changes(spark, sf001)._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[[^]]*Equal(To|NullSafe)\(file_name", plan)


@pytest.fixture()
def sides(spark, tmp_path):
    rows = "SELECT * FROM VALUES (1, 'a', 5), (2, 'b', 6), (2, 'b', {}) t(id, name, pay)"
    spark.sql(rows.format(6)).write.parquet(f"{tmp_path}/source")
    spark.sql(rows.format(7)).write.parquet(f"{tmp_path}/target")
    return {s: {"type": "parquet", "path": s} for s in ("source", "target")}
