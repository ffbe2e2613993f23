"""Operators on small rows built by the tests, including NULLs, blanks, repeats and nesting."""

from collections import Counter

from pyspark.sql import functions as F

from assay.operators import reconcile

SCHEMA = "k BIGINT, a STRING, b BIGINT"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bag_difference_with_null_keys_and_repeats(spark):
    src = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (None, None, 2), (2, "y", 3)], SCHEMA)
    tgt = spark.createDataFrame([(1, "x", 9), (None, None, 5), (None, None, 6), (3, "z", 1)], SCHEMA)
    assert rows(reconcile.only_in_source(src, tgt, ["k", "a"])) == Counter({(1, "x"): 1, (2, "y"): 1})
    assert rows(reconcile.only_in_target(src, tgt, ["k", "a"])) == Counter({(None, None): 1, (3, "z"): 1})
    c = reconcile.count_check(src, tgt).first()
    assert (c["status"], c["failed_count"], c["source_count"], c["target_count"]) == ("PASS", 0, 4, 4)


def test_data_compare_reports_cells_and_ambiguous_keys(spark):
    src = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "p", 1), (3, "q", 1), (4, "s", 1)], SCHEMA)
    tgt = spark.createDataFrame([(1, "X", 1), (2, None, 7), (3, "p", 1), (5, "t", 1)], SCHEMA)
    got = rows(reconcile.data_compare(src, tgt, ["k"], ["a", "b"]))
    assert got == Counter({(1, "a", "differs", "x", "X"): 1, (2, "b", "differs", "2", "7"): 1,
                           (3, "*", "ambiguous", None, None): 1})
    summary = {r["column_name"]: (r["mismatches"], r["compared_keys"])
               for r in reconcile.column_mismatch_summary(src, tgt, ["k"], ["a", "b"]).collect()}
    assert summary == {"a": (1, 2), "b": (1, 2), "*": (1, 2)}


def test_key_status_and_full_rows(spark):
    src = spark.createDataFrame([(1, "x", 1), (2, "y", 1), (2, "y", 1)], SCHEMA)
    tgt = spark.createDataFrame([(1, "x", 1), (3, "z", 1)], SCHEMA)
    status = {r["k"]: r["status"] for r in reconcile.key_status_summary(src, tgt, ["k"]).collect()}
    assert status == {1: "matched", 2: "only_source", 3: "only_target"}
    full = rows(reconcile.full_row_reconcile(src, tgt, ["k", "a", "b"]))
    assert full == Counter({(2, "y", 1, "source_only", 2): 1, (3, "z", 1, "target_only", 1): 1})


def test_failure_sample_orders_nulls_first_and_keeps_repeats(spark):
    df = spark.createDataFrame([(3, "c", 0), (None, "n", 0), (1, "a", 0), (1, "a", 0), (2, "b", 0)], SCHEMA)
    r = reconcile.failure_sample("demo", df, ["k", "a"], 4).first()
    assert r["failed_count"] == 5
    assert r["sample"] == '[{"k":null,"a":"n"},{"k":1,"a":"a"},{"k":1,"a":"a"},{"k":2,"a":"b"}]'
    empty = reconcile.failure_sample("demo", df.where(F.lit(False)), ["k"], 4).first()
    assert (empty["failed_count"], empty["sample"]) == (0, "[]")
