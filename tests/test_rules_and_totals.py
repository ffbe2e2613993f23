"""Rules over groups of rows, and totals compared within a tolerance."""

import random

from pyspark.sql import functions as F
from assay.operators.transforms import check_aggregate
from assay.plans.summaries import Summary, refresh_summary
from assay.plans.tables import load


def rules_of(spark, table, predicates):
    return spark.createDataFrame([(i, table, f"r{i}", p, "warn") for i, p in enumerate(predicates)],
                                 "rule_id INT, table_name STRING, rule_name STRING, predicate STRING, severity STRING")


def test_totals_in_another_order_are_equal(spark):
    rng = random.Random(3)
    rows = [(i % 5, rng.choice([1e12, 1e-3, -1e9]) * rng.random()) for i in range(5000)]
    one, other = (spark.createDataFrame(r, "g INT, x DOUBLE").repartition(n) for r, n in [(rows, 2), (rows[::-1], 7)])
    assert check_aggregate(one, other, ["g"], "x", tolerance=1e-9).count() == 0
    changed = other.withColumn("x", F.when(F.col("g") == 1, F.col("x") * 1.1).otherwise(F.col("x")))
    assert [r["g"] for r in check_aggregate(one, changed, ["g"], "x", tolerance=1e-9).collect()] == [1]


def test_a_summary_is_refreshed_once(spark, tmp_path):
    what = Summary(("g",), "x", "n", "total")
    rows = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, 0.3), (2, None), (None, 5.0), (3, 1.0)], "g INT, x DOUBLE")
    stored = spark.createDataFrame([(1, 3, 0.3 + 0.2 + 0.1), (2, 1, 0.0), (3, 2, 1.0), (4, 1, 2.0)], "g INT, n BIGINT, total DOUBLE")
    first = refresh_summary(rows, stored, what, str(tmp_path / "one"), 1e-9)
    assert sorted(map(tuple, first.collect()), key=str) == [(3, 2, 1, 1.0, 1.0), (4, 1, 0, 2.0, 0.0), (None, 0, 1, 0.0, 5.0)]
    new = spark.read.parquet(str(tmp_path / "one" / "summary"))
    assert refresh_summary(rows, new, what, str(tmp_path / "two"), 1e-9).count() == 0 and new.count() == 4
