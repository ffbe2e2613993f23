"""Type 2 histories from what was said about each key, in whatever order it was said.

A *statement* gives a key's values from a time on. In time order, a statement opens a
version when it is its key's first or differs from the one just before; the version lasts
until the next one starts. Unchanged statements open nothing but still count: one that
arrives late between two equal ones splits their version. So the history follows from the
set of statements alone, not from the order or the number of their deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.functions import all_same, open_end
from assay.operators.history import HistorySpec

# A key with more statements than this, and more than one in HOT_SHARE of all, is put in
# order by many tasks, each with one period of its time.
HOT_STATEMENTS = 10_000
HOT_SHARE = 100_000
PERIOD = "hour"


def one_per_time(rows: DataFrame, spec: HistorySpec, time_column: str, least_carried: bool = False) -> DataFrame:
    """The statements that count: of a key's rows at one time, that with the greatest tracked values.

    NULL sorts lowest. Of equal ones the greatest carried values are taken, or the least.
    Returns the key columns, ``_at``, and the structs ``_tracked`` and ``_carried``.
    """
    some = lambda names: F.struct(*[F.col(c) for c in names]) if names else F.struct(F.lit(0).alias("none"))
    stated = rows.select(*spec.keys, F.col(time_column).alias("_at"), some(spec.tracked).alias("_tracked"),
                         some(spec.carried).alias("_carried")).where(F.col("_at").isNotNull())
    return strongest(stated, spec.keys, least_carried)


def strongest(stated: DataFrame, keys: Sequence[str], least_carried: bool = False) -> DataFrame:
    """The same choice among statements, such as those of several runs."""
    if least_carried:
        stated = stated.groupBy(*keys, "_at", "_tracked").agg(F.min("_carried").alias("_carried"))
    best = stated.groupBy(*keys, "_at").agg(F.max(F.struct("_tracked", "_carried")).alias("_best"))
    return best.select(*keys, "_at", "_best.*")


def _hot_keys(statements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """At most ``HOT_SHARE`` keys, since each has more than that share of all statements."""
    limit = max(HOT_STATEMENTS, statements.count() // HOT_SHARE)
    counts = statements.groupBy(*keys).agg(F.count("*").alias("_n"))
    return counts.where(F.col("_n") > limit).select(*[F.col(k).alias(f"_hot_{k}") for k in keys])


def _beside(rows: DataFrame, keys: Sequence[str], value: Column, later: bool) -> DataFrame:
    """Add ``_beside``: ``value`` of the key's row just before in time, or just after.

    Without a column ``_period`` this is one window per key. Within a period this is a window. The outermost row of each period is taken from a
    table with one row per key and period, which gives it the value from the next period.
    """
    towards = F.lead if later else F.lag
    if "_period" not in rows.columns:
        return rows.select("*", towards(value).over(Window.partitionBy(*keys).orderBy("_at")).alias("_beside"))
    outermost, nearest = (F.max_by, F.min_by) if later else (F.min_by, F.max_by)
    named = rows.columns
    by_period = Window.partitionBy(*keys, "_period").orderBy("_at")
    inner = rows.select("*", towards(F.struct(value.alias("value"))).over(by_period).alias("_found"))
    inner = inner.where(F.col("_found").isNotNull()).select(*named, F.col("_found.value").alias("_beside"))
    edges = rows.groupBy(*keys, "_period").agg(
        outermost(F.struct(*[F.col(c) for c in named if c not in (*keys, "_period")]), F.col("_at")).alias("_row"),
        nearest(F.struct(value.alias("value")), F.col("_at")).alias("_near"))
    across = Window.partitionBy(*keys).orderBy("_period")
    outer = edges.select(*keys, "_period", "_row.*", towards("_near").over(across)["value"].alias("_beside"))
    return inner.unionByName(outer.select(*named, "_beside"))


def versions_of(statements: DataFrame, spec: HistorySpec) -> DataFrame:
    """The whole type 2 history that the statements (see :func:`one_per_time`) amount to.

    Each key gets one open version, and its versions meet without gap or overlap.
    """
    hot = _hot_keys(statements, spec.keys)
    if hot.isEmpty():
        return _versions(statements, spec)
    same_key = all_same((statements[k], hot[f"_hot_{k}"]) for k in spec.keys)
    others = statements.join(F.broadcast(hot), same_key, "left_anti")
    split = statements.join(F.broadcast(hot), same_key, "left_semi").withColumn("_period", F.date_trunc(PERIOD, "_at"))
    return _versions(others, spec).unionByName(_versions(split, spec))


def _versions(placed: DataFrame, spec: HistorySpec) -> DataFrame:
    # The value is a struct, so a first statement (NULL) differs from one whose values are all NULL.
    opening = (_beside(placed, spec.keys, F.col("_tracked"), later=False)
               .where(F.col("_beside").isNull() | ~F.col("_beside").eqNullSafe(F.col("_tracked"))).drop("_beside"))
    ended = _beside(opening, spec.keys, F.col("_at"), later=True)
    return ended.select(
        *[F.col(k).alias(spec.h(k)) for k in spec.keys],
        *[F.col(f"_tracked.{c}").alias(spec.h(c)) for c in spec.tracked],
        *[F.col(f"_carried.{c}").alias(spec.h(c)) for c in spec.carried],
        F.when(F.col("_beside").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("active_status"),
        F.col("_at").cast("timestamp_ntz").alias("start_date"),
        F.coalesce(F.col("_beside").cast("timestamp_ntz"), open_end()).alias("end_date"))


def stated_by(history: DataFrame, spec: HistorySpec, time_column: str) -> DataFrame:
    """What a stored history says: each version's values, at its start."""
    return history.select(*[F.col(spec.h(c)).alias(c) for c in spec.value_columns if c != time_column],
                          F.col("start_date").alias(time_column))
