"""Analytics over a change feed delivered as files: lateness, redelivery, file metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.functions import is_blank


def late_rows(feed: DataFrame, change_time: str, file_time: str, max_hours: int,
              keep: Sequence[str]) -> DataFrame:
    """Rows whose change happened more than ``max_hours`` before their file was extracted.

    ``lag_hours`` is the delay in whole hours, rounded down.
    """
    limit = F.col(file_time) - F.make_dt_interval(hours=F.lit(max_hours))
    lag = F.timestamp_diff("HOUR", F.col(change_time), F.col(file_time))
    return feed.where(F.col(change_time) < limit).select(*keep, lag.cast("bigint").alias("lag_hours"))


def redelivered(feed: DataFrame, change: Sequence[str], file_column: str,
                file_time: str) -> DataFrame:
    """Identical changes found in more than one file.

    Two aggregations, both partial-aggregated: first per change and file, then
    per change (files, copies and the first file by extraction time).
    """
    per_file = feed.groupBy(*change, file_column).agg(
        F.count("*").alias("_copies"), F.min(file_time).alias("_t"))
    per_change = per_file.groupBy(*change).agg(
        F.count("*").cast("bigint").alias("files"), F.sum("_copies").cast("bigint").alias("copies"),
        F.min(F.struct("_t", file_column)).alias("_first"))
    return (per_change.where(F.col("files") > 1)
            .select(*change, "files", "copies", F.col(f"_first.{file_column}").alias("first_file")))


def file_metrics(feed: DataFrame, file_column: str, file_time: str, null_column: str) -> DataFrame:
    """Per file: its extraction time, row count and the share of NULLs in ``null_column``."""
    return feed.groupBy(file_column).agg(
        F.min(file_time).alias(file_time), F.count("*").cast("bigint").alias("row_count"),
        (F.count_if(F.col(null_column).isNull()) / F.count("*")).cast("double").alias("null_email_rate"))


def rolling_anomalies(metrics: DataFrame, order_by: Sequence[str], measures: Sequence[tuple[str, str]],
                      window: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Flag rows whose measure departs from the mean of the ``window`` rows before them
    by more than ``sigmas`` population standard deviations (any departure when the
    deviation is 0). The first ``window`` rows are never flagged.

    ``metrics`` holds one row per file, so the unpartitioned window sorts the
    file list (bounded by the number of files, not by data volume).
    """
    w = Window.orderBy(*order_by).rowsBetween(-window, -1)
    cols = []
    for measure, flag in measures:
        m = F.avg(measure).over(w)
        sd = F.stddev_pop(measure).over(w)
        n = F.count(measure).over(w)
        dev = F.abs(F.col(measure) - m)
        least, most = F.min(measure).over(w), F.max(measure).over(w)
        cols.append(F.when(n < window, F.lit(False))
                    .when(least == most, F.col(measure) != least)  # a mean of equal values is rounded
                    .otherwise(dev > F.lit(sigmas) * sd).alias(flag))
    return metrics.select("*", *cols)


def completeness_by_file(feed: DataFrame, file_column: str, key: str) -> DataFrame:
    """Per file: rows, NULL names and e-mails, NULL or blank phones, distinct keys."""
    return feed.groupBy(file_column).agg(
        F.count("*").cast("bigint").alias("row_count"),
        F.count_if(F.col("name").isNull()).cast("bigint").alias("null_names"),
        F.count_if(F.col("email").isNull()).cast("bigint").alias("null_emails"),
        F.count_if(F.col("phone").isNull() | F.coalesce(is_blank(F.col("phone")), F.lit(False)))
        .cast("bigint").alias("blank_phones"),
        F.count_distinct(key).cast("bigint").alias("customers"))


def key_churn(feed: DataFrame, key: str, file_column: str, file_time: str, gap_days: int) -> DataFrame:
    """Per file: keys delivered for the first time, and keys returning after more than
    ``gap_days`` without a delivery.

    Rows are first reduced to one per key and file (partial-aggregated), so a key's
    window holds one row per file it appears in, however many rows it has.
    """
    seen = feed.groupBy(key, file_column).agg(F.min(file_time).alias("_t"))
    w = Window.partitionBy(key).orderBy("_t", file_column)
    prev = F.lag("_t").over(w)
    marked = seen.select(
        file_column, "_t",
        prev.isNull().alias("_new"),
        (prev.isNotNull() & (prev < F.col("_t") - F.make_dt_interval(days=F.lit(gap_days)))).alias("_back"))
    files = feed.groupBy(file_column).agg(F.min(file_time).alias(file_time))
    counts = marked.groupBy(file_column).agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count_if("_new").cast("bigint").alias("new_customers"),
        F.count_if("_back").cast("bigint").alias("returning_customers"))
    return files.join(counts, file_column).select(file_column, file_time, "customers", "new_customers",
                                                  "returning_customers")


def file_lateness(feed: DataFrame, file_column: str, change_time: str, file_time: str,
                  max_hours: int) -> DataFrame:
    """Per file: rows, rows changed more than ``max_hours`` before extraction, their share,
    the oldest change and the largest delay in whole hours (one partial-aggregated pass)."""
    lag = F.timestamp_diff("HOUR", F.col(change_time), F.col(file_time))
    late = F.col(change_time) < F.col(file_time) - F.make_dt_interval(hours=F.lit(max_hours))
    per_file = feed.groupBy(file_column).agg(
        F.min(file_time).alias(file_time), F.count("*").cast("bigint").alias("row_count"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.min(change_time).alias("oldest_change"), F.max(lag).cast("bigint").alias("max_lag_hours"))
    return per_file.select(file_column, file_time, "row_count", "late_rows",
                           (F.col("late_rows") / F.col("row_count")).cast("double").alias("late_share"),
                           "oldest_change", "max_lag_hours")
