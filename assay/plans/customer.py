"""Jobs over the customer change feed and its type 2 history.

The feed arrives as files (``file_name``), each extracted at one ``batch_ts``; a
history load takes one row per customer and file. Every public function takes
``(spark, tables_dir)``; the jobs that store a new history write it under the
shared work folder and return it as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions import ntz
from assay.operators import feed as feed_ops
from assay.operators import history as hist
from assay.operators import identity, quality
from assay.operators.history import CUSTOMER
from assay.plans.tables import load
from assay.session import fresh_dir

CHANGE = ["customer_id", "name", "email", "phone", "updated_at"]
AS_OF = "2024-07-01 00:00:00"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "customer_feed")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "customer_history")


def _first_kept(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The first feed file and its kept rows (one per customer)."""
    batch = hist.first_load(_feed(spark, tables_dir))
    return batch, hist.kept_rows(batch, CUSTOMER)


def store_history(history: DataFrame, path: str) -> DataFrame:
    """Write a history to a new location and return it as stored.

    The write fails if ``path`` exists, so a job never overwrites the history it reads.
    """
    history.write.mode("errorifexists").parquet(path)
    return history.sparkSession.read.parquet(path)


def replay_stored(spark: SparkSession, kept: DataFrame, history: DataFrame | None, out_dir: str,
                  spec: hist.HistorySpec = CUSTOMER) -> DataFrame:
    """Apply loads to a history, storing the change plan first and the history second.

    The plan (one row per change) feeds both the new versions and the closes, so it
    is written once under ``out_dir/plan`` instead of being computed twice.
    """
    hist.plan_changes(kept, history, spec).write.mode("errorifexists").parquet(f"{out_dir}/plan")
    changes = spark.read.parquet(f"{out_dir}/plan")
    return store_history(hist.apply_changes(history, changes, spec), f"{out_dir}/history")


# ---------------------------------------------------------------- one load

def scd2_initial_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create a history from the first feed file: one open version per customer."""
    _batch, kept = _first_kept(spark, tables_dir)
    return store_history(hist.initial_load(kept, CUSTOMER),
                         out_dir or fresh_dir(spark, "customer-history-initial"))


def scd2_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open versions of the customer history."""
    return hist.current(_history(spark, tables_dir))


def scd2_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-file customers that are new or differ from every open version."""
    _batch, kept = _first_kept(spark, tables_dir)
    return hist.changes_of_batch(kept, _history(spark, tables_dir), CUSTOMER)


def scd2_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts and closes the first file's load applies."""
    _batch, kept = _first_kept(spark, tables_dir)
    return hist.change_set(kept, _history(spark, tables_dir), CUSTOMER)


def scd2_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the first feed file to the history, store the new history elsewhere and return it."""
    _batch, kept = _first_kept(spark, tables_dir)
    return replay_stored(spark, kept, _history(spark, tables_dir),
                         out_dir or fresh_dir(spark, "customer-history-merged"))


def scd2_load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted, closed and carried by the first file's load."""
    batch, kept = _first_kept(spark, tables_dir)
    return hist.load_metrics(batch, kept, _history(spark, tables_dir), CUSTOMER)


# ---------------------------------------------------------------- many loads

def scd2_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history built from the whole feed, every file one load, in one job."""
    kept = hist.kept_rows(_feed(spark, tables_dir), CUSTOMER)
    return replay_stored(spark, kept, None, out_dir or fresh_dir(spark, "customer-history-replayed"))


def customer_history_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the customer history up to date with every newer feed file; restartable."""
    from assay.plans.refresh import refresh_history
    state = state_dir or fresh_dir(spark, "customer-history-refresh")
    feed = load(spark, tables_dir, "customer_feed", strict=True)
    history = load(spark, tables_dir, "customer_history", strict=True)
    result = refresh_history(spark, history, feed, state)
    return result.history


def late_change_correction(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The customer history with every feed change at the time it happened, however late it came."""
    from assay.plans.table_history import correct_history
    return correct_history(spark, _history(spark, tables_dir), _feed(spark, tables_dir), CUSTOMER,
                           state_dir or fresh_dir(spark, "customer-history-corrected"))


# ---------------------------------------------------------------- history analytics

def scd2_history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose history breaks an invariant, per problem."""
    return hist.integrity(_history(spark, tables_dir), CUSTOMER)


def scd2_as_of_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's version valid on 2024-07-01."""
    return hist.as_of(_history(spark, tables_dir), ntz(AS_OF))


def scd2_as_of_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed change with the history version valid when it happened."""
    return hist.as_of_join(_feed(spark, tables_dir), _history(spark, tables_dir), CUSTOMER, "updated_at",
                           ["customer_id", "file_name", "updated_at", "name"],
                           {"target_name": "history_name", "start_date": "history_start"})


def scd2_history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with back-to-back identical versions merged."""
    return hist.compact(_history(spark, tables_dir), CUSTOMER)


def most_changed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the most versions."""
    return hist.most_versions(_history(spark, tables_dir), 20, CUSTOMER)


def tracked_column_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tracked column changed between consecutive versions."""
    return hist.tracked_change_counts(_history(spark, tables_dir), CUSTOMER)


def approx_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers in the feed, in the history and in both.

    Sketches of two large sides say little about a small overlap, so the keys are
    grouped once, each reduced to one row per task before the shuffle, and all three
    numbers are exact.
    """
    f = _feed(spark, tables_dir).select(F.col("customer_id").alias("k"), F.lit(1).alias("_f"), F.lit(0).alias("_h"))
    h = _history(spark, tables_dir).select(F.col("target_customer_id").alias("k"), F.lit(0).alias("_f"),
                                           F.lit(1).alias("_h"))
    sides = f.unionByName(h).where(F.col("k").isNotNull()).groupBy("k").agg(
        F.max("_f").alias("_f"), F.max("_h").alias("_h"))
    return sides.agg(F.count_if(F.col("_f") == 1).cast("double").alias("feed_keys"),
                     F.count_if(F.col("_h") == 1).cast("double").alias("history_keys"),
                     F.count_if(F.col("_f") + F.col("_h") == 2).cast("double").alias("common_keys"))


# ---------------------------------------------------------------- feed analytics

def feed_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and customer: the row a load keeps and how many rows it was chosen from."""
    kept = hist.keep_latest(_feed(spark, tables_dir), ["file_name", "customer_id"], CUSTOMER,
                            extra=["batch_ts"])
    return kept.select("file_name", "customer_id", "batch_ts", "name", "email", "phone", "updated_at",
                       F.col("rows_in_group").cast("bigint").alias("rows_in_file"))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose change is more than 24 hours older than their file."""
    return feed_ops.late_rows(_feed(spark, tables_dir), "updated_at", "batch_ts", 24,
                              ["customer_id", "file_name", "batch_ts", "updated_at"])


def redelivered_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical changes delivered in more than one file."""
    return feed_ops.redelivered(_feed(spark, tables_dir), CHANGE, "file_name", "batch_ts")


def batch_metric_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose row count or NULL e-mail rate departs from the seven files before them."""
    metrics = feed_ops.file_metrics(_feed(spark, tables_dir), "file_name", "batch_ts", "email")
    flagged = feed_ops.rolling_anomalies(metrics, ["batch_ts", "file_name"], [("row_count", "rows_anomaly"),
                                                               ("null_email_rate", "null_rate_anomaly")])
    return flagged.select("file_name", "batch_ts", "row_count", "null_email_rate", "rows_anomaly",
                          "null_rate_anomaly")


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact NULL counts and estimated distinct counts of every feed column."""
    return quality.approx_column_profile(_feed(spark, tables_dir))


# ---------------------------------------------------------------- identity

def near_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers sharing one e-mail address up to case, spaces and Unicode form."""
    return identity.shared_email_customers(hist.current(_history(spark, tables_dir)),
                                           "target_customer_id", "target_email")


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by shared e-mail or phone, directly or through others."""
    return identity.identity_clusters(_feed(spark, tables_dir), "customer_id", "email", "phone")



def scan_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's Parquet files read as a list of paths, unchanged."""
    from assay.plans.tables import table_path
    from assay.sources.files import read_parquet
    return read_parquet(spark, [table_path(tables_dir, "customer_feed")])


def history_refresh_report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per applied feed file: versions the restartable refresh inserted, closed and carried.

    Runs the refresh (or resumes it in ``state_dir``) and returns its file log, the
    same record a restart uses to skip applied files.
    """
    from assay.plans.refresh import refresh_history
    feed = load(spark, tables_dir, "customer_feed", strict=True)
    history = load(spark, tables_dir, "customer_history", strict=True)
    result = refresh_history(spark, history, feed, state_dir or fresh_dir(spark, "customer-history-refresh"))
    return result.log.select("file_name", "batch_ts", "inserted", "closed", "carried")


def scd2_history_diff(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the first feed file's load changes in the customer history, version by version:
    the stored history before against the merged history it writes."""
    merged = scd2_merge(spark, tables_dir, out_dir)
    return hist.history_diff(_history(spark, tables_dir), merged, CUSTOMER)


def feed_key_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: customers in it, first-time customers, and customers back after
    more than 30 days without a delivery."""
    return feed_ops.key_churn(_feed(spark, tables_dir), "customer_id", "file_name", "batch_ts", 30)


def feed_file_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: how much of it arrived more than a day after the change, to spot
    replayed or delayed extracts."""
    return feed_ops.file_lateness(_feed(spark, tables_dir), "file_name", "updated_at", "batch_ts", 24)


def customer_contact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: customers whose e-mail or phone changed from one version to the next."""
    return hist.keys_changed_per_month(
        _history(spark, tables_dir), {"target_email": "email_customers", "target_phone": "phone_customers"},
        "customers", CUSTOMER)


def history_version_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: customer versions opened and closed, to see how fast the history grows."""
    return hist.versions_per_month(_history(spark, tables_dir))
