"""Structured Streaming jobs over a feed of landed files.

Each job reads a folder as a file stream with a declared schema, so a new file is
picked up once, and does its work per micro-batch in ``foreachBatch``. Every batch
writes idempotently (a replayed batch overwrites exactly what its first attempt
wrote, or is recognised as applied), and the stream's checkpoint records which
files are done; together they give exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assay.functions import all_same
from assay.operators.feed import completeness_by_file
from assay.operators.history import CUSTOMER, HistorySpec
from assay.plans.landing import ACCEPTED_SCHEMA, FILES_SCHEMA, LINES_SCHEMA, _committed, ingest_lines
from assay.plans.refresh import refresh_history, stored_history
from assay.session import path_exists


@dataclass
class StreamSettings:
    """Where a stream keeps its progress and how much it takes per micro-batch."""

    checkpoint: str
    max_files_per_trigger: int = 16
    available_now: bool = True


def file_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                max_files: int = 16, **options: str) -> DataFrame:
    """A stream of the files landing in ``folder``, read with a declared schema."""
    reader = (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files)
              .option("recursiveFileLookup", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def _run(stream: DataFrame, handler, settings: StreamSettings, name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).option("checkpointLocation", settings.checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- history load

def history_stream_load(spark: SparkSession, feed_folder: str, feed_schema: str, history: DataFrame,
                        state_dir: str, settings: StreamSettings,
                        spec: HistorySpec = CUSTOMER) -> StreamingQuery:
    """Keep a type 2 history current as feed files arrive, one load per file.

    Each micro-batch is applied by :func:`assay.plans.refresh.refresh_history`:
    files already in its log are skipped (a replayed batch changes nothing), new
    ones are loaded in load-time order, and the log append publishes what they change.
    The whole history is :func:`current_history`.
    """
    latest_start = history.agg(F.max("start_date")).collect()[0][0]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            refresh_history(batch.sparkSession, history, batch, state_dir, spec,
                            files_per_step=1 << 20, after=latest_start)
        finally:
            batch.unpersist()
    return _run(file_stream(spark, feed_folder, feed_schema, max_files=settings.max_files_per_trigger),
                apply, settings, "history_stream_load")


def current_history(spark: SparkSession, state_dir: str, initial: DataFrame) -> DataFrame:
    """The history as last published (``initial`` before any file is applied)."""
    return stored_history(spark, state_dir, initial)


# ---------------------------------------------------------------- feed quality

def feed_quality_stream(spark: SparkSession, feed_folder: str, feed_schema: str, metrics_dir: str,
                        settings: StreamSettings) -> StreamingQuery:
    """Completeness metrics per feed file, appended once per file to a metrics table.

    A file is read whole within one micro-batch, so its metrics are final when the
    batch ends. A batch writes its own partition (``batch_id=n``) with overwrite,
    so replaying a batch after a stop rewrites the same rows instead of adding more.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        metrics = completeness_by_file(batch, "file_name", "customer_id")
        (metrics.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(metrics_dir))
    return _run(file_stream(spark, feed_folder, feed_schema, max_files=settings.max_files_per_trigger),
                apply, settings, "feed_quality_stream")


METRICS_SCHEMA = ("file_name STRING, row_count BIGINT, null_names BIGINT, null_emails BIGINT, "
                  "blank_phones BIGINT, customers BIGINT")


def feed_quality_table(spark: SparkSession, metrics_dir: str) -> DataFrame:
    if not path_exists(spark, metrics_dir):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA + ", batch_id BIGINT").parquet(metrics_dir).drop("batch_id")


# ---------------------------------------------------------------- deduplication

DEDUP_SCHEMA = ("customer_id BIGINT, name STRING, email STRING, phone STRING, batch_id INT, "
                "file_name STRING, batch_ts TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ")


def feed_dedup_stream(spark: SparkSession, feed_folder: str, feed_schema: str, out_dir: str,
                      settings: StreamSettings, change: Sequence[str], changed_at: str = "updated_at") -> StreamingQuery:
    """Drop repeated and redelivered changes, keeping each change's first delivery.

    Per micro-batch: each change keeps its delivery with the smallest extraction
    time (one partial-aggregated group-by), then changes already kept by earlier
    batches are removed by an anti-join. ``changed_at`` is one of the ``change``
    columns, so a redelivery has the time of its first delivery, however late it comes:
    the kept table is partitioned by the month of that time, and only the batch's span
    of time is read. A batch writes its own ``micro_batch`` partition with overwrite, and ignores
    its own earlier attempt, so a replay after a stop neither loses nor repeats rows.
    """
    change = list(change)
    if changed_at not in change:
        raise ValueError(f"{changed_at!r} is not one of the columns that identify a change")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        first = batch.groupBy(*change).agg(F.min(F.struct("batch_ts", "file_name", "batch_id")).alias("_d"))
        first = first.select(*change, "_d.batch_id", "_d.file_name", "_d.batch_ts")
        if path_exists(spark_, out_dir):
            span = [F.lit(t and str(t)).cast(batch.schema[changed_at].dataType)
                    for t in batch.agg(F.min(changed_at), F.max(changed_at)).first()]
            kept = (spark_.read.schema(DEDUP_SCHEMA + ", month DATE, micro_batch BIGINT").parquet(out_dir)
                    .where(F.col("month").between(*[F.trunc(t, "month") for t in span]) | F.col("month").isNull())
                    .where(F.col(changed_at).between(*span) | F.col(changed_at).isNull())
                    .where(F.col("micro_batch") < batch_id))
            first = first.join(kept, all_same((first[c], kept[c]) for c in change), "left_anti")
        (first.select(*[c.strip().split(" ")[0] for c in DEDUP_SCHEMA.split(",")],
                      F.trunc(changed_at, "month").alias("month"), F.lit(batch_id).cast("bigint").alias("micro_batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "micro_batch").parquet(out_dir))
    return _run(file_stream(spark, feed_folder, feed_schema, max_files=settings.max_files_per_trigger),
                apply, settings, "feed_dedup_stream")


def dedup_table(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], DEDUP_SCHEMA)
    cols = [c.strip().split(" ")[0] for c in DEDUP_SCHEMA.split(",")]
    return spark.read.schema(DEDUP_SCHEMA + ", month DATE, micro_batch BIGINT").parquet(out_dir).select(*cols)


# ---------------------------------------------------------------- landed CSV ingest

def landed_csv_stream(spark: SparkSession, landing_root: str, prefix: str, state_dir: str,
                      settings: StreamSettings) -> StreamingQuery:
    """Ingest staff CSV extracts as they land, by the batch ingest's rules.

    Files are streamed as whole texts (exact line numbers), split into lines and
    judged exactly like :func:`assay.plans.landing.ingest_landed_staff`; each
    micro-batch writes its outputs under its own step with overwrite and then logs
    its files, so every accepted line lands once even when a batch is replayed.
    """
    from assay.sources.files import _relative_to

    root = landing_root.rstrip("/")
    stream = (spark.readStream.format("text").option("wholetext", "true")
              .option("maxFilesPerTrigger", settings.max_files_per_trigger)
              .option("recursiveFileLookup", "true").load(f"{root}/{prefix}")
              .select(F.col("_metadata.file_path").alias("_path"), "value"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        body = F.when(F.col("value").endswith("\n"),
                      F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
        lines = batch.select(_relative_to(F.col("_path"), root).alias("file_name"),
                             F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")).select(
            "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line").persist()
        try:
            step = f"b{batch_id:012d}"
            ingest_lines(lines.sparkSession, lines, state_dir, step, mode="overwrite")
            names = [r[0] for r in lines.select("file_name").distinct().collect()]
            from assay.plans.landing import commit_step
            commit_step(lines.sparkSession, state_dir, step, names)
        finally:
            lines.unpersist()
    return _run(stream, apply, settings, "landed_csv_stream")


def landed_tables(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted rows, quarantined lines and quarantined files of committed steps."""
    return (_committed(spark, state_dir, "staff", ACCEPTED_SCHEMA),
            _committed(spark, state_dir, "quarantine_lines", LINES_SCHEMA),
            _committed(spark, state_dir, "quarantine_files", FILES_SCHEMA))
