"""Jobs over landed raw files: header drift, quarantine and the staff extract ingest.

The checks read the raw-lines table (file, line number, text). The ingest reads
landed text files, binds CSV fields by header name, appends accepted rows to a
staff table and quarantines drifted files and malformed lines, each file once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators import landing
from assay.plans.tables import load
from assay.session import fresh_dir, path_exists
from assay.sources.files import read_lines

STAFF_PREFIX = "landing/staff/"
CONTACTS_PREFIX = "landing/contacts/"
# Stands in the log of ingested files for a step that recovered lines of earlier ones.
RECOVERY = "(recovered lines)"


def _staff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.under(load(spark, tables_dir, "landing_lines"), STAFF_PREFIX)


def header_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed staff files whose header is not the expected column list."""
    return landing.header_drift(_staff_lines(spark, tables_dir), landing.STAFF_HEADER)


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed staff data lines that cannot be loaded, with the first reason."""
    return landing.rejected_staff_lines(landing.judge_staff_lines(_staff_lines(spark, tables_dir)))


def accepted_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed staff data lines that load, typed and bound by header name."""
    return landing.accepted_staff_rows(landing.judge_staff_lines(_staff_lines(spark, tables_dir)))


def json_corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed contact files that are not exactly one JSON object."""
    return landing.corrupt_json_lines(
        landing.under(load(spark, tables_dir, "landing_lines"), CONTACTS_PREFIX))


# ---------------------------------------------------------------- the ingest

@dataclass
class IngestResult:
    accepted: DataFrame
    quarantined_lines: DataFrame
    quarantined_files: DataFrame
    files_ingested: int


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Every file under ``folder`` (recursively), as full paths; names only, no data."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    it = fs.listFiles(root, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith((".", "_")):
            out.append(st.getPath().toString())
    return sorted(out)


def _committed(spark: SparkSession, state_dir: str, part: str, schema: str) -> DataFrame:
    """Rows of an output part written by committed steps only."""
    log_path, data_path = f"{state_dir}/log", f"{state_dir}/{part}"
    if not path_exists(spark, log_path) or not path_exists(spark, data_path):
        return spark.createDataFrame([], schema)
    steps = spark.read.schema("file_name STRING, step STRING").parquet(log_path).select("step").distinct()
    stored = spark.read.schema(f"{schema}, step STRING").parquet(data_path)
    return stored.join(steps, "step", "left_semi").select(
        *[c.strip().split(" ")[0] for c in schema.split(",")])


ACCEPTED_SCHEMA = ("file_name STRING, line_no INT, emp_id BIGINT, first_name STRING, last_name STRING, "
                   "gender STRING, salary BIGINT, dept_code STRING, city STRING, hire_date DATE")
LINES_SCHEMA = "file_name STRING, line_no INT, reason STRING, line STRING"
FILES_SCHEMA = "file_name STRING, columns ARRAY<STRING>"


def ingest_lines(spark: SparkSession, lines: DataFrame, state_dir: str, step: str,
                 mode: str = "append") -> None:
    """Judge one step's raw lines and write accepted rows, quarantined lines and drifted
    files under ``state_dir``, tagged with ``step`` (not yet committed).

    With ``mode='overwrite'`` only the step's own partitions are replaced, so a
    repeated step rewrites its output instead of adding to it.
    """
    judged = landing.judge_staff_lines(lines)
    drifted = landing.headers(lines).where(
        ~F.coalesce(F.array_sort("header") == F.array_sort(F.array(*[F.lit(n) for n in landing.STAFF_HEADER])),
                    F.lit(False)))
    outputs = [(landing.accepted_staff_rows(judged), "staff"),
               (landing.rejected_staff_lines(judged), "quarantine_lines"),
               (drifted.select("file_name", F.col("header").alias("columns")), "quarantine_files")]
    for df, part in outputs:
        (df.withColumn("step", F.lit(step)).write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("step").parquet(f"{state_dir}/{part}"))


def commit_step(spark: SparkSession, state_dir: str, step: str, files: Sequence[str]) -> None:
    """Record files as ingested by ``step``; this append makes the step's output visible."""
    spark.createDataFrame([(f, step) for f in files], "file_name STRING, step STRING") \
        .coalesce(1).write.mode("append").parquet(f"{state_dir}/log")


def ingested_files(spark: SparkSession, state_dir: str) -> set[str]:
    path = f"{state_dir}/log"
    if not path_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("file_name").distinct().collect()}


def ingest_landed_staff(spark: SparkSession, landing_root: str, state_dir: str,
                        prefix: str = STAFF_PREFIX) -> IngestResult:
    """Ingest every not yet ingested staff extract under ``landing_root/prefix``.

    ``file_name`` is the path relative to ``landing_root``. One step handles all new
    files and commits them together, so a stop before the commit re-runs them and
    a stop after it skips them.
    """
    root = landing_root.rstrip("/")
    done = ingested_files(spark, state_dir)
    files = [f for f in list_files(spark, f"{root}/{prefix}") if _relative(f, root) not in done]
    if files:
        step = "s" + uuid.uuid4().hex[:12]
        lines = read_lines(spark, files, base=root)
        ingest_lines(spark, lines, state_dir, step)
        commit_step(spark, state_dir, step, [_relative(f, root) for f in files])
    return IngestResult(
        accepted=_committed(spark, state_dir, "staff", ACCEPTED_SCHEMA),
        quarantined_lines=_committed(spark, state_dir, "quarantine_lines", LINES_SCHEMA),
        quarantined_files=_committed(spark, state_dir, "quarantine_files", FILES_SCHEMA),
        files_ingested=len(files))


def _relative(path: str, root: str) -> str:
    bare_root = root.split("://", 1)[-1].lstrip("/")
    bare = path.split("://", 1)[-1].lstrip("/")
    bare = bare[len("localhost"):] if bare.startswith("localhost/") else bare
    return bare[len(bare_root):].lstrip("/") if bare.startswith(bare_root) else path


def recover_lines(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Add the quarantined lines that known repairs make readable to the ingest's staff table.

    ``state_dir`` is the ingest's state folder. The rows are a step of their own, which
    counts once it is in the log, like those of the ingest. Lines that the staff table has
    already are left out, so a repeated run adds nothing. Those that still fail go to a new
    folder under ``state_dir/quarantine``. Returns all recovered rows with the first reason
    that each line was quarantined for.
    """
    rejected = landing.rejected_staff_lines(landing.judge_staff_lines(lines))
    repaired = landing.repaired_staff_rows(rejected, landing.headers(lines))
    line = ["file_name", "line_no"]
    known = _committed(spark, state_dir, "staff", ACCEPTED_SCHEMA).select(*line)
    step = "r" + uuid.uuid4().hex[:12]
    folder = f"{state_dir}/recovered/{step}"
    repaired.join(known, line, "left_anti").write.parquet(folder)
    new = spark.read.schema(repaired.schema).parquet(folder)
    if not new.isEmpty():
        names = [c.split(" ")[0] for c in ACCEPTED_SCHEMA.split(", ")]
        new.select(*names, F.lit(step).alias("step")).write.mode("append").partitionBy("step").parquet(f"{state_dir}/staff")
        commit_step(spark, state_dir, step, [RECOVERY])
    loaded = _committed(spark, state_dir, "staff", ACCEPTED_SCHEMA).select(*line)
    rejected.join(loaded, line, "left_anti").write.parquet(f"{state_dir}/quarantine/{uuid.uuid4().hex}")
    return repaired.join(loaded, line, "left_semi")


def quarantined_line_recovery(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Quarantined staff lines that load with renamed or extra columns, '|' as the
    delimiter or year-first dates allowed."""
    return recover_lines(spark, _staff_lines(spark, tables_dir), state_dir or fresh_dir(spark, "staff-recovery"))


REASONS = ("header", "field_count", "emp_id", "salary", "hire_date")


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed staff file: its data lines, how many load, how many are quarantined
    and why, and whether its header is the expected one (in any order).

    One aggregation per file over the judged lines; files with no data lines still
    appear through their header line.
    """
    lines = _staff_lines(spark, tables_dir)
    judged = landing.judge_staff_lines(lines)
    per_file = judged.groupBy("file_name").agg(
        F.count("*").cast("bigint").alias("data_lines"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("quarantined"),
        *[F.count_if(F.col("reason") == r).cast("bigint").alias(f"bad_{r}") for r in REASONS])
    expected = F.array_sort(F.array(*[F.lit(n) for n in landing.STAFF_HEADER]))
    heads = landing.headers(lines).select(
        "file_name", F.coalesce(F.array_sort("header") == expected, F.lit(False)).alias("header_ok"))
    counts = [c for c in per_file.columns if c != "file_name"]
    return heads.join(per_file, "file_name", "left").select(
        "file_name", "header_ok", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
