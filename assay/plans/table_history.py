"""A type 2 history of any table, kept as its configuration says, however late rows come.

The configuration is a mapping, as a suite file would hold it::

    {key_columns: [emp_id, dept_code], tracked_columns: [salary, city], time_column: updated_at}

The state folder holds what was ever said about each key: ``statements/<id>/`` with the new
statements of each run, and ``log`` with one row per run, written last. A run adds only
statements that the table lacks, so repeating one adds nothing, and a row that comes late
splits or moves the versions it belongs to. The history is computed from the statements
(:mod:`assay.operators.timeline`) and is the same for any order of runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators import timeline
from assay.operators.history import HistorySpec
from assay.session import path_exists

LOG_SCHEMA = "number INT, version STRING, added BIGINT, late BIGINT"


def history_spec(config: Mapping[str, object], columns: Sequence[str]) -> HistorySpec:
    """Keys and tracked columns as configured; versions carry all other ``columns`` too."""
    keys, tracked = tuple(config["key_columns"]), tuple(config["tracked_columns"])
    carried = tuple(c for c in columns if c not in keys and c not in tracked)
    return HistorySpec(keys=keys, tracked=tracked, carried=carried, order_by=str(config["time_column"]))


def run_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per run: its number and folder, statements added, and how many of them came late.

    A statement is late if an earlier run already held a later one, of any key.
    """
    if not path_exists(spark, f"{state_dir}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log")


def add_statements(spark: SparkSession, statements: DataFrame, state_dir: str) -> DataFrame:
    """Store the statements that the state folder lacks; return all of them."""
    runs = [r["version"] for r in run_log(spark, state_dir).orderBy("number").collect()]
    newest = None
    if runs:
        known = spark.read.parquet(*runs)
        newest = known.agg(F.max("_at")).first()[0]
        statements = statements.select(*known.columns).subtract(known)
    folder = f"{state_dir}/statements/{uuid.uuid4().hex}"
    statements.write.mode("errorifexists").parquet(folder)
    late = F.lit(False) if newest is None else F.col("_at") < F.lit(newest)
    added = spark.read.parquet(folder).agg(F.count("*").alias("added"), F.count_if(late).alias("late")).first()
    if added["added"] or not runs:
        spark.createDataFrame([(len(runs) + 1, folder, added["added"], added["late"])], LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{state_dir}/log")
        runs.append(folder)
    return spark.read.parquet(*runs)


def load_table_history(spark: SparkSession, rows: DataFrame, config: Mapping[str, object], state_dir: str) -> DataFrame:
    """Add ``rows`` to the history under ``state_dir``, which is created when absent.

    Rows without a time are left out. The whole history is written to a folder of its own
    under ``history/`` and returned as stored.
    """
    spec = history_spec(config, rows.columns)
    known = add_statements(spark, timeline.one_per_time(rows, spec, spec.order_by), state_dir)
    # Runs may hold different rows of one key and time; the greatest counts, as within a run.
    versions = timeline.versions_of(timeline.strongest(known, spec.keys), spec)
    folder = f"{state_dir}/history/{uuid.uuid4().hex}"
    versions.select(*[spec.h(c) for c in rows.columns], "active_status", "start_date", "end_date").write.mode(
        "errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def correct_history(spark: SparkSession, history: DataFrame, feed: DataFrame, spec: HistorySpec, state_dir: str) -> DataFrame:
    """The history with the changes of ``feed`` put in at the time they happened (``spec.order_by``).

    Feeds can come in any order and in any number of runs over one state folder; what the
    first run's ``history`` says is kept there too. Of equal statements the least carried
    values count. The corrected history is written to a folder of its own.
    """
    stated = timeline.stated_by(history, spec, spec.order_by).unionByName(
        feed.select(*spec.value_columns, spec.order_by))
    known = add_statements(spark, timeline.one_per_time(stated, spec, spec.order_by, least_carried=True), state_dir)
    folder = f"{state_dir}/history/{uuid.uuid4().hex}"
    timeline.versions_of(timeline.strongest(known, spec.keys, least_carried=True), spec).write.mode(
        "errorifexists").parquet(folder)
    return spark.read.parquet(folder)
