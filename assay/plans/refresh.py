"""A stored type 2 history that loads only add to, and its refresh from a feed of files.

A load writes what it changes: its change plan (:func:`assay.operators.history.plan_changes`),
one row per version it opens. Readers combine the plans with the versions stored before
them, and every ``FOLD_AFTER`` loads a fold writes the combined versions out. So a load
writes as many rows as it has changes, however many keys the history has.

One folder holds the state:

* ``changes/<step>-<id>/`` - the change plan of a step (one or more loads);
* ``folded/<step>-<id>/`` - a fold: all versions open after that step (``_open=true``) and
  those closed since the fold before (``_open=false``), which never change again;
* ``log/`` - one row per load: its name and time, its step and the step's folder, and
  versions inserted, closed and carried;
* ``folds/`` - the step and the folder of each fold.

A step counts once its loads are in the log, and a fold once it is in ``folds``. A stop
before that leaves a folder that nobody reads; the next run starts with the first load
that is not in the log, so none is applied twice. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators import history as hist
from assay.operators.history import CUSTOMER, LOAD_ID, LOAD_TIME, HistorySpec
from assay.session import path_exists

LOG_SCHEMA = ("file_name STRING, batch_ts TIMESTAMP_NTZ, step INT, version STRING, "
              "inserted BIGINT, closed BIGINT, carried BIGINT")
FOLDS_SCHEMA = "step INT, version STRING"
# Steps that readers combine at most before they are folded into the stored versions.
FOLD_AFTER = 16


@dataclass
class RefreshResult:
    history: DataFrame
    log: DataFrame
    steps_run: int


@dataclass
class StoredHistory:
    """The history under ``state_dir``, which began with the versions of ``initial``."""

    spark: SparkSession
    state_dir: str
    initial: DataFrame
    spec: HistorySpec = CUSTOMER
    step: int = field(default=0, init=False)
    rows: int | None = field(default=None, init=False)
    newest: datetime | None = field(default=None, init=False)
    plans: list[str] = field(default_factory=list, init=False)
    folds: list[str] = field(default_factory=list, init=False)

    def __post_init__(self) -> None:
        folded = 0
        if path_exists(self.spark, f"{self.state_dir}/folds"):
            found = self.spark.read.schema(FOLDS_SCHEMA).parquet(f"{self.state_dir}/folds").orderBy("step").collect()
            self.folds, folded = [r["version"] for r in found], found[-1]["step"]
        log = self.log()
        last = log.orderBy(F.desc("step"), F.desc("batch_ts"), F.desc("file_name")).first()
        if last:
            self.step, self.newest = last["step"], last["batch_ts"]
            self.rows = last["carried"] + last["closed"] + last["inserted"]
            since = log.where(F.col("step") > folded).select("step", "version").distinct()
            self.plans = [r["version"] for r in since.orderBy("step").collect()]

    def log(self) -> DataFrame:
        path = f"{self.state_dir}/log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def _folded(self, folds: Sequence[str], is_open: str) -> DataFrame:
        """The open or closed versions of ``folds``; a fold without such rows has no folder for them."""
        found = [p for p in (f"{fold}/_open={is_open}" for fold in folds) if path_exists(self.spark, p)]
        return self.spark.read.parquet(*found) if found else self.initial.limit(0)

    def _changes(self) -> DataFrame | None:
        """The plans since the last fold as if they were one."""
        if not self.plans:
            return None
        changes = self.spark.read.parquet(*self.plans)
        return hist.chained(changes, self.spec) if len(self.plans) > 1 else changes

    def open_versions(self) -> DataFrame:
        stored = self._folded(self.folds[-1:], "true") if self.folds else hist.current(self.initial)
        changes = self._changes()
        return stored if changes is None else hist.open_after(stored, changes, self.spec)

    def _unfolded(self) -> DataFrame:
        """The versions that the next fold writes."""
        stored = self._folded(self.folds[-1:], "true") if self.folds else self.initial
        changes = self._changes()
        return stored if changes is None else hist.apply_changes(stored, changes, self.spec)

    def history(self) -> DataFrame:
        """Every version after the last logged load."""
        return self._unfolded().unionByName(self._folded(self.folds, "false")) if self.folds else self._unfolded()

    def load(self, kept: DataFrame, loads: Mapping[str, datetime]) -> None:
        """Apply one or more loads: ``kept`` has one row per key and load, ``loads`` their times by name.

        Fails if a load is not later than a version it would close.
        """
        if self.rows is None:
            self.rows = self.initial.count()
        tag = f"{self.step + 1:06d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.state_dir}/changes/{tag}"
        plan = hist.plan_changes(kept, self.open_versions(), self.spec)
        hist.forward_only(plan).write.mode("errorifexists").parquet(folder)
        effects = {r[LOAD_ID]: r for r in hist.effects_of(self.spark.read.parquet(folder)).collect()}  # one row per load
        entries, rows = [], self.rows
        for name, time in sorted(loads.items(), key=lambda load: (load[1], load[0])):
            inserted, closed = (effects[name]["inserted"], effects[name]["closed"]) if name in effects else (0, 0)
            entries.append((name, time, self.step + 1, folder, inserted, closed, rows - closed))
            rows += inserted
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.state_dir}/log")
        self.step, self.rows, self.newest = self.step + 1, rows, entries[-1][1]
        self.plans.append(folder)

    def fold(self) -> None:
        """Write out the versions as they are now, so that readers have no plans to combine."""
        folder = f"{self.state_dir}/folded/{self.step:06d}-{uuid.uuid4().hex[:8]}"
        is_open = F.coalesce(F.col("active_status") == "Y", F.lit(False))
        self._unfolded().withColumn("_open", is_open).write.mode("errorifexists").partitionBy("_open").parquet(folder)
        entry = self.spark.createDataFrame([(self.step, folder)], FOLDS_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.state_dir}/folds")
        self.folds.append(folder)
        self.plans = []


def stored_history(spark: SparkSession, state_dir: str, initial: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """The history after the last logged load (``initial`` before the first)."""
    return StoredHistory(spark, state_dir, initial, spec).history()


def pending_files(feed: DataFrame, after, log: DataFrame,
                  file_column: str = "file_name", time_column: str = "batch_ts") -> list[tuple]:
    """Files newer than ``after`` and not logged, in load-time order (file metadata only)."""
    files = feed.select(file_column, time_column).distinct()
    if after is not None:
        files = files.where(F.col(time_column) > F.lit(after))
    files = files.join(log.select(F.col("file_name").alias(file_column)), file_column, "left_anti")
    return [(r[0], r[1]) for r in files.orderBy(time_column, file_column).collect()]


def refresh_history(spark: SparkSession, history: DataFrame, feed: DataFrame, state_dir: str,
                    spec: HistorySpec = CUSTOMER, files_per_step: int = 512, max_steps: int | None = None,
                    after=None, fold_after: int = FOLD_AFTER) -> RefreshResult:
    """Apply every feed file newer than the history, one load per file, restartably.

    Files whose load time is not after the latest ``start_date`` of the starting
    history are not applied; ``after`` gives that time when the caller already
    knows it (a stream computes it once, not per micro-batch). ``max_steps`` stops
    early (the next call resumes).
    """
    store = StoredHistory(spark, state_dir, history, spec)
    if after is None:
        after = history.agg(F.max("start_date")).first()[0]
    todo = pending_files(feed, after, store.log())
    steps_run = 0
    for begin in range(0, len(todo), files_per_step):
        if max_steps is not None and steps_run >= max_steps:
            break
        chunk = dict(todo[begin:begin + files_per_step])
        store.load(hist.kept_rows(feed.where(F.col("file_name").isin(list(chunk))), spec), chunk)
        if len(store.plans) >= fold_after:
            store.fold()
        steps_run += 1
    return RefreshResult(history=store.history(), log=store.log(), steps_run=steps_run)
