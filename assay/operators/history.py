"""Type 2 slowly changing dimension (SCD2) history as DataFrame transforms.

A history row is a version of a key: the key and tracked columns prefixed
``target_``, carried columns (such as the batch id) likewise, then
``active_status`` ('Y' open, 'N' closed), ``start_date`` and ``end_date``; validity
is ``[start_date, end_date)`` and an open version ends at 9999-12-31 00:00:00.

A *load* applies one batch at time ``t``: each key keeps one row (the latest
change, ties to the greatest tracked values); a kept row is a change when no open
version of its key has equal tracked values (exact, NULL equal to NULL). A change
closes every open version of the key at ``t`` and opens a new version from ``t``.

:func:`replay` applies any number of loads in one job. Per key, before the first
change the open versions stay as they are; that first change is the first kept row
whose values match no open version; after it a load changes exactly when its values
differ from the previous load's. So one join (is the row one of the open values?)
and one window per key (ordered by load time) give every version of every load at
once. Kept rows are one per key and load, which bounds a key's window by the number
of loads however hot the key is in the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.functions import all_same, open_end

# Internal column names of the load time and the load identity of a kept row.
LOAD_TIME = "_t"
LOAD_ID = "_load"


@dataclass(frozen=True)
class HistorySpec:
    """Names of the key, tracked and carried columns of a batch and its history."""

    keys: tuple[str, ...] = ("customer_id",)
    tracked: tuple[str, ...] = ("name", "email", "phone")
    carried: tuple[str, ...] = ("batch_id",)
    order_by: str = "updated_at"
    prefix: str = "target_"
    # Keys compare null-safely unless the data guarantees they are never NULL. Plain
    # equality lets the key join's hash partitioning serve the per-key aggregation
    # and windows that follow, saving two shuffles of the kept rows.
    null_safe_keys: bool = True

    def h(self, column: str) -> str:
        return self.prefix + column

    @property
    def value_columns(self) -> list[str]:
        return list(self.keys) + list(self.tracked) + list(self.carried)

    @property
    def history_columns(self) -> list[str]:
        return [self.h(c) for c in self.value_columns] + ["active_status", "start_date", "end_date"]


# Customer ids are never NULL in the feed or the history.
CUSTOMER = HistorySpec(null_safe_keys=False)


def key_equal(spec: HistorySpec, pairs) -> Column:
    """Equality of key column pairs: null-safe, or plain when keys are never NULL."""
    if spec.null_safe_keys:
        return all_same(pairs)
    cond = None
    for a, b in pairs:
        c = a == b
        cond = c if cond is None else cond & c
    return cond


def history_schema(batch_schema: T.StructType, spec: HistorySpec = CUSTOMER) -> T.StructType:
    """The history schema for a batch schema: prefixed value columns, flag and validity."""
    fields = [T.StructField(spec.h(c), batch_schema[c].dataType, True) for c in spec.value_columns]
    fields += [T.StructField("active_status", T.StringType(), True),
               T.StructField("start_date", T.TimestampNTZType(), True),
               T.StructField("end_date", T.TimestampNTZType(), True)]
    return T.StructType(fields)


def keep_latest(batch: DataFrame, group_by: Sequence[str], spec: HistorySpec = CUSTOMER,
                extra: Sequence[str] = ()) -> DataFrame:
    """One row per group: the latest ``order_by`` row, ties to the greatest tracked values.

    NULL sorts lowest. ``rows_in_group`` counts the group's rows. This is a plain
    aggregation of a max over a struct, so a hot key is reduced on every mapper
    before the shuffle instead of being sorted in one task.
    """
    others = [c for c in list(spec.carried) + list(extra) if c not in group_by]
    rank = F.struct(*[F.col(c) for c in [spec.order_by, *spec.tracked, *others]])
    picked = batch.groupBy(*group_by).agg(F.max(rank).alias("_kept"),
                                          F.count("*").alias("rows_in_group"))
    return picked.select(*group_by, "_kept.*", "rows_in_group")


def kept_rows(feed: DataFrame, spec: HistorySpec = CUSTOMER, file_column: str = "file_name",
              time_column: str = "batch_ts") -> DataFrame:
    """The row each load keeps per key: one per (file, key), with the load time ``_t``."""
    kept = keep_latest(feed, [file_column, *spec.keys], spec, extra=[time_column])
    return kept.withColumn(LOAD_TIME, F.col(time_column)).withColumn(LOAD_ID, F.col(file_column))


def kept_by_time(rows: DataFrame, time_column: str, spec: HistorySpec) -> DataFrame:
    """The row each load keeps per key when every value of ``time_column`` is one load.

    Repeated rows count once; of different rows of one key and time the greatest
    values are kept.
    """
    values = [F.col(c) for c in spec.value_columns if c not in spec.keys]
    kept = rows.groupBy(*spec.keys, F.col(time_column).alias(LOAD_TIME)).agg(F.max(F.struct(*values)).alias("_kept"))
    return kept.select(*spec.keys, "_kept.*", LOAD_TIME, F.col(LOAD_TIME).cast("string").alias(LOAD_ID))


def first_load(feed: DataFrame, file_column: str = "file_name",
               time_column: str = "batch_ts") -> DataFrame:
    """The rows of the file with the smallest load time (ties to the smaller name).

    One small job finds the file's name. As a literal it reaches the scan, which then
    skips the files and row groups that lack it.
    """
    first = feed.agg(F.min(F.struct(time_column, file_column)).alias("_f")).select(f"_f.{file_column}").first()[0]
    return feed.where(F.col(file_column).eqNullSafe(F.lit(first)))


def load_batch(batch: DataFrame, history: DataFrame | None, spec: HistorySpec, loaded_at: datetime) -> DataFrame:
    """The history after one load of any table: ``batch`` as it is, taken at ``loaded_at``.

    ``spec`` names the key, tracked and carried columns and the column that orders the
    rows of a key; without ``history`` the batch starts a new one.
    """
    kept = keep_latest(batch, list(spec.keys), spec).withColumns(
        {LOAD_TIME: F.lit(loaded_at).cast(T.TimestampNTZType()), LOAD_ID: F.lit("")})
    return replay(kept, history, spec)


def current(history: DataFrame) -> DataFrame:
    """The open versions: rows whose active_status is exactly 'Y'."""
    return history.where(F.col("active_status") == F.lit("Y"))


def initial_load(kept: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """A new history: one open version per kept row, from its load time to the open end."""
    return kept.select(*[F.col(c).alias(spec.h(c)) for c in spec.value_columns],
                       F.lit("Y").alias("active_status"),
                       F.col(LOAD_TIME).cast(T.TimestampNTZType()).alias("start_date"),
                       open_end().alias("end_date"))


def _key_match(left: DataFrame, right: DataFrame, spec: HistorySpec,
               columns: Sequence[str]) -> Column:
    return all_same((left[c], right[spec.h(c)]) for c in columns)


def classify(kept: DataFrame, history: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Each kept row with ``has_open`` (its key has an open version), ``in_open`` (an
    open version has equal tracked values), ``open_versions`` (how many are open) and
    ``opened`` (when the latest of them starts).

    The open versions are first reduced to distinct tracked values per key, then
    joined on the key alone; a key's row fan-out is its distinct open values.
    """
    open_rows = current(history)
    if not spec.null_safe_keys:
        # One shuffle by key serves both the distinct-values aggregation and the join;
        # a key has a handful of open versions, so no partial aggregation is lost.
        open_rows = open_rows.repartition(*[spec.h(k) for k in spec.keys])
    opens = (open_rows
             .groupBy(*[spec.h(c) for c in list(spec.keys) + list(spec.tracked)])
             .agg(F.count("*").alias("_n_open"), F.max("start_date").alias("_opened")))
    joined = kept.join(opens, key_equal(spec, ((kept[k], opens[spec.h(k)]) for k in spec.keys)), "left")
    present = opens["_n_open"].isNotNull()
    equal = present & _key_match(kept, opens, spec, spec.tracked)
    kept_cols = [kept[c] for c in kept.columns]
    grouped = joined.groupBy(*[kept[k] for k in spec.keys], kept[LOAD_ID]).agg(
        *[F.any_value(c).alias(n) for c, n in zip(kept_cols, kept.columns)
          if n not in (*spec.keys, LOAD_ID)],
        F.max(present).alias("has_open"), F.max(equal).alias("in_open"),
        F.coalesce(F.sum(opens["_n_open"]), F.lit(0)).alias("open_versions"), F.max(opens["_opened"]).alias("opened"))
    return grouped.select(*kept.columns, "has_open", "in_open", "open_versions", "opened")


def _changes(classified: DataFrame, spec: HistorySpec) -> DataFrame:
    """The kept rows that are changes, each with its version's end and status.

    Window 1 (per key, by load time): the first load whose values match no open
    version, and the previous load's values. Window 2 over the changes only: the
    next change's time, which ends this version. Both windows share one
    partitioning, so Spark shuffles and sorts once.
    """
    by_key = Window.partitionBy(*spec.keys).orderBy(LOAD_TIME, LOAD_ID)
    whole_key = Window.partitionBy(*spec.keys)
    values = F.struct(*[F.col(c) for c in spec.tracked])
    marked = classified.select(
        "*",
        F.min(F.when(~F.col("in_open"), F.struct(LOAD_TIME, LOAD_ID))).over(whole_key).alias("_first"),
        F.lag(values).over(by_key).alias("_prev"))
    first = F.struct(LOAD_TIME, LOAD_ID) == F.col("_first")
    after_first = F.struct(LOAD_TIME, LOAD_ID) > F.col("_first")
    changed = first | (after_first & ~F.col("_prev").eqNullSafe(values))
    changes = marked.where(F.coalesce(changed, F.lit(False))).withColumn("_is_first", first)
    nxt = F.lead(LOAD_TIME).over(by_key)
    return changes.select("*", nxt.alias("_next"))


def empty_history(kept: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    return kept.sparkSession.createDataFrame([], history_schema(kept.schema, spec))


def plan_changes(kept: DataFrame, history: DataFrame | None, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """The versions a sequence of loads opens, one row per change.

    Columns: the value columns, the load (``_t``, ``_load``), ``_next`` (the next
    change's time, NULL for the last), ``_is_first`` (the key's first change in
    this run), ``has_open``, ``open_versions`` and ``opened`` (the key's open versions
    before the run, and the latest start among them). :func:`apply_changes` and :func:`effects_of` both read it, so a
    caller that stores it once computes the plan once.
    """
    if history is None:
        history = empty_history(kept, spec)
    changes = _changes(classify(kept, history, spec), spec)
    return changes.select(*spec.value_columns, LOAD_TIME, LOAD_ID, "_next", "_is_first", "has_open",
                          "open_versions", "opened")


def forward_only(changes: DataFrame) -> DataFrame:
    """The planned changes; reading one that closes a version at or before its start fails."""
    backwards = F.col("_is_first") & F.col("has_open") & (F.col("opened") >= F.col(LOAD_TIME))
    message = F.concat(F.lit("load at "), F.col(LOAD_TIME).cast("string"), F.lit(" would close a version starting at "),
                       F.col("opened").cast("string"))
    return changes.withColumn("has_open", F.when(backwards, F.raise_error(message).cast("boolean")).otherwise(F.col("has_open")))


def chained(changes: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Change plans of several runs, each made on the history after the one before, as one plan."""
    by_key = Window.partitionBy(*spec.keys).orderBy(LOAD_TIME, LOAD_ID)
    return changes.withColumns({"_next": F.lead(LOAD_TIME).over(by_key), "_is_first": F.row_number().over(by_key) == 1})


def open_after(open_rows: DataFrame, changes: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """The open versions once the planned ``changes`` are applied to ``open_rows``."""
    latest = initial_load(changes.where(F.col("_next").isNull()), spec)
    changed = latest.select(*[F.col(spec.h(k)).alias(f"_c_{k}") for k in spec.keys])
    same_key = key_equal(spec, ((open_rows[spec.h(k)], changed[f"_c_{k}"]) for k in spec.keys))
    return open_rows.join(changed, same_key, "left_anti").unionByName(latest)


def apply_changes(history: DataFrame | None, changes: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """The history with the planned changes applied.

    New versions run from their load to the next change (or stay open). The open
    versions of a key are closed at the key's first change; other rows are carried
    unchanged. A version that would be closed at or before its own start fails the
    job instead of writing a backwards interval.
    """
    if history is None:
        history = changes.sparkSession.createDataFrame([], history_schema(changes.schema, spec))
    new_versions = changes.select(
        *[F.col(c).alias(spec.h(c)) for c in spec.value_columns],
        F.when(F.col("_next").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("active_status"),
        F.col(LOAD_TIME).cast(T.TimestampNTZType()).alias("start_date"),
        F.coalesce(F.col("_next").cast(T.TimestampNTZType()), open_end()).alias("end_date"))
    closing = changes.where(F.col("_is_first") & F.col("has_open")).select(
        *[F.col(k).alias(f"_c_{k}") for k in spec.keys],
        F.col(LOAD_TIME).cast(T.TimestampNTZType()).alias("_close_at"))
    joined = history.join(closing, key_equal(spec, ((history[spec.h(k)], closing[f"_c_{k}"])
                                                    for k in spec.keys)), "left")
    closes = F.col("_close_at").isNotNull() & (F.col("active_status") == F.lit("Y"))
    backwards = closes & (F.col("start_date") >= F.col("_close_at"))
    guard = F.when(backwards, F.raise_error(F.concat(
        F.lit("load at "), F.col("_close_at").cast("string"),
        F.lit(" would close a version starting at "), F.col("start_date").cast("string"))))
    carried = joined.select(
        *[F.col(c) for c in spec.history_columns[:-3]],
        F.coalesce(guard.cast("string"),
                   F.when(closes, F.lit("N")).otherwise(F.col("active_status"))).alias("active_status"),
        F.col("start_date"),
        F.when(closes, F.col("_close_at")).otherwise(F.col("end_date")).alias("end_date"))
    return carried.unionByName(new_versions)


def effects_of(changes: DataFrame) -> DataFrame:
    """Per load: versions inserted and versions closed.

    A key's first change closes its open versions from before the run; every later
    change closes the version the previous load of the run opened.
    """
    closed_here = F.when(F.col("_is_first"), F.col("open_versions")).otherwise(F.lit(1))
    return changes.groupBy(LOAD_ID, LOAD_TIME).agg(
        F.count("*").cast("bigint").alias("inserted"),
        F.sum(closed_here).cast("bigint").alias("closed"))


def replay(kept: DataFrame, history: DataFrame | None, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """The history after applying every load in ``kept`` in load-time order.

    ``kept`` has one row per key and load (see :func:`kept_rows`); ``history`` is the
    starting state (None for empty). Existing rows are carried unchanged except the
    open versions a change closes.
    """
    return apply_changes(history, plan_changes(kept, history, spec), spec)


def load_effects(kept: DataFrame, history: DataFrame | None, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Per load of ``kept``: versions inserted and closed."""
    return effects_of(plan_changes(kept, history, spec))


def changes_of_batch(kept: DataFrame, history: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Kept rows of one load that are new keys or differ from every open version."""
    classified = classify(kept, history, spec)
    kind = F.when(~F.col("has_open"), F.lit("new")).when(~F.col("in_open"), F.lit("changed"))
    return classified.select(*spec.value_columns, kind.alias("change_type")).where(
        F.col("change_type").isNotNull())


def change_set(kept: DataFrame, history: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """The actions of one load: 'insert' per new or changed key, 'close' per distinct
    open version of a changed key (with that version's values and start)."""
    classified = classify(kept, history, spec)
    chg = classified.where(~F.col("in_open"))
    inserts = chg.select(*spec.keys, F.lit("insert").alias("action"),
                         F.col(LOAD_TIME).cast(T.TimestampNTZType()).alias("version_start"),
                         *spec.tracked)
    changed_keys = chg.where(F.col("has_open")).select(*[F.col(k).alias(f"_c_{k}") for k in spec.keys])
    opens = current(history).select(
        *[spec.h(c) for c in spec.keys], *[spec.h(c) for c in spec.tracked], "start_date").distinct()
    closes = opens.join(changed_keys, key_equal(spec, ((opens[spec.h(k)], changed_keys[f"_c_{k}"])
                                                       for k in spec.keys)), "left_semi").select(
        *[F.col(spec.h(k)).alias(k) for k in spec.keys], F.lit("close").alias("action"),
        F.col("start_date").alias("version_start"),
        *[F.col(spec.h(c)).alias(c) for c in spec.tracked])
    return inserts.unionByName(closes)


def load_metrics(batch: DataFrame, kept: DataFrame, history: DataFrame,
                 spec: HistorySpec = CUSTOMER) -> DataFrame:
    """One row of counts for a one-file load: batch rows and keys, versions inserted for
    new and changed keys, versions closed, unchanged keys, history rows before and after.

    Everything is derived from aggregates; the new history is not materialised.
    """
    classified = classify(kept, history, spec)
    per_load = classified.agg(
        F.count("*").alias("batch_keys"),
        F.count_if(~F.col("has_open")).alias("inserted_new"),
        F.count_if(F.col("has_open") & ~F.col("in_open")).alias("inserted_changed"),
        F.coalesce(F.sum(F.when(F.col("has_open") & ~F.col("in_open"), F.col("open_versions"))),
                   F.lit(0)).alias("closed"),
        F.count_if(F.col("in_open")).alias("unchanged_keys"))
    rows = batch.agg(F.count("*").alias("batch_rows"))
    before = history.agg(F.count("*").alias("history_rows_before"))
    parts = (rows.select("batch_rows", *[F.lit(None).cast("bigint").alias(c) for c in (
        "batch_keys", "inserted_new", "inserted_changed", "closed", "unchanged_keys",
        "history_rows_before")])
        .unionByName(per_load.select(F.lit(None).cast("bigint").alias("batch_rows"), "batch_keys",
                                     "inserted_new", "inserted_changed", "closed", "unchanged_keys",
                                     F.lit(None).cast("bigint").alias("history_rows_before")))
        .unionByName(before.select(*[F.lit(None).cast("bigint").alias(c) for c in (
            "batch_rows", "batch_keys", "inserted_new", "inserted_changed", "closed",
            "unchanged_keys")], "history_rows_before")))
    names = ["batch_rows", "batch_keys", "inserted_new", "inserted_changed", "closed",
             "unchanged_keys", "history_rows_before"]
    total = parts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    after = F.col("history_rows_before") + F.col("inserted_new") + F.col("inserted_changed")
    return total.select(*names, after.cast("bigint").alias("history_rows_after"))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Every version valid at ``instant``: start_date <= instant < end_date."""
    return history.where((F.col("start_date") <= instant) & (instant < F.col("end_date")))


def as_of_join(events: DataFrame, history: DataFrame, spec: HistorySpec, event_time: str,
               keep: Sequence[str], take: dict[str, str]) -> DataFrame:
    """Each event with the version of its key valid at the event's time (left join).

    An equi-join on the key with a range condition on validity; adaptive execution
    splits a hot key's partition. ``take`` maps history columns to output names.
    """
    h = history.select(*[F.col(spec.h(k)).alias(f"_h_{k}") for k in spec.keys],
                       F.col("start_date").alias("_hs"), F.col("end_date").alias("_he"),
                       *[F.col(c).alias(f"_take_{i}") for i, c in enumerate(take)])
    cond = key_equal(spec, ((events[k], h[f"_h_{k}"]) for k in spec.keys))
    cond = cond & (h["_hs"] <= events[event_time]) & (events[event_time] < h["_he"])
    joined = events.join(h, cond, "left")
    return joined.select(*[events[c] for c in keep],
                         *[F.col(f"_take_{i}").alias(name) for i, name in enumerate(take.values())])


def integrity(history: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Per key and problem, how often the history breaks an invariant.

    Problems: 'repeated' (surplus identical rows), 'several_open', 'no_open',
    'bad_end', 'bad_interval', 'gap' and 'overlap' (consecutive distinct rows by
    start then end). Rows are reduced to distinct rows first, so per-key windows
    only ever see distinct versions.
    """
    keys = [spec.h(k) for k in spec.keys]
    distinct = history.groupBy(*history.columns).agg(F.count("*").alias("_copies"))
    order = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    prev_end = F.lag("end_date").over(order)
    flagged = distinct.select(
        *keys, "_copies", "active_status", "start_date", "end_date",
        F.coalesce(prev_end > F.col("start_date"), F.lit(False)).alias("_overlap"),
        F.coalesce(prev_end < F.col("start_date"), F.lit(False)).alias("_gap"))
    end = open_end()
    is_open = F.col("active_status") == F.lit("Y")
    bad_end = ((is_open & (F.col("end_date") != end))
               | ((F.col("active_status") == F.lit("N")) & (F.col("end_date") == end)))
    per_key = flagged.groupBy(*keys).agg(
        F.sum(F.col("_copies") - 1).alias("repeated"),
        F.count_if(is_open).alias("_open"),
        F.count_if(F.coalesce(bad_end, F.lit(False))).alias("bad_end"),
        F.count_if(F.coalesce(F.col("end_date") <= F.col("start_date"), F.lit(False))).alias("bad_interval"),
        F.count_if("_gap").alias("gap"), F.count_if("_overlap").alias("overlap"))
    problems = [
        ("repeated", F.col("repeated")),
        ("several_open", F.when(F.col("_open") > 1, F.col("_open")).otherwise(F.lit(0))),
        ("no_open", F.when(F.col("_open") == 0, F.lit(1)).otherwise(F.lit(0))),
        ("bad_end", F.col("bad_end")), ("bad_interval", F.col("bad_interval")),
        ("gap", F.col("gap")), ("overlap", F.col("overlap"))]
    rows = F.array(*[F.struct(F.lit(name).alias("problem"), v.cast("bigint").alias("occurrences"))
                     for name, v in problems])
    return (per_key.select(*keys, F.inline(rows))
            .where(F.col("occurrences") > 0))


def compact(history: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Merge runs of back-to-back versions with equal tracked values into one version.

    A row continues the previous one (by start, then end) when the previous ends
    where it starts and the tracked values are equal. Runs get ids by a running
    sum, then collapse: start and carried values of the first row, end and status
    of the last.
    """
    keys = [spec.h(k) for k in spec.keys]
    tracked = [spec.h(c) for c in spec.tracked]
    carried = [spec.h(c) for c in spec.carried]
    distinct = history.distinct()
    order = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    values = F.struct(*[F.col(c) for c in tracked])
    prev_values = F.lag(values).over(order)
    prev_end = F.lag("end_date").over(order)
    continues = F.coalesce((prev_end == F.col("start_date")) & prev_values.eqNullSafe(values), F.lit(False))
    runs = distinct.select("*", F.sum(F.when(continues, 0).otherwise(1)).over(order).alias("_run"))
    first = F.min_by(F.struct(*carried, "start_date"), F.struct("start_date", "end_date"))
    last = F.max_by(F.struct("active_status", "end_date"), F.struct("start_date", "end_date"))
    merged = runs.groupBy(*keys, "_run").agg(
        *[F.first(c).alias(c) for c in tracked], first.alias("_first"), last.alias("_last"))
    return merged.select(*keys, *tracked, *[F.col(f"_first.{c}").alias(c) for c in carried],
                         F.col("_last.active_status").alias("active_status"),
                         F.col("_first.start_date").alias("start_date"),
                         F.col("_last.end_date").alias("end_date"))


def most_versions(history: DataFrame, top: int, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """The ``top`` keys with the most distinct versions, ranked; ties to the smaller key.

    The top-k is Spark's distributed take-ordered (a partial top-k per task, then a
    merge of ``top`` rows per task); only the final ``top`` rows are ranked.
    """
    keys = [spec.h(k) for k in spec.keys]
    counts = history.distinct().groupBy(*keys).agg(F.count("*").alias("versions"))
    best = counts.orderBy(F.col("versions").desc(), *[F.col(k).asc() for k in keys]).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("versions").desc(), *[F.col(k).asc() for k in keys]))
    return best.select(*keys, F.col("versions").cast("bigint"), rank.cast("int").alias("rank"))


def tracked_change_counts(history: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Per tracked column, how many consecutive version pairs of a key differ in it."""
    keys = [spec.h(k) for k in spec.keys]
    tracked = [spec.h(c) for c in spec.tracked]
    order = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    distinct = history.distinct()
    flags = distinct.select(*[
        F.coalesce((F.lag(F.struct(F.col(c).alias("v"))).over(order).isNotNull()
                    & ~F.lag(F.col(c)).over(order).eqNullSafe(F.col(c))), F.lit(False))
        .alias(f"_c{i}") for i, c in enumerate(tracked)])
    totals = flags.agg(*[F.count_if(f"_c{i}").alias(f"_c{i}") for i in range(len(tracked))])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").cast("bigint").alias("changes"))
                     for i, c in enumerate(tracked)])
    return totals.select(F.inline(rows))


def keys_changed_per_month(history: DataFrame, columns: dict[str, str], total: str,
                           spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Per month: how many keys got a version that differs from the one before it.

    ``columns`` maps each watched history column to the name of its count; ``total``
    counts the keys with a change in any of them. The month is that of the changing
    version's start. A key counts once per month and column; months without a change
    give no row.
    """
    keys = [spec.h(k) for k in spec.keys]
    order = Window.partitionBy(*keys).orderBy("start_date")
    changed = {name: (F.row_number().over(order) > 1) & ~F.lag(F.col(c)).over(order).eqNullSafe(F.col(c))
               for c, name in columns.items()}
    versions = history.select(*keys, "start_date", *columns).distinct().select(
        *keys, F.trunc("start_date", "month").alias("month"), *[flag.alias(name) for name, flag in changed.items()])
    per_key = versions.where(" OR ".join(f"`{name}`" for name in changed)).groupBy("month", *keys).agg(
        *[F.max(name).alias(name) for name in changed])
    return per_key.groupBy("month").agg(F.count("*").alias(total), *[F.count_if(F.col(n)).alias(n) for n in changed])


def history_diff(before: DataFrame, after: DataFrame, spec: HistorySpec = CUSTOMER) -> DataFrame:
    """Versions that differ between two histories, matched on key and start.

    ``change`` is 'inserted' (only after), 'removed' (only before), 'closed' (open
    before, closed after) or 'changed' (any other difference). Each side is reduced
    to one row per version with a partial-aggregated group-by over the tagged union,
    so there is no join; a version repeated on a side counts as one.
    """
    keys = [spec.h(k) for k in spec.keys]
    rest = [c for c in spec.history_columns if c not in keys and c != "start_date"]
    values = F.struct(*[F.col(c) for c in rest])
    tagged = (before.select(*keys, "start_date", values.alias("_v"), F.lit(1).alias("_b"))
              .unionByName(after.select(*keys, "start_date", values.alias("_v"), F.lit(0).alias("_b"))))
    per_version = tagged.groupBy(*keys, "start_date").agg(
        F.max(F.when(F.col("_b") == 1, F.col("_v"))).alias("_before"),
        F.max(F.when(F.col("_b") == 0, F.col("_v"))).alias("_after"))
    b, a = F.col("_before"), F.col("_after")
    change = (F.when(b.isNull(), F.lit("inserted")).when(a.isNull(), F.lit("removed"))
              .when((b["active_status"] == "Y") & (a["active_status"] == "N"), F.lit("closed"))
              .when(~b.eqNullSafe(a), F.lit("changed")))
    return per_version.select(
        *keys, "start_date", change.alias("change"),
        b["active_status"].alias("before_status"), a["active_status"].alias("after_status"),
        b["end_date"].alias("before_end"), a["end_date"].alias("after_end")).where(F.col("change").isNotNull())


def versions_per_month(history: DataFrame) -> DataFrame:
    """Per calendar month: versions opened (by start) and versions closed (by end, for
    closed versions), from one pass that emits an opening and a closing event per row."""
    events = history.select(F.inline(F.array(
        F.struct(F.date_trunc("month", "start_date").alias("month"), F.lit(1).alias("opened"),
                 F.lit(0).alias("closed")),
        F.struct(F.when(F.col("active_status") == "N", F.date_trunc("month", "end_date")).alias("month"),
                 F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    return (events.where(F.col("month").isNotNull()).groupBy("month")
            .agg(F.sum("opened").cast("bigint").alias("opened"), F.sum("closed").cast("bigint").alias("closed"))
            .select(F.col("month").cast("date").alias("month"), "opened", "closed"))
