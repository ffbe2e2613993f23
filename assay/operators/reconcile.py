"""Source-to-target reconciliation.

Every check tags the rows of both sides and aggregates them together, so each side is
scanned once and the work is one or two aggregations with map-side partial
aggregation: a hot key is pre-reduced on every mapper before it is shuffled.
Comparisons are exact and null-safe: NULL equals NULL, case and spaces matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.functions import as_text

SOURCE = "_in_source"
TARGET = "_in_target"


def status_of(failed: Column) -> Column:
    """'PASS' when nothing failed, else 'FAIL'."""
    return F.when(failed == F.lit(0), F.lit("PASS")).otherwise(F.lit("FAIL"))


def tag_sides(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Both sides' ``columns`` in one frame with 1/0 markers of the side a row came from."""
    cols = [F.col(c) for c in columns]
    src = source.select(*cols, F.lit(1).alias(SOURCE), F.lit(0).alias(TARGET))
    tgt = target.select(*cols, F.lit(0).alias(SOURCE), F.lit(1).alias(TARGET))
    return src.unionByName(tgt)


def side_counts(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key tuple (NULL equal to NULL): its row count on each side."""
    return (tag_sides(source, target, keys)
            .groupBy(*keys)
            .agg(F.sum(SOURCE).alias("source_rows"), F.sum(TARGET).alias("target_rows")))


def count_check(source: DataFrame, target: DataFrame) -> DataFrame:
    """One verdict row: the two row counts, their absolute difference and the status.

    Both counts come from one aggregation over the tagged union, which reads no
    column of either side; empty inputs still give the row.
    """
    counts = tag_sides(source, target, []).agg(
        F.coalesce(F.sum(SOURCE), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum(TARGET), F.lit(0)).cast("bigint").alias("target_count"))
    failed = F.abs(F.col("source_count") - F.col("target_count"))
    return counts.select(status_of(failed).alias("status"), failed.alias("failed_count"),
                         "source_count", "target_count")


def only_in_source(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bag difference of key tuples: max(n_source - n_target, 0) copies of each.

    Spark plans ``exceptAll`` as a union, a signed count per tuple and a replicate,
    so the work is one partial-aggregated shuffle on the key columns only.
    """
    return source.select(*keys).exceptAll(target.select(*keys))


def only_in_target(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The mirror of :func:`only_in_source`: extra copies and strays of the target."""
    return target.select(*keys).exceptAll(source.select(*keys))


def key_status_summary(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key on either side with both row counts and a status.

    ``only_source``, ``only_target``, ``matched`` (one row each side) or ``repeated``.
    """
    counts = side_counts(source, target, keys)
    s, t = F.col("source_rows"), F.col("target_rows")
    status = (F.when(t == 0, F.lit("only_source"))
              .when(s == 0, F.lit("only_target"))
              .when((s == 1) & (t == 1), F.lit("matched"))
              .otherwise(F.lit("repeated")))
    return counts.select(*keys, s.cast("bigint").alias("source_rows"),
                         t.cast("bigint").alias("target_rows"), status.alias("status"))


def full_row_reconcile(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whole-row bag difference both ways, one row per differing value tuple.

    ``side`` says which side has more copies and ``copies`` how many more.
    """
    counts = side_counts(source, target, columns).where(
        F.col("source_rows") != F.col("target_rows"))
    diff = F.col("source_rows") - F.col("target_rows")
    return counts.select(
        *columns,
        F.when(diff > 0, F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        F.abs(diff).cast("bigint").alias("copies"))


def repairs(expected: DataFrame, actual: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The inserts and deletes, with their number of copies, that turn ``actual`` into ``expected``."""
    action = F.when(F.col("side") == "source_only", F.lit("insert")).otherwise(F.lit("delete"))
    return full_row_reconcile(expected, actual, columns).select(*columns, action.alias("action"), "copies")


def grouped_count_check(source: DataFrame, target: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Row counts per group on both sides, their difference and a status per group."""
    counts = side_counts(source, target, group_by)
    diff = (F.col("target_rows") - F.col("source_rows")).cast("bigint")
    return counts.select(*group_by, F.col("source_rows").cast("bigint").alias("source_rows"),
                         F.col("target_rows").cast("bigint").alias("target_rows"),
                         diff.alias("difference"), status_of(diff).alias("status"))


def compare_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Per key: distinct rows on each side and, when single, that row's values.

    Two aggregations: distinct rows over key and compared columns with their side
    markers, then per key the distinct row counts and the (only) row of each side
    as a struct. Duplicate rows collapse map-side before the first shuffle.
    Columns: keys, ``src_rows``, ``tgt_rows``, ``src`` and ``tgt`` structs.
    """
    cols = list(keys) + list(columns)
    distinct_rows = (tag_sides(source, target, cols).groupBy(*cols)
                     .agg(F.max(SOURCE).alias(SOURCE), F.max(TARGET).alias(TARGET)))
    values = F.struct(*[F.col(c) for c in columns])
    return distinct_rows.groupBy(*keys).agg(
        F.sum(SOURCE).alias("src_rows"), F.sum(TARGET).alias("tgt_rows"),
        F.max(F.when(F.col(SOURCE) == 1, values)).alias("src"),
        F.max(F.when(F.col(TARGET) == 1, values)).alias("tgt"))


def _cell_differences(columns: Sequence[str], types: dict[str, T.DataType]) -> Column:
    """An array with one (column, source text, target text) struct per differing cell."""
    cells = []
    for c in columns:
        s, t = F.col("src")[c], F.col("tgt")[c]
        cells.append(F.when(~s.eqNullSafe(t), F.struct(
            F.lit(c).alias("column_name"), F.lit("differs").alias("outcome"),
            as_text(s, types[c]).alias("source_value"),
            as_text(t, types[c]).alias("target_value"))))
    return F.array_compact(F.array(*cells))


def data_compare(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """One row per differing cell of keys found once on each side; ambiguous keys flagged.

    Each side is first reduced to distinct rows over key and compared columns. A key
    with exactly one such row per side yields a row per differing column with both
    values as text; a key on both sides with several rows on either yields one row
    with ``column_name`` '*' and outcome 'ambiguous'. One-sided keys yield nothing.
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    per_key = compare_by_key(source, target, keys, columns).where(
        (F.col("src_rows") > 0) & (F.col("tgt_rows") > 0))
    ambiguous = F.array(F.struct(
        F.lit("*").alias("column_name"), F.lit("ambiguous").alias("outcome"),
        F.lit(None).cast("string").alias("source_value"),
        F.lit(None).cast("string").alias("target_value")))
    single = (F.col("src_rows") == 1) & (F.col("tgt_rows") == 1)
    cells = F.when(single, _cell_differences(columns, types)).otherwise(ambiguous)
    return per_key.select(*keys, F.inline(cells))


def column_mismatch_summary(source: DataFrame, target: DataFrame, keys: Sequence[str],
                            columns: Sequence[str]) -> DataFrame:
    """Per compared column: matched keys that disagree; '*' counts ambiguous keys.

    ``compared_keys`` (keys with exactly one distinct row per side) is repeated on
    every row. One global aggregation over the per-key comparison, then unpivot.
    """
    per_key = compare_by_key(source, target, keys, columns).where(
        (F.col("src_rows") > 0) & (F.col("tgt_rows") > 0))
    single = (F.col("src_rows") == 1) & (F.col("tgt_rows") == 1)
    aggs = [F.count_if(single).alias("compared_keys"),
            F.count_if(~single).alias("ambiguous")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(single & ~F.col("src")[c].eqNullSafe(F.col("tgt")[c]))
                    .alias(f"_m{i}"))
    totals = per_key.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("mismatches"))
            for i, c in enumerate(columns)]
    rows.append(F.struct(F.lit("*").alias("column_name"), F.col("ambiguous").alias("mismatches")))
    return totals.select(F.inline(F.array(*rows)), F.col("compared_keys")).select(
        "column_name", F.col("mismatches").cast("bigint").alias("mismatches"),
        F.col("compared_keys").cast("bigint").alias("compared_keys"))


def sampled_cell_compare(source: DataFrame, target: DataFrame, keys: Sequence[str],
                         columns: Sequence[str], fraction: float = 0.1,
                         seed: int = 17) -> DataFrame:
    """Estimate the share of compared keys with a differing cell from a key sample.

    Each compared key (one distinct row per side) is kept independently with
    probability ``fraction``, decided by a seeded 64-bit hash of the key, so the
    sample is reproducible and needs no extra pass. The estimate is the mismatch
    rate within the sample (0 when the sample is empty).
    """
    per_key = compare_by_key(source, target, keys, columns).where(
        (F.col("src_rows") == 1) & (F.col("tgt_rows") == 1))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1_000_000))
    sampled = per_key.where(bucket < F.lit(int(round(fraction * 1_000_000))))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col("src")[c].eqNullSafe(F.col("tgt")[c])
    totals = sampled.agg(F.count("*").alias("sampled_keys"),
                         F.count_if(differs).alias("mismatched_keys"))
    rate = F.when(F.col("sampled_keys") > 0,
                  F.col("mismatched_keys") / F.col("sampled_keys")).otherwise(F.lit(0.0))
    return totals.select(F.col("sampled_keys").cast("bigint"),
                         F.col("mismatched_keys").cast("bigint"),
                         rate.cast("double").alias("estimated_rate"))


def failure_sample(check: str, failing: DataFrame, order_by: Sequence[str],
                   size: int) -> DataFrame:
    """One row: the check name, its failing row count and an ordered JSON sample.

    The sample is a distributed top-``size`` (each partition keeps its first rows,
    then one merge), sorted ascending with NULL first, written as a compact JSON
    array with NULL fields kept.
    """
    total = failing.agg(F.count("*").alias("failed_count"))
    top = failing.select(*order_by).orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(size)
    sample = top.agg(F.to_json(F.sort_array(F.collect_list(F.struct(*order_by))),
                               {"ignoreNullFields": "false"}).alias("sample"))
    combined = (total.select("failed_count", F.lit(None).cast("string").alias("sample"))
                .unionByName(sample.select(F.lit(None).cast("bigint").alias("failed_count"), "sample"))
                .agg(F.max("failed_count").alias("failed_count"), F.max("sample").alias("sample")))
    return combined.select(F.lit(check).alias("check"),
                           F.col("failed_count").cast("bigint").alias("failed_count"),
                           F.coalesce(F.col("sample"), F.lit("[]")).alias("sample"))


def key_verdicts(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """count_check, only_in_source and only_in_target verdict rows from one grouped count.

    only_in_source fails by the sum over keys of max(n_source - n_target, 0), and
    only_in_target by the mirror; both row counts are repeated on every row.
    """
    counts = side_counts(source, target, keys)
    totals = counts.agg(
        F.coalesce(F.sum("source_rows"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("target_rows"), F.lit(0)).cast("bigint").alias("target_count"),
        F.coalesce(F.sum(F.greatest(F.col("source_rows") - F.col("target_rows"), F.lit(0))), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.greatest(F.col("target_rows") - F.col("source_rows"), F.lit(0))), F.lit(0)).alias("_t"))
    subject = ",".join(keys)
    rows = F.array(
        F.struct(F.lit("count_check").alias("check"), F.lit("*").alias("subject"),
                 F.abs(F.col("source_count") - F.col("target_count")).cast("bigint").alias("failed_count")),
        F.struct(F.lit("only_in_source").alias("check"), F.lit(subject).alias("subject"),
                 F.col("_s").cast("bigint").alias("failed_count")),
        F.struct(F.lit("only_in_target").alias("check"), F.lit(subject).alias("subject"),
                 F.col("_t").cast("bigint").alias("failed_count")))
    out = totals.select(F.inline(rows), "source_count", "target_count")
    return out.select("check", "subject", status_of(F.col("failed_count")).alias("status"),
                      "failed_count", "source_count", "target_count")
