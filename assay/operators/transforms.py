"""Transformation-rule checks: is the target what the load rules make of the source?

Most rules are checked the same way: derive the expected value per source row,
take the actual value per target row, and compare the two *sets* of distinct values
per key (NULL is a value). That comparison is :func:`set_mismatch`: one aggregation
to distinct (key, value) pairs with side markers, one aggregation per key. Neither
materialises a group, so a key with millions of rows costs no more memory than any
other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.operators.reconcile import SOURCE, TARGET, tag_sides

def set_mismatch(expected: DataFrame, actual: DataFrame, keys: Sequence[str],
                 flag: str | None = None) -> DataFrame:
    """Keys on both sides whose sets of distinct ``value`` differ.

    ``expected`` and ``actual`` have the key columns and a ``value`` column. With
    ``flag``, ``expected`` also carries a boolean column of that name, OR-ed per key
    and returned.
    """
    cols = list(keys) + ["value"]
    exp = expected.select(*cols, (F.col(flag) if flag else F.lit(False)).alias("_flag"))
    act = actual.select(*cols, F.lit(False).alias("_flag"))
    tagged = tag_sides(exp, act, cols + ["_flag"])
    pairs = tagged.groupBy(*cols).agg(F.max(SOURCE).alias("_e"), F.max(TARGET).alias("_a"),
                                      F.max("_flag").alias("_flag"))
    per_key = pairs.groupBy(*keys).agg(
        F.max("_e").alias("_e"), F.max("_a").alias("_a"),
        F.count_if(F.col("_e") != F.col("_a")).alias("_diff"), F.max("_flag").alias("_flag"))
    out = per_key.where((F.col("_e") == 1) & (F.col("_a") == 1) & (F.col("_diff") > 0))
    return out.select(*keys, *([F.col("_flag").alias(flag)] if flag else []))


def check_direct(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 source_column: str, target_column: str) -> DataFrame:
    """Keys whose target column does not hold exactly the source column's values."""
    return set_mismatch(source.select(*keys, F.col(source_column).alias("value")),
                        target.select(*keys, F.col(target_column).alias("value")), keys)


def concat_parts(parts: Sequence[str], sep: str) -> Column:
    """Parts joined by ``sep``, a NULL part left out with its separator; NULL if all NULL."""
    any_present = F.lit(False)
    for p in parts:
        any_present = any_present | F.col(p).isNotNull()
    return F.when(any_present, F.concat_ws(sep, *[F.col(p) for p in parts]))


def check_concat(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 parts: Sequence[str], sep: str, column: str) -> DataFrame:
    """Keys whose target column is not the source parts joined by ``sep``."""
    return set_mismatch(source.select(*keys, concat_parts(parts, sep).alias("value")),
                        target.select(*keys, F.col(column).alias("value")), keys)


def check_join(source: DataFrame, lookup: DataFrame, target: DataFrame, keys: Sequence[str],
               on: Mapping[str, str], lookup_value: str, column: str) -> DataFrame:
    """Keys whose target column is not the lookup value the source row joins to.

    ``on`` maps source columns to lookup columns; equality is exact and a source
    row without a lookup match expects NULL (a left join keeps it).
    """
    lk = lookup.select(*[F.col(lc).alias(f"_lk_{sc}") for sc, lc in on.items()],
                       F.col(lookup_value).alias("value"))
    cond = None
    for sc in on:
        c = source[sc] == lk[f"_lk_{sc}"]
        cond = c if cond is None else cond & c
    expected = source.join(lk, cond, "left").select(*[source[k] for k in keys], lk["value"])
    return set_mismatch(expected, target.select(*keys, F.col(column).alias("value")), keys)


def check_conversion(source: DataFrame, target: DataFrame, keys: Sequence[str],
                     source_column: str, mapping: DataFrame, column: str) -> DataFrame:
    """Keys whose target column is not the mapped source value; ``unmapped`` flags
    keys with a non-NULL source value that the mapping lacks.

    ``mapping`` has columns ``source_value`` and ``target_value``; matching is exact.
    """
    mp = mapping.select(F.col("source_value").alias("_from"),
                                           F.col("target_value").alias("value"),
                                           F.lit(True).alias("_mapped"))
    joined = source.join(mp, source[source_column] == mp["_from"], "left")
    expected = joined.select(
        *[source[k] for k in keys], mp["value"],
        (source[source_column].isNotNull() & mp["_mapped"].isNull()).alias("unmapped"))
    return set_mismatch(expected, target.select(*keys, F.col(column).alias("value")), keys,
                        flag="unmapped")


def check_expected(expected: DataFrame, target: DataFrame, keys: Sequence[str],
                   expected_value: Column, column: str) -> DataFrame:
    """Keys whose target column is not ``expected_value`` computed over the source rows."""
    return set_mismatch(expected.select(*keys, expected_value.alias("value")),
                        target.select(*keys, F.col(column).alias("value")), keys)


def check_split(source: DataFrame, route: Column, routes: Mapping[str, DataFrame],
                keys: Sequence[str]) -> DataFrame:
    """Keys whose expected set of routes differs from the set of tables holding them.

    ``route`` names, per source row, the table the row must reach; ``routes`` maps
    each name to its table. Sets are written as names sorted and joined by ','.
    """
    names = sorted(routes)
    tagged = source.select(*keys, *[(route == F.lit(n)).cast("int").alias(f"_e{i}")
                                    for i, n in enumerate(names)],
                           *[F.lit(0).alias(f"_a{i}") for i in range(len(names))])
    for i, n in enumerate(names):
        tagged = tagged.unionByName(routes[n].select(
            *keys, *[F.lit(0).alias(f"_e{j}") for j in range(len(names))],
            *[F.lit(1 if j == i else 0).alias(f"_a{j}") for j in range(len(names))]))
    flags = [F.max(f"_e{i}").alias(f"_e{i}") for i in range(len(names))]
    flags += [F.max(f"_a{i}").alias(f"_a{i}") for i in range(len(names))]
    per_key = tagged.groupBy(*keys).agg(*flags)
    exp = F.concat_ws(",", *[F.when(F.col(f"_e{i}") == 1, F.lit(n)) for i, n in enumerate(names)])
    act = F.concat_ws(",", *[F.when(F.col(f"_a{i}") == 1, F.lit(n)) for i, n in enumerate(names)])
    return per_key.select(*keys, exp.alias("expected"), act.alias("actual")).where(
        F.col("expected") != F.col("actual"))


def check_filter(source: DataFrame, target: DataFrame, keys: Sequence[str],
                 predicate: Column) -> DataFrame:
    """Keys where the source rows meeting ``predicate`` and the target rows differ in number."""
    src = source.select(*keys, F.coalesce(predicate, F.lit(False)).cast("int").alias("_s"),
                        F.lit(0).alias("_t"))
    tgt = target.select(*keys, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    counts = src.unionByName(tgt).groupBy(*keys).agg(
        F.sum("_s").cast("bigint").alias("expected_count"),
        F.sum("_t").cast("bigint").alias("actual_count"))
    return counts.where(F.col("expected_count") != F.col("actual_count"))


def check_aggregate(source: DataFrame, target: DataFrame, group_by: Sequence[str],
                    measure: str, source_filter: Column | None = None, tolerance: float = 0) -> DataFrame:
    """Groups whose row count or measure total differs between the filtered source and the target.

    A group missing on a side has zeros there; NULL measures are left out of sums. Totals may
    differ by ``tolerance`` times the sum of the source's absolute measures: sums of floating
    point numbers depend on the order of the rows.
    """
    src = source if source_filter is None else source.where(F.coalesce(source_filter, F.lit(False)))
    tagged = (src.select(*group_by, F.lit(1).alias("_sr"), F.lit(0).alias("_tr"),
                         F.col(measure).alias("_sm"), F.lit(None).cast(source.schema[measure].dataType).alias("_tm"))
              .unionByName(target.select(*group_by, F.lit(0).alias("_sr"), F.lit(1).alias("_tr"),
                                         F.lit(None).cast(target.schema[measure].dataType).alias("_sm"),
                                         F.col(measure).alias("_tm"))))
    sums = tagged.groupBy(*group_by).agg(
        F.sum("_sr").cast("bigint").alias("source_rows"), F.sum("_tr").cast("bigint").alias("target_rows"),
        F.coalesce(F.sum("_sm"), F.lit(0)).alias(f"source_{measure}"),
        F.coalesce(F.sum("_tm"), F.lit(0)).alias(f"target_{measure}"),
        *([F.coalesce(F.sum(F.abs("_sm")), F.lit(0)).alias("_size")] if tolerance else []))
    differs = totals_differ(F.col(f"source_{measure}"), F.col(f"target_{measure}"), F.col("_size") if tolerance else None, tolerance)
    return sums.where((F.col("source_rows") != F.col("target_rows")) | differs).drop("_size")


def totals_differ(a: Column, b: Column, size: Column | None, tolerance: float) -> Column:
    """Whether two sums are neither equal nor within ``tolerance`` times ``size`` of each other."""
    return a != b if not tolerance else (a != b) & (F.abs(a - b) > size * tolerance)


def summary_differences(rows: DataFrame, summary: DataFrame, group_by: Sequence[str], measure: str, count: str,
                        total: str, tolerance: float = 0) -> DataFrame:
    """Groups whose stored ``count`` and ``total`` depart from their rows.

    NULL is a group of its own, NULL measures are left out, and a group that a side lacks has
    zeros there. Totals count as equal within ``tolerance`` times the group's absolute measures.

    Returns the group, stored_ and source_ ``count`` and stored_ and source_ ``total``.
    """
    found = rows.groupBy(*group_by).agg(
        F.count("*").alias("_n"), F.sum(measure).alias("_sum"), F.sum(F.abs(measure)).alias("_size"))
    kept = summary.select(*group_by, F.col(count).alias("_kept_n"), F.col(total).alias("_kept_sum"))
    sums = found.unionByName(kept, allowMissingColumns=True).groupBy(*group_by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in [
            ("_kept_n", f"stored_{count}"), ("_n", f"source_{count}"), ("_kept_sum", f"stored_{total}"),
            ("_sum", f"source_{total}"), ("_size", "_size")]])
    differs = totals_differ(F.col(f"stored_{total}"), F.col(f"source_{total}"), F.col("_size"), tolerance)
    return sums.where((F.col(f"stored_{count}") != F.col(f"source_{count}")) | differs).drop("_size")


def stale_keys(source: DataFrame, target: DataFrame, keys: Sequence[str], source_time: str,
               target_time: str, max_lag_seconds: int = 0) -> DataFrame:
    """Source keys whose latest target time is missing or older than the latest source time
    by more than ``max_lag_seconds``. Target-only keys are ignored."""
    src = source.select(*keys, F.col(source_time).alias("_st"), F.lit(None).cast(
        target.schema[target_time].dataType).alias("_tt"), F.lit(1).alias("_in_src"))
    tgt = target.select(*keys, F.lit(None).cast(source.schema[source_time].dataType).alias("_st"),
                        F.col(target_time).alias("_tt"), F.lit(0).alias("_in_src"))
    latest = src.unionByName(tgt).groupBy(*keys).agg(
        F.max("_in_src").alias("_in_src"), F.max("_st").alias("latest_source"),
        F.max("_tt").alias("latest_target"))
    limit = F.col("latest_source") - F.make_dt_interval(secs=F.lit(max_lag_seconds))
    late = F.col("latest_target").isNull() | (F.col("latest_target") < limit)
    return latest.where((F.col("_in_src") == 1) & late).select(*keys, "latest_source", "latest_target")


def orphans(child: DataFrame, parent: DataFrame, key_map: Mapping[str, str],
            keep: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row (exact equality)."""
    par = parent.select(*[F.col(pc).alias(f"_p_{cc}") for cc, pc in key_map.items()]).distinct()
    cond = None
    not_null = None
    for cc in key_map:
        c = child[cc] == par[f"_p_{cc}"]
        cond = c if cond is None else cond & c
        n = child[cc].isNotNull()
        not_null = n if not_null is None else not_null & n
    return child.where(not_null).join(par, cond, "left_anti").select(*keep)


def pre_transform(df: DataFrame, statement: str, view_name: str = "t") -> DataFrame:
    """Run a configured SQL statement over ``df``, visible to it as ``view_name``.

    A view of the session that has this name already is there again afterwards.
    """
    spark = df.sparkSession
    taken = any(t.isTemporary and t.name.lower() == view_name.lower() for t in spark.catalog.listTables())
    earlier = spark.table(view_name) if taken else None
    df.createOrReplaceTempView(view_name)
    try:
        return spark.sql(statement)
    finally:
        if earlier is None:
            spark.catalog.dropTempView(view_name)
        else:
            earlier.createOrReplaceTempView(view_name)


def fused_set_mismatch(expected: DataFrame, actual: DataFrame, keys: Sequence[str],
                       rules: Sequence[str], flags: Mapping[str, str] | None = None) -> DataFrame:
    """:func:`set_mismatch` for many rules at once: one row per (rule, key) whose sets differ.

    ``expected`` has the key columns and one column per rule with the value the
    rule expects for that source row; ``actual`` has the key columns and one column
    per rule with the target's value. Both are unpivoted to (key, rule, value as
    text) in one narrow pass each, so all rules share two aggregations instead of
    two per rule. ``flags`` maps a rule to a boolean column of ``expected`` that is
    OR-ed per key and returned as ``flag`` (NULL for other rules).
    """
    flags = dict(flags or {})

    def unpivot(df: DataFrame, side: int, with_flags: bool) -> DataFrame:
        cells = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("string").alias("value"),
                          (F.col(flags[r]) if with_flags and r in flags else F.lit(False)).alias("flag"))
                 for r in rules]
        return df.select(*keys, F.inline(F.array(*cells))).select(
            *keys, "rule", "value", "flag", F.lit(side).alias(SOURCE), F.lit(1 - side).alias(TARGET))

    tagged = unpivot(expected, 1, True).unionByName(unpivot(actual, 0, False))
    pairs = tagged.groupBy(*keys, "rule", "value").agg(
        F.max(SOURCE).alias("_e"), F.max(TARGET).alias("_a"), F.max("flag").alias("_flag"))
    per_key = pairs.groupBy(*keys, "rule").agg(
        F.max("_e").alias("_e"), F.max("_a").alias("_a"),
        F.count_if(F.col("_e") != F.col("_a")).alias("_diff"), F.max("_flag").alias("flag"))
    out = per_key.where((F.col("_e") == 1) & (F.col("_a") == 1) & (F.col("_diff") > 0))
    return out.select("rule", *keys, F.when(F.col("rule").isin(list(flags)), F.col("flag")).alias("flag"))
