"""Checks learned from the data itself: suggested rules and per-row rarity scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.operators.quality import UNIQUE_RULE
from assay.functions import distinct_sketch
from assay.session import fresh_dir

# Share of non-NULL values a format must cover before it is suggested.
FORMAT_SHARE = 0.95
# Text formats tried on every string column: name, regular expression.
FORMATS = [
    ("email", r"^[^@\s]+@[^@\s]+\.[^@\s]+$"),
    ("date_dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    ("date_yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("digits", r"^[0-9]+$"),
    ("code_letter_digits", r"^[A-Z]+[0-9]+$"),
]


def _sql_literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def suggest_constraints(df: DataFrame, table_name: str, max_allowed_values: int = 20) -> DataFrame:
    """Suggested rules per column, each with the share of rows that meet it today.

    Constraint kinds: ``complete`` (no NULLs), ``not_blank``, ``allowed_values``
    (at most ``max_allowed_values`` distinct values), ``range`` (numbers and times), ``non_negative``,
    ``format`` (a text pattern holding for 95% of values) and ``unique``. Two
    aggregations profile every column at once (the second only collects the
    distinct values of columns an HLL sketch estimate proved small); a third
    evaluates every suggested predicate in one pass. Uniqueness takes a grouped count
    per column; its predicate is a window expression over the whole table.
    """
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(_quoted(f.name))
        aggs += [F.count(c).alias(f"_nn{i}"),
                 F.coalesce(F.hll_sketch_estimate(distinct_sketch(c, f.dataType, 12)), F.lit(0)).alias(f"_d{i}")]
        if isinstance(f.dataType, (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType)):
            aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == F.lit("")).alias(f"_bl{i}"))
            aggs += [F.count_if(c.rlike(rx)).alias(f"_fmt{i}_{j}") for j, (_n, rx) in enumerate(FORMATS)]
    stats = df.agg(*aggs).collect()[0].asDict()
    rows_total = stats["_rows"]

    small = [i for i, f in enumerate(fields)
             if stats[f"_d{i}"] <= max_allowed_values and stats[f"_nn{i}"] > 0
             and isinstance(f.dataType, (T.StringType, T.IntegerType, T.LongType, T.BooleanType))]
    values: dict[int, list] = {}
    if small:
        got = df.agg(*[F.array_sort(F.collect_set(F.col(_quoted(fields[i].name)))).alias(f"_v{i}")
                       for i in small]).collect()[0]
        values = {i: got[f"_v{i}"] for i in small}

    suggestions: list[tuple[str, str, str]] = []
    uniques: list[str] = []
    for i, f in enumerate(fields):
        q = _quoted(f.name)
        nn = stats[f"_nn{i}"]
        if rows_total and nn >= 0.99 * rows_total:
            suggestions.append((f.name, "complete", f"{q} IS NOT NULL"))
        if isinstance(f.dataType, T.StringType) and nn and stats[f"_bl{i}"] <= 0.01 * nn:
            suggestions.append((f.name, "not_blank", f"length(trim({q})) > 0"))
        if i in values and len(values[i]) <= max_allowed_values:
            listed = ", ".join(_sql_literal(v) for v in values[i])
            suggestions.append((f.name, "allowed_values", f"{q} IN ({listed})"))
        if f"_lo{i}" in stats and stats[f"_lo{i}"] is not None:
            lo, hi = stats[f"_lo{i}"], stats[f"_hi{i}"]
            if isinstance(f.dataType, T.NumericType):
                suggestions.append((f.name, "range", f"{q} BETWEEN {lo} AND {hi}"))
                if lo >= 0:
                    suggestions.append((f.name, "non_negative", f"{q} >= 0"))
            else:
                kind = "TIMESTAMP_NTZ" if isinstance(f.dataType, T.TimestampNTZType) else (
                    "DATE" if isinstance(f.dataType, T.DateType) else "TIMESTAMP")
                suggestions.append((f.name, "range",
                                    f"{q} BETWEEN {kind} '{lo}' AND {kind} '{hi}'"))
        if isinstance(f.dataType, T.StringType) and nn:
            for j, (name, rx) in enumerate(FORMATS):
                if stats[f"_fmt{i}_{j}"] >= FORMAT_SHARE * nn:
                    escaped = rx.replace("\\", "\\\\")
                    suggestions.append((f.name, f"format:{name}", f"{q} RLIKE '{escaped}'"))
                    break
        if nn and stats[f"_d{i}"] >= 0.98 * rows_total and rows_total > 0:
            uniques.append(f.name)

    schema = "table_name STRING, column_name STRING, constraint STRING, predicate STRING, coverage DOUBLE"
    spark = df.sparkSession
    out = spark.createDataFrame([], schema)
    if suggestions:
        met = df.agg(F.count("*").alias("_rows"), *[
            F.count_if(F.coalesce(F.expr(p), F.lit(False))).alias(f"_m{k}")
            for k, (_c, _k, p) in enumerate(suggestions)])
        rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                         F.lit(kind).alias("constraint"), F.lit(pred).alias("predicate"),
                         (F.col(f"_m{k}") / F.greatest(F.col("_rows"), F.lit(1))).cast("double").alias("coverage"))
                for k, (col, kind, pred) in enumerate(suggestions)]
        out = met.select(F.inline(F.array(*rows)))
    for name in uniques:
        q = _quoted(name)
        single = df.groupBy(F.col(q).alias("_v")).agg(F.count("*").alias("_n")).agg(
            (F.count_if(F.col("_n") == 1) / F.sum("_n")).cast("double").alias("coverage"))
        out = out.unionByName(single.select(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.lit("unique").alias("constraint"),
            F.lit(UNIQUE_RULE.format(q)).alias("predicate"), "coverage"))
    return out


def _feature(df: DataFrame, name: str) -> Column:
    """The value a column contributes to a row's rarity: text shapes for free text,
    bands for numbers, the value itself otherwise; NULL is a value of its own."""
    c = F.col(_quoted(name))
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.NumericType):
        band = F.when(c.isNull(), F.lit("null")).when(c <= 0, F.concat(F.lit("<=0:"), c.cast("string"))) \
            .otherwise(F.concat(F.lit("~"), F.floor(F.log10(c.cast("double")) * 4).cast("string")))
        return band
    if name in ("email", "hire_date"):
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[A-Z]", "A"), "[a-z]", "a"),
                                 "[0-9]", "9")
        shape = F.regexp_replace(shape, "a+", "a")
        return F.coalesce(shape, F.lit("null"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def rarity_scores(df: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Each row with its rarity score: the sum over features of -log2(share of rows
    sharing the row's feature value), plus the feature whose value is rarest.

    A row made of common values scores low; one odd value (an unknown department,
    a lower-case gender, a negative salary) adds many bits. The values of all features
    are counted in one pass and stored, so that Spark knows the size of each feature's
    counts when it joins them to the rows.
    """
    values = [_feature(df, f) for f in features]
    folder = fresh_dir(df.sparkSession, "value-counts")
    (df.select(F.posexplode(F.array(*values)).alias("feature", "value")).groupBy("feature", "value")
     .agg(F.count("*").alias("rows")).write.partitionBy("feature").parquet(folder))
    stored = df.sparkSession.read.schema("value string, rows bigint, feature int").parquet(folder)
    total = stored.where("feature = 0").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    scored = df.select(*keep, *[value.alias(f"_f{i}") for i, value in enumerate(values)])
    for i in range(len(features)):
        counts = stored.where(F.col("feature") == i).select(F.col("value").alias(f"_f{i}"), F.col("rows").alias(f"_c{i}"))
        scored = scored.join(counts, f"_f{i}", "left")
    bits = [(-F.log2(F.col(f"_c{i}") / F.lit(max(total, 1)))).alias(f"_b{i}") for i in range(len(features))]
    with_bits = scored.select(*keep, *[F.col(f"_f{i}") for i in range(len(features))], *bits)
    rarest = F.greatest(*[F.struct(F.col(f"_b{i}").alias("bits"), F.lit(features[i]).alias("feature"))
                          for i in range(len(features))])
    score = sum((F.col(f"_b{i}") for i in range(len(features))), F.lit(0.0))
    return with_bits.select(*keep, score.cast("double").alias("score"),
                            rarest["feature"].alias("rarest_feature"))
