"""Checks and parsing of raw landed files given as lines (file, line number, text).

Each file's header (its line 1) is joined to its data lines by file name; the
header table has one row per file, and Spark broadcasts it when its bytes are few.
CSV fields are split by built-in functions, in time that grows with the line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions import split_csv_line, strict_date

BOM = "\ufeff"

# The column list a staff extract must carry, in its usual order.
STAFF_HEADER = ("emp_id", "first_name", "last_name", "gender", "salary", "dept_code", "city",
                "hire_date")
DATE_PATTERNS = ("dd/MM/yyyy",)

# What some extracts call a column, and its usual name; date patterns that repairs also read.
RENAMED_COLUMNS = {"dept": "dept_code"}
REPAIRED_DATE_PATTERNS = (*DATE_PATTERNS, "yyyy/MM/dd")


def under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix``."""
    return lines.where(F.col("file_name").startswith(prefix))


def header_names(line: Column) -> Column:
    """A header line's names: one leading byte order mark removed, split at commas."""
    return F.split(F.regexp_replace(line, "^" + BOM, ""), ",", -1)


def headers(lines: DataFrame) -> DataFrame:
    """Per file: its header names (from line 1)."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", header_names(F.col("line")).alias("header"))


def header_drift(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Files whose header is not exactly ``expected``: missing and extra names, or reordered."""
    exp = F.array(*[F.lit(n) for n in expected])
    h = headers(lines)
    missing = F.filter(exp, lambda x: ~F.array_contains(F.col("header"), x))
    extra = F.filter(F.col("header"), lambda x: ~F.array_contains(exp, x))
    out = h.where(F.col("header") != exp).select(
        "file_name", missing.alias("missing"), extra.alias("extra"))
    return out.select("*", ((F.size("missing") == 0) & (F.size("extra") == 0)).alias("reordered"))


def _header_ok(header: Column, expected: Sequence[str]) -> Column:
    return F.array_sort(header) == F.array_sort(F.array(*[F.lit(n) for n in expected]))


def judge_staff_lines(lines: DataFrame, expected: Sequence[str] = STAFF_HEADER) -> DataFrame:
    """Every non-empty data line with its fields bound by header name and its verdict.

    Returns ``file_name``, ``line_no``, ``line``, ``reason`` (NULL when accepted,
    else the first of 'header', 'field_count', 'emp_id', 'salary', 'hire_date') and
    one raw text column per expected name.
    """
    h = headers(lines)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    # Split each line once; the binding below only indexes into the array.
    split = data.join(h, "file_name", "left").select(
        "file_name", "line_no", "line", "header", split_csv_line(F.col("line")).alias("_fields"))
    positions = {n: F.array_position(F.col("header"), n).cast("int") for n in expected}
    bound = split.select(
        "file_name", "line_no", "line",
        F.coalesce(_header_ok(F.col("header"), expected), F.lit(False)).alias("_header_ok"),
        F.size("_fields").alias("_n"),
        *[F.when(positions[n] > 0, F.try_element_at(F.col("_fields"), positions[n])).alias(n)
          for n in expected])
    reason = (F.when(~F.col("_header_ok"), F.lit("header"))
              .when(F.col("_n") != len(expected), F.lit("field_count"))
              .otherwise(_bad_staff_field(DATE_PATTERNS)))
    return bound.select("file_name", "line_no", "line", reason.alias("reason"), *expected)


def _hire_date(patterns: Sequence[str]) -> Column:
    return F.coalesce(*[strict_date(F.col("hire_date"), p) for p in patterns])


def _bad_staff_field(patterns: Sequence[str]) -> Column:
    """The first of emp_id, salary and hire_date whose text cannot be loaded, else NULL."""
    emp_ok = F.col("emp_id").rlike(r"\A[0-9]+\z")
    sal_ok = F.col("salary").rlike(r"\A(-?[0-9]+)?\z")
    date_ok = (F.col("hire_date") == F.lit("")) | _hire_date(patterns).isNotNull()
    return (F.when(~F.coalesce(emp_ok, F.lit(False)), F.lit("emp_id"))
            .when(~F.coalesce(sal_ok, F.lit(False)), F.lit("salary"))
            .when(~F.coalesce(date_ok, F.lit(False)), F.lit("hire_date")))


def _typed_staff_fields(patterns: Sequence[str]) -> list[Column]:
    def text(c: str) -> Column:
        return F.when(F.col(c) != F.lit(""), F.col(c))
    return [text(c).try_cast("bigint").alias(c) if c in ("emp_id", "salary")
            else _hire_date(patterns).alias(c) if c == "hire_date" else text(c).alias(c) for c in STAFF_HEADER]


def accepted_staff_rows(judged: DataFrame) -> DataFrame:
    """Accepted lines as typed rows: empty fields NULL, other text unchanged."""
    return judged.where(F.col("reason").isNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), *_typed_staff_fields(DATE_PATTERNS))


def repaired_staff_rows(rejected: DataFrame, headers_: DataFrame) -> DataFrame:
    """The rejected lines that load once known faults are repaired, with their first reason.

    Renamed columns are bound under their usual name and unexpected ones ignored, as long
    as every usual name occurs exactly once. A line that does not have its header's number
    of fields is split at '|' instead of commas. Dates may also be written year first.
    """
    names = F.transform("header", lambda n: F.coalesce(
        *[F.when(n == F.lit(old), F.lit(new)) for old, new in RENAMED_COLUMNS.items()], n))
    readable = F.forall(F.array(*[F.lit(n) for n in STAFF_HEADER]),
                        lambda n: F.size(F.filter("names", lambda x: x == n)) == 1)
    heads = headers_.select("file_name", names.alias("names")).where(readable)
    split = rejected.join(heads, "file_name").select(
        "*", split_csv_line(F.col("line")).alias("commas"), split_csv_line(F.col("line"), "|").alias("bars"))
    width = F.size("names")
    fields = split.withColumn("fields", F.when(F.size("commas") == width, F.col("commas")).otherwise(F.col("bars")))
    bound = fields.where(F.size("fields") == width).select(
        "file_name", "line_no", "reason",
        *[F.try_element_at("fields", F.array_position("names", n).cast("int")).alias(n) for n in STAFF_HEADER])
    return bound.where(_bad_staff_field(REPAIRED_DATE_PATTERNS).isNull()).select(
        "file_name", "line_no", "reason", *_typed_staff_fields(REPAIRED_DATE_PATTERNS))


def rejected_staff_lines(judged: DataFrame) -> DataFrame:
    """Rejected lines with the first reason they fail and their raw text."""
    return judged.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "reason", "line")


def json_object_valid(line: Column) -> Column:
    """True when a line is exactly one JSON object under RFC 8259 (white space around allowed).

    Spark's JSON parser stops after the first complete value, so the line is parsed
    twice inside a wrapper, ``[line]`` and ``{"v":line}``: trailing text after the
    object breaks at least one of them. Single quotes and NaN are refused.
    """
    opts = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
            "allowUnquotedControlChars": "false", "mode": "PERMISSIVE"}
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", opts)
    as_member = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "struct<v:map<string,string>>", opts)
    return (F.coalesce(F.size(as_array) == 1, F.lit(False))
            & F.coalesce(F.element_at(as_array, 1).isNotNull(), F.lit(False))
            & F.coalesce(as_member["v"].isNotNull(), F.lit(False)))


def corrupt_json_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are not exactly one JSON object."""
    return lines.where((F.col("line") != F.lit("")) & ~json_object_valid(F.col("line"))).select(
        "file_name", "line_no", "line")
