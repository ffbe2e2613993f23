"""Column expressions shared by the checks.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; the one exception (Unicode NFKC folding) is an Arrow-batched
pandas UDF that only sees the rare values the JVM-side fast path cannot handle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Validity end of an open type 2 version.
OPEN_END = "9999-12-31 00:00:00"


def distinct_sketch(c: Column, data_type: T.DataType, lg_k: int = 16) -> Column:
    """An HLL sketch aggregate of a column's non-NULL values (DataSketches, 2^lg_k buckets).

    Sketch inputs are integers, strings or bytes; other types are sketched through
    their text form, which is equal exactly when the values are. The relative
    standard error is about 1.04 / sqrt(2^lg_k): 0.4% at the default.
    """
    if not isinstance(data_type, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        c = c.cast("string")
    return F.hll_sketch_agg(c, lg_k)


def open_end() -> Column:
    """The open end of a version, 9999-12-31 00:00:00, without time zone."""
    return F.lit(OPEN_END).cast(T.TimestampNTZType())


def ntz(value: str) -> Column:
    """A timestamp literal without time zone."""
    return F.lit(value).cast(T.TimestampNTZType())


def is_blank(c: Column) -> Column:
    """True for a string that is empty after trimming U+0020 at both ends.

    Spark's ``trim`` removes only the space character, so tabs and no-break spaces
    make a value non-blank. NULL gives NULL; callers combine with ``isNull``.
    """
    return F.trim(c) == F.lit("")


def null_or_blank(c: Column, is_string: bool) -> Column:
    """True when a value is NULL, or (for strings) blank."""
    if is_string:
        return c.isNull() | F.coalesce(is_blank(c), F.lit(False))
    return c.isNull()


def same(a: Column, b: Column) -> Column:
    """Exact, null-safe equality: NULL equals NULL, never NULL itself."""
    return a.eqNullSafe(b)


def all_same(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Null-safe equality of several column pairs, AND-ed together."""
    conds = [same(a, b) for a, b in pairs]
    return reduce(lambda x, y: x & y, conds) if conds else F.lit(True)


def as_text(c: Column, data_type: T.DataType) -> Column:
    """A value written as text: integers in plain decimal, timestamps to the second."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def sql_type_name(data_type: T.DataType) -> str:
    """The SQL name of a type as column lists write it (BIGINT, INT, STRING, ...)."""
    if isinstance(data_type, T.TimestampNTZType):
        return "TIMESTAMP_NTZ"
    if isinstance(data_type, T.TimestampType):
        return "TIMESTAMP"
    if isinstance(data_type, T.LongType):
        return "BIGINT"
    if isinstance(data_type, T.IntegerType):
        return "INT"
    if isinstance(data_type, T.ShortType):
        return "SMALLINT"
    if isinstance(data_type, T.ByteType):
        return "TINYINT"
    if isinstance(data_type, T.StringType):
        return "STRING"
    return data_type.simpleString().upper()


# Fixed-width letters of a date pattern and the text each stands for.
DATE_PARTS = {"yyyy": r"\d{4}", "MM": r"\d{2}", "MMM": "[A-Za-z]{3}", "dd": r"\d{2}", "HH": r"\d{2}",
              "mm": r"\d{2}", "ss": r"\d{2}"}


def strict_date(c: Column, pattern: str = "dd/MM/yyyy") -> Column:
    """Parse text as a real calendar date in a fixed-width pattern, else NULL.

    A pattern is made of ``yyyy``, ``MM``, ``MMM``, ``dd``, ``HH``, ``mm``, ``ss`` and
    any characters that are not letters. Each part has exactly its width and nothing is
    trimmed. Invalid days (31 April, 29 February outside leap years) and year 0000
    give NULL. The shape is checked with one regular expression; Spark's strict
    date parser then rejects impossible days.
    """
    parts = re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", pattern)
    shape = ""
    for letter, more, other in parts:
        if letter and letter + more not in DATE_PARTS:
            raise ValueError(f"unsupported date pattern {pattern!r}")
        shape += DATE_PARTS[letter + more] if letter else re.escape(other)
    shaped = c.rlike(rf"\A{shape}\z")
    if "yyyy" in pattern:
        shaped &= F.substring(c, pattern.index("yyyy") + 1, 4) != F.lit("0000")
    return F.when(shaped, F.try_to_date(c, pattern))


def split_csv_line(c: Column, separator: str = ",") -> Column:
    """Split one CSV line into its fields.

    The separator (one character) counts except inside a quoted field, which starts with a
    double quote; a quote elsewhere is text. A quoted field loses its surrounding quotes and
    ``""`` inside it becomes one quote; text after its closing quote is kept. Trailing empty
    fields are kept, so ``size`` of the result is the field count.

    Fields are found by one regular expression without backtracking, so the work grows with
    the length of the line. A quoted field that never ends takes in the rest of the line.
    """
    cut = re.escape(separator)
    field = rf'(?s){cut}((?:"(?:[^"]++|"")*+(?:"[^{cut}]*+|\z))|[^{cut}]*+)'

    def unquoted(f: Column) -> Column:
        quoted = f.startswith('"')
        inner = F.regexp_extract(f, r'(?s)\A"((?:[^"]++|"")*+)("?)(.*)\z', 1)
        after = F.regexp_extract(f, r'(?s)\A"((?:[^"]++|"")*+)("?)(.*)\z', 3)
        return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(f)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(separator), c), F.lit(field), F.lit(1)), unquoted)


# The characters with the Unicode White_Space property (tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space).
UNICODE_WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                       "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


@F.pandas_udf(T.StringType())
def _nfkc_fold(values: pd.Series) -> pd.Series:
    """NFKC form, Unicode white space trimmed, Unicode lower case."""
    def fold(v):
        if v is None:
            return None
        return unicodedata.normalize("NFKC", v).strip(UNICODE_WHITE_SPACE).lower()
    return values.map(fold, na_action="ignore").astype(object).where(values.notna(), None)


def email_key(c: Column) -> Column:
    """A matching key for an e-mail address; NULL when NULL or empty.

    NFKC form, leading and trailing Unicode white space removed, Unicode lower case.
    Printable ASCII values are folded JVM-side; only other values go through the
    pandas UDF, which receives NULL for the rest.
    """
    ascii_only = c.rlike(r"\A[\x20-\x7E]*\z")
    fast = F.lower(F.trim(c))
    slow = _nfkc_fold(F.when(~ascii_only, c))
    key = F.when(ascii_only, fast).otherwise(slow)
    return F.when(key != F.lit(""), key)


def with_email_key(df: DataFrame, column: str, name: str = "email_key") -> DataFrame:
    """``df`` with an e-mail matching key column (see :func:`email_key`).

    Rows whose address is printable ASCII (or NULL) are folded JVM-side; only the
    other rows are sent to the Python worker, as their own branch of a union, so
    Python sees the rare non-ASCII addresses and nothing else.
    """
    c = F.col(f"`{column}`")
    ascii_only = c.rlike(r"\A[\x20-\x7E]*\z")
    fast = df.where(c.isNull() | ascii_only).withColumn(name, F.lower(F.trim(c)))
    slow = df.where(c.isNotNull() & ~ascii_only).withColumn(name, _nfkc_fold(c))
    both = fast.unionByName(slow)
    return both.withColumn(name, F.when(F.col(name) != F.lit(""), F.col(name)))


def phone_key(c: Column) -> Column:
    """A matching key for a phone number: its 10 digits, or NULL.

    Keeps the ASCII digits; a leading ``1`` is dropped from 11 digits; anything
    other than exactly 10 digits then gives NULL.
    """
    digits = F.regexp_replace(c, r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"),
                      F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(national) == 10, national)
