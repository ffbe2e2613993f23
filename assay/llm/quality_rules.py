"""Quality rules: counts per document, and lines that a host repeats across documents."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.hashed_words import INVERSE, MULTIPLIER
from assay.llm.texts import fresh_name, map_texts, text_bytes
from assay.session import fresh_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# A line in more documents of one host than this is boilerplate.
MAX_DOCUMENTS_PER_LINE = 20
# Only documents that differ in the rest of their text count, so that copies and near
# copies of one document, which this rule leaves alone, count as one. Samples of the word
# pairs in the rest tell them apart: a document differs if it is the first to have more
# than a third of its samples.
SAMPLES = 16
MIN_OWN_SAMPLES = 6
# A document is depleted when boilerplate holds more of its words than this.
MAX_REMOVED_PERCENT = 75

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINE = T.StructType([T.StructField("line", T.LongType()), T.StructField("words", T.LongType())])
SAMPLE = T.StructType([T.StructField("value", T.LongType()), T.StructField("at", T.IntegerType()),
                       T.StructField("other", T.LongType())])
NO_PAIR = 1 << 32  # the sample of a text without words


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that the text holds at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows)
    equal = windows[order][1:] == windows[order][:-1]
    covered = np.zeros(len(words), bool)
    for at in (order[1:][equal], order[:-1][equal]):
        for i in range(3):
            covered[at + i] = True
    return int(covered.sum())


def line_key(line: bytes) -> int:
    """A signed 64-bit hash of a line's words, ASCII letters in lower case."""
    import xxhash
    return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(line.lower().split()), 42)).view(np.int64))


def same_key(line: Column) -> Column:
    """``line_key`` as a column expression."""
    lower = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.trim(F.regexp_replace(lower, r"[\x20\x09-\x0D]+", " ")))


def pair_samples(lines: list[list[bytes]]) -> list[dict]:
    """Per hash function the least value of all word pairs, its line's index, and the least in the other lines.

    Two texts agree in a sample with the chance that a word pair of either is in both.
    """
    import xxhash
    if not lines:
        return []
    codes = {word: xxhash.xxh64_intdigest(word) for line in lines for word in line}
    words = np.fromiter((codes[word] for line in lines for word in line), np.uint64)
    starts = np.cumsum([0, *map(len, lines)])
    following = np.append(words[1:], np.uint64(0))
    following[starts[1:] - 1] = 0
    pairs = words * np.uint64(MULTIPLIER) + following
    pairs ^= pairs >> np.uint64(29)
    found = []
    for i in range(1, SAMPLES + 1):
        values = (pairs + np.uint64(i * INVERSE % 2**64)) * np.uint64(MULTIPLIER)
        values ^= values >> np.uint64(32)
        values *= np.uint64(MULTIPLIER)
        least = np.minimum.reduceat(values >> np.uint64(32), starts[:-1])
        at = int(least.argmin())
        value, least[at] = int(least[at]), NO_PAIR
        found.append({"value": value, "at": at, "other": int(least.min())})
    return found


def rule_counts(text: bytes) -> tuple:
    """The counts named in ``COUNTS``, per distinct line its key and words, the samples and a hash of the text."""
    import xxhash
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes: Counter = Counter()
    distinct: dict[int, list[bytes]] = {}
    for line in lines:
        key, parts = line_key(line), line.lower().split()
        sizes[key] += len(parts)
        distinct.setdefault(key, parts)
    return (len(words), len(b"".join(words).decode()), sum(text.count(bytes([c])) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), [{"line": k, "words": n} for k, n in sizes.items()],
            pair_samples(list(distinct.values())), xxhash.xxh64_intdigest(text) >> 1)


def verdict_column(docs: DataFrame) -> str:
    """The struct column that holds a document's counts and verdicts."""
    return fresh_name(docs.columns, "rules")


def judged_documents(docs: DataFrame, keep: list[str], host: str, text: str) -> DataFrame:
    """The ``keep`` columns, the rule counts, both verdicts and the keys of boilerplate lines.

    See ``quality_verdicts``. The rule counts are stored once and read for the line
    frequencies and for the verdicts; only line keys move between tasks, never texts.
    """
    spark, rules = docs.sparkSession, verdict_column(docs)
    row, source = fresh_name(docs.columns, "row_number"), fresh_name(docs.columns, "row_host")
    numbered = docs.withColumn(row, F.monotonically_increasing_id()).withColumn(
        source, F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")))
    fields = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("lines", T.ArrayType(LINE)),
                           T.StructField("samples", T.ArrayType(SAMPLE)), T.StructField("version", T.LongType())])

    def prepare():
        def compute(texts: pa.Array) -> list:
            return list(zip(*map(rule_counts, text_bytes(texts))))
        return compute

    folder = fresh_dir(spark, "quality-rules")
    map_texts(numbered, text, [*keep, row, source], fields, prepare, rules).write.parquet(folder)
    counted = spark.read.parquet(folder)

    lines = counted.select(row, source, F.explode(f"{rules}.lines").alias("l")).select(row, source, "l.*")
    # Stored, so that their size is known and the samples stay in place where these lines are few.
    frequent = fresh_dir(spark, "frequent-lines")
    (lines.groupBy(source, "line").agg(F.count("*").alias("documents")).where(F.col("documents") > MAX_DOCUMENTS_PER_LINE)
     .select(source, "line").write.parquet(frequent))
    rest = F.transform(f"{rules}.samples", lambda s: F.when(s["at"] == F.col("at"), s["other"]).otherwise(s["value"]))
    boilerplate = (counted.select(source, rules, F.posexplode(f"{rules}.lines").alias("at", "l"))
                   .select(source, "l.line", F.col(f"{rules}.version").alias("version"), rest.alias("rest"))
                   .join(spark.read.parquet(frequent), [source, "line"])
                   .select(source, "line", "version", F.posexplode("rest").alias("sample", "value"))
                   .groupBy(source, "line", "sample", "value").agg(F.min("version").alias("version"))
                   .groupBy(source, "line", "version").agg(F.count("*").alias("own")).where(F.col("own") >= MIN_OWN_SAMPLES)
                   .groupBy(source, "line").agg(F.count("*").alias("differing"))
                   .where(F.col("differing") > MAX_DOCUMENTS_PER_LINE).select(source, "line"))
    removed = (lines.join(boilerplate, [source, "line"]).groupBy(row)
               .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines")))
    failed = (F.col(f"{rules}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{rules}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{rules}.n_words"))
    depleted = 100 * F.coalesce("removed_words", F.lit(0)) > MAX_REMOVED_PERCENT * F.col(f"{rules}.n_words")
    return counted.join(removed, row, "left").select(
        *[F.col(f"`{name}`") for name in keep],
        F.struct(*[f"{rules}.{c}" for c in COUNTS], failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                 F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines")).alias(rules))


def quality_verdicts(docs: DataFrame, keep: list[str], host: str = "source", text: str = "text") -> DataFrame:
    """Counts per document and whether it is kept.

    A document fails the base rules with under 50 words, or with over half its words in
    3-word windows that it repeats. A line is boilerplate if more than 20 documents of
    its host hold it that differ in the rest of their text; a document with over three
    quarters of its words in such lines is rejected too. Words end at ASCII white space.

    NULL and empty texts have no words and fail; a NULL host counts as the host with an
    empty name; repeated rows are counted and judged like any others.

    Returns the ``keep`` columns, the counts, base_failed and kept.
    """
    judged, rules = judged_documents(docs, keep, host, text), verdict_column(docs)
    return judged.select(*[F.col(f"`{name}`") for name in keep],
                         *[f"{rules}.{c}" for c in [*COUNTS, "base_failed", "kept"]])


def kept_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, all columns, without boilerplate lines."""
    rules = verdict_column(docs)
    judged = judged_documents(docs, docs.columns, host, text).where(f"{rules}.kept")
    lines = F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda line: ~F.array_contains(f"{rules}.removed_lines", same_key(line)))
    cleaned = F.when(F.size(f"{rules}.removed_lines") > 0, F.array_join(lines, "\n")).otherwise(F.col(f"`{text}`"))
    return judged.withColumn(text, cleaned).drop(rules)
