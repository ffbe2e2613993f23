"""Mines collocations: phrases whose words stand together more often than chance has it."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.llm.phrase_trie import PhraseTrie
from assay.llm.texts import slices, text_bytes
from assay.session import fresh_dir

UNKNOWN = "und"
# Letters in lower case; .,;:!? and line ends end a piece of text; tabs are spaces.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
READ_AS = bytes(b + 32 if 65 <= b <= 90 else 10 if b in PIECE_ENDS else 32 if b == 9 else b for b in range(256))
# Stands between pieces; no UTF-8 text holds this byte.
GAP = b"\xff"

# Text bytes read at once, and what a task holds before it spills: phrases and words.
READ_BYTES = 4 << 20
HELD_PHRASES = 1 << 20
HELD_WORDS = 1 << 20
# Phrases that leave a task in one run, apart from the rest of a container.
RUN_PHRASES = 1 << 17
# Bits of the filter of frequent phrases that each task gets. A full filter lets more
# phrases through to be counted; it never loses one.
FILTER_BITS = 1 << 26
# Phrases after a word that makes up more than this share of all words are dealt by two words.
HOT_SHARE = 4096
TURN = 21

COUNTS = "lang string, prefix string, rest string, n long"


class WordNumbers(dict):
    """Numbers words in the order of their appearance; number 0 is the gap between pieces."""

    def __init__(self):
        super().__init__()
        self.names, self.hashes = [], array("Q")
        self[GAP]

    def __missing__(self, word: bytes) -> int:
        self.names.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, 42))
        number = self[word] = len(self.names) - 1
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def hashes_of(self, numbers: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.hashes, np.uint64)[numbers]


def joined_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase, given that of all but its last word and that of this word."""
    return ((before << np.uint64(TURN)) | (before >> np.uint64(64 - TURN))) ^ word


def phrase_hash(lang: Column, phrase: Column) -> Column:
    """The same hash, of a language and a phrase of words joined by spaces."""
    turned = lambda code: F.shiftleft(code, TURN).bitwiseOR(F.shiftrightunsigned(code, 64 - TURN))
    return F.aggregate(F.split(phrase, " "), F.xxhash64(lang), lambda code, word: turned(code).bitwiseXOR(F.xxhash64(word)))


def filter_of(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase at a place given by its hash; always ``FILTER_BITS`` long."""
    place = phrase_hash(F.col("lang"), F.col("phrase")).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow())
    found = np.zeros(FILTER_BITS // 64, np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def is_known(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(FILTER_BITS - 1)
    return (known[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def frequent_starts(numbers: np.ndarray, hashes: np.ndarray, lang: np.uint64, length: int,
                    known: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``length`` words begin whose shorter parts may both be frequent."""
    if length == 1:
        return np.flatnonzero(numbers)
    codes, solid = joined_hash(np.full(len(hashes), lang), hashes), numbers != 0
    for i in range(1, length - 1):
        codes = joined_hash(codes[:-1], hashes[i:])
        solid = solid[:-1] & (numbers[i:] != 0)
    fine = solid if known is None else solid & is_known(known, codes)
    return np.flatnonzero(fine[:-1] & fine[1:])


def counted(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of some columns of numbers, in order, and how often each comes."""
    bits = int(max(c.max() for c in columns)).bit_length()
    if bits * len(columns) < 64:
        codes = columns[0]
        for column in columns[1:]:
            codes = (codes << bits) | column
        codes, counts = np.unique(codes, return_counts=True)
        return np.column_stack([(codes >> (bits * i)) & ((1 << bits) - 1) for i in reversed(range(len(columns)))]), counts
    return np.unique(np.column_stack(columns), axis=0, return_counts=True)


class PhraseCounter:
    """Counts phrases of one length within a task, and spills them as sorted runs."""

    def __init__(self, length: int, known: np.ndarray | None, hot: np.ndarray):
        self.length, self.known, self.hot = length, known, hot
        self.trie, self.words, self.langs = PhraseTrie(), WordNumbers(), WordNumbers()

    def read(self, lang: bytes, texts: list[bytes]) -> None:
        text = b"\n".join(texts).translate(READ_AS).replace(b"\n", b" " + GAP + b" ")
        language = self.langs[lang]
        before, start = np.zeros(0, np.int64), 0
        while start < len(text):
            stop = text.find(b" ", start + READ_BYTES)
            stop = len(text) if stop < 0 else stop
            numbers = np.concatenate([before, self.words.of(text[start:stop].split())])
            if len(numbers) >= self.length:
                self.count(language, numbers)
            before, start = numbers[len(numbers) - self.length + 1:] if self.length > 1 else before, stop

    def count(self, language: int, numbers: np.ndarray) -> None:
        at = frequent_starts(numbers, self.words.hashes_of(numbers), self.langs.hashes_of(np.array([language]))[0],
                             self.length, self.known)
        if len(at):
            phrases, counts = counted([numbers[at + i] for i in range(self.length)])
            keys = np.column_stack([np.full(len(phrases), language), phrases]).astype(">u4")
            self.trie.add(keys.view(f"V{keys.shape[1] * 4}").ravel().tolist(), counts.tolist())

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest parts of the trie, until ``keep`` phrases are left."""
        while self.trie.size > keep:
            yield self.run(*self.trie.spill(max(keep, self.trie.size - RUN_PHRASES)))
        if not keep:
            self.trie, self.words, self.langs = PhraseTrie(), WordNumbers(), WordNumbers()

    def run(self, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
        numbers = np.frombuffer(b"".join(phrases), ">u4").astype(np.int64).reshape(-1, self.length + 1)
        names = pa.array(self.words.names, pa.binary())
        words = [names.take(pa.array(numbers[:, i])) for i in range(1, self.length + 1)]
        lang = pa.array(self.langs.names, pa.binary()).take(pa.array(numbers[:, 0]))
        joined = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
        nothing = pa.array([b""] * len(phrases), pa.binary())
        prefix, rest = words[0], joined(nothing, *words[1:])
        if self.length > 1:
            first = joined_hash(self.langs.hashes_of(numbers[:, 0]), self.words.hashes_of(numbers[:, 1]))
            hot = pa.array(np.isin(first, self.hot))
            prefix = pc.if_else(hot, joined(*words[:2]), prefix)
            rest = pc.if_else(hot, joined(nothing, *words[2:]), rest)
        texts = [x.cast(pa.string()) for x in (lang, prefix, rest)]
        return pa.RecordBatch.from_arrays([*texts, pa.array(counts, pa.int64())], names=["lang", "prefix", "rest", "n"])


def phrase_counts(texts: DataFrame, length: int, known: np.ndarray | None, hot: np.ndarray) -> DataFrame:
    """How often each phrase of ``length`` words comes in each language.

    ``texts`` has columns lang and text. Phrases with a part that ``known`` lacks are left
    out; without it, all are counted. Each task counts its texts in a trie and spills the
    largest parts of it when it holds too much. Runs are merged by prefix: the first word,
    or the first two where the first is ``hot``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((known, hot))  # at most FILTER_BITS and HOT_SHARE numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(length, *shared.value)
        for batch in batches:
            for part in slices(batch, 1, READ_BYTES):
                groups: dict[bytes, list[bytes]] = {}
                for lang, text in zip(text_bytes(part.column(0)), text_bytes(part.column(1))):
                    groups.setdefault(lang, []).append(text)
                for lang, group in groups.items():
                    counter.read(lang, group)
                if len(counter.words.names) > HELD_WORDS:
                    yield from counter.spill()
                elif counter.trie.size > HELD_PHRASES:
                    yield from counter.spill(HELD_PHRASES // 2)
        yield from counter.spill()

    runs = texts.select("lang", "text").mapInArrow(run, COUNTS)
    return (runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
            .select("lang", F.concat("prefix", "rest").alias("phrase"), F.lit(length).alias("length"), "n"))


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that come ``least`` times or more, and each language's words.

    A phrase is never more frequent than its parts, so each length is counted only where
    both parts that are one word shorter are frequent.
    """
    spark = texts.sparkSession
    folder = fresh_dir(spark, "phrases")
    phrase_counts(texts, 1, None, np.zeros(0, np.uint64)).write.parquet(f"{folder}/length=1")
    words = spark.read.parquet(f"{folder}/length=1")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    everything = totals.agg(F.sum("n")).first()[0] or 0
    # At most HOT_SHARE words can make up this share each.
    hot = words.where(F.col("n") * HOT_SHARE > everything).select(phrase_hash(F.col("lang"), F.col("phrase")).alias("code"))
    codes = np.array([r.code for r in hot.collect()], np.int64).view(np.uint64)
    levels = [words.where(F.col("n") >= least)]
    for length in range(2, longest + 1):
        found = f"{folder}/length={length}"
        phrase_counts(texts, length, filter_of(levels[-1]), codes).where(F.col("n") >= least).write.parquet(found)
        levels.append(spark.read.parquet(found))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    return frequent, totals


def part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 3, least: int = 10,
                 top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase has 2 to ``longest`` words within one piece of text and comes ``least`` times
    or more. Cut in two after any word, it scores a million times its squared count over
    the product of the parts' counts, rounded down; the lowest-scoring cut counts, the
    first of equal ones. A phrase is left out if a longer one holds it and comes at least
    ``covered_percent`` percent as often.

    NULL texts count as empty and NULL languages as ``und``; repeated rows count as often
    as they come; an empty table gives no rows. Ties in score go to the more frequent
    phrase, then to the first in byte order.

    Returns lang, rank (from 1), phrase, a (its count), l and r (the parts' counts), n (all
    words of the language) and score.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col(f"`{text}`").cast("string").alias("text"))
    frequent, totals = frequent_phrases(texts, longest, least)
    candidates = frequent.where(F.col("length") > 1).select("lang", "phrase", "length", F.col("n").alias("a"),
                                                            F.split("phrase", " ").alias("words"))
    halves = candidates.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    halves = halves.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
                           part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    count_of = lambda side, count: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"1000000BD * {exact('a')} * {exact('a')} div ({exact('l')} * {exact('r')})")
    scored = (halves.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inside = candidates.where(F.col("length") > 2).select(
        "lang", "words", "length", "a", F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
    inside = inside.select("lang", "words", "a", "size", F.explode(F.expr("sequence(1, length - size + 1)")).alias("start"))
    covers = inside.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))

    rows = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", (F.xxhash64("phrase") % 64).alias("share"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each share first, so that no language is sorted whole by one task.
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
