"""Finding benchmark passages inside documents by a prefix-filtered set join."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.hashed_words import WORD_BYTES, Splitter, Words
from assay.llm.texts import map_texts, slices, text_bytes

WINDOW_WORDS = 10
# Words per shingle; shorter windows use shingles as long as themselves.
SHINGLE_WORDS = 5
# Benchmark bytes held by a task at a time; a larger benchmark is matched in blocks.
BLOCK_BYTES = 32 << 20


@dataclass
class WindowIndex:
    """Benchmark windows under their rarest shingle, sorted by the shingle's length and hash.

    A window lies in a text only if all its shingles do, so the first one in the order
    of rarity is the whole prefix that has to be looked up. Windows are places in the
    benchmark's words, so that a block of a benchmark takes a few times its own size.
    """
    words: Words
    first: np.ndarray  # a window's first word
    size: np.ndarray  # its number of words
    shingle: np.ndarray
    length: np.ndarray
    offset: np.ndarray  # where in the window the shingle begins
    holders: np.ndarray  # the items of the first window, of the second, and so on, as places in ``items``
    bounds: np.ndarray  # holders before each window, and at last the number of all
    items: list[str]


def benchmark_words(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The words of all texts, and a number for each that equal words share."""
    known: dict[bytes, int] = {}
    parts, numbers = [], [np.empty(0, np.int64)]
    for text in texts:
        words = text.encode().translate(WORD_BYTES).split()
        parts.append(b" ".join(words))
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
    number, split, distinct = np.concatenate(numbers), Splitter(), list(known)
    hashes = np.concatenate([np.empty(0, np.uint64), *(
        split.words([b" ".join(distinct[i:i + 20_000])]).hashes for i in range(0, len(distinct), 20_000))])
    ends = np.cumsum(np.fromiter(map(len, distinct), np.int64, len(distinct))[number] + 1) - 1
    starts = np.append(0, ends + 1)[:-1]
    return Words(b" ".join(filter(None, parts)), starts, ends, hashes[number], np.cumsum([0, *map(len, numbers[1:])])), number


def places(words: Words, length: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a shingle of ``wanted`` (sorted, distinct) begins, and which one it is."""
    hashes = words.shingles(length)
    if not len(hashes) or not len(wanted):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    marks = np.zeros(1 << 20, bool)
    marks[wanted >> np.uint64(44)] = True
    at = np.flatnonzero(marks[hashes >> np.uint64(44)])
    slot = np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)
    hit = wanted[slot] == hashes[at]
    return at[hit], slot[hit]


def shingle_frequencies(docs: DataFrame, text: str, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the ``wanted`` shingles, given by length, occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    picked = docs.select(F.col(f"`{text}`").cast("string").alias("text"))

    def count(batches):
        split = Splitter()
        totals = {length: np.zeros(len(hashes), np.int64) for length, hashes in shared.value.items()}
        for batch in batches:
            for part in slices(batch, 0):
                words = split.words(text_bytes(part.column(0)))
                for length, hashes in shared.value.items():
                    totals[length] += np.bincount(places(words, length, hashes)[1], minlength=len(hashes))
        for length, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), length)), pa.array(seen), pa.array(counts[seen])],
                                             names=["length", "slot", "n"])

    # One row per shingle of the benchmark block, which is bounded.
    rows = (picked.mapInArrow(count, "length bigint, slot bigint, n bigint")
            .groupBy("length", "slot").agg(F.sum("n").alias("n")).toArrow())
    lengths, slots, n = (rows.column(c).to_numpy() for c in ("length", "slot", "n"))
    found = {length: np.zeros(len(hashes), np.int64) for length, hashes in wanted.items()}
    for length, counts in found.items():
        counts[slots[lengths == length]] = n[lengths == length]
    return found


def index_windows(docs: DataFrame, text: str, items: list[tuple[object, str]], size: int) -> WindowIndex:
    """Find the distinct windows and the rarest shingle of each, by its occurrences in the documents."""
    words, number = benchmark_words([t for _, t in items])
    names: dict[str, int] = {}
    owner = np.array([names.setdefault(str(item), len(names)) for item, _ in items], np.int64)
    counts = np.diff(words.bounds)
    windows = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    begin, holder = np.repeat(words.bounds[:-1], windows) + within, np.repeat(owner, windows)
    long = np.repeat(np.minimum(counts, size), windows)

    # Equal runs of 2, 4, 8 words get one number, then equal windows, made up of such runs.
    runs = {1: number}
    while 2 * max(runs) <= min(size, max(long, default=0)):
        n = max(runs)
        following = np.append(runs[n][n:], np.zeros(n, np.int64))
        runs[2 * n] = np.unique(runs[n] * (runs[n].max() + 1) + following, return_inverse=True)[1]
    window, first = np.zeros(len(begin), np.int64), [np.empty(0, np.int64)]
    for n in np.unique(long).tolist():
        at = np.flatnonzero(long == n)
        code, k = np.zeros(len(at), np.int64), 0
        for run in sorted(runs, reverse=True):
            if n & run:
                code = np.unique(code * (runs[run].max() + 1) + runs[run][begin[at] + k], return_inverse=True)[1]
                k += run
        _, one, code = np.unique(code, return_index=True, return_inverse=True)
        window[at] = code + sum(map(len, first))
        first.append(at[one])
    first = np.concatenate(first)
    begin, long = begin[first], long[first]

    length = np.minimum(long, SHINGLE_WORDS)
    shingles = {n: words.shingles(n) for n in np.unique(length).tolist()}
    wanted = {}
    for n, hashes in shingles.items():
        used = np.zeros(len(hashes), bool)
        for k in range(size - n + 1):
            used[begin[(length == n) & (k + n <= long)] + k] = True
        wanted[n] = np.unique(hashes[used])
    frequency = shingle_frequencies(docs, text, wanted) if wanted else {}
    shingle, offset = np.zeros(len(begin), np.uint64), np.zeros(len(begin), np.int64)
    least = np.full(len(begin), np.iinfo(np.int64).max)
    for n, hashes in shingles.items():
        for k in range(size - n + 1):
            at = np.flatnonzero((length == n) & (k + n <= long))
            here = hashes[begin[at] + k]
            seen = frequency[n][np.searchsorted(wanted[n], here)]
            rarer = seen < least[at]
            at = at[rarer]
            least[at], shingle[at], offset[at] = seen[rarer], here[rarer], k

    order = np.lexsort((shingle, length))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    held = np.unique(place[window] * max(1, len(names)) + holder)
    bounds = np.searchsorted(held, np.arange(len(order) + 1) * max(1, len(names)))
    return WindowIndex(replace(words, hashes=np.empty(0, np.uint64)), begin[order], long[order], shingle[order], length[order],
                       offset[order], held % max(1, len(names)), bounds, list(names))


def mark_windows(words: Words, index: WindowIndex, lengths: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """Yield (first word, end word, window) for each occurrence of a benchmark window."""
    for length, (distinct, begin, end) in lengths.items():
        at, slot = places(words, length, distinct)
        text = np.searchsorted(words.bounds, at, side="right") - 1
        for p, s, t in zip(at.tolist(), slot.tolist(), text.tolist()):
            for row in range(begin[s], end[s]):
                first, begin_there, size = p - int(index.offset[row]), int(index.first[row]), int(index.size[row])
                if (first >= words.bounds[t] and first + size <= words.bounds[t + 1]
                        and words.between(first, first + size) == index.words.between(begin_there, begin_there + size)):
                    yield first, first + size, row


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                   item: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS,
                   into: str = "hits") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Words are runs of letters and digits, ASCII letters in lower case. A passage is
    any ``size`` consecutive words of an item, or a shorter item as a whole. Of each
    passage only its rarest shingle is looked up; where it occurs, the passage must fit
    between the text's ends at the right offset, and its words are compared.

    The benchmark is taken in blocks of bounded size, one pass over the documents each.
    NULL or wordless texts and items have no words and match nothing; repeated items
    and rows count like others; an empty benchmark hits nothing.

    Returns the ``keep`` columns and a struct ``into`` of n_words, words (positions of
    the words hit) and items (sorted identifiers, as strings).
    """
    items = benchmark.select(F.col(f"`{item}`").alias("item"), F.col(f"`{item_text}`").alias("words")).where(
        "item IS NOT NULL AND words IS NOT NULL")
    total = items.agg(F.coalesce(F.sum(F.length(F.col("words").cast("binary"))), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_BYTES
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("words", T.ArrayType(T.IntegerType())),
                           T.StructField("items", T.ArrayType(T.StringType()))])
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(index_windows(docs, text, [tuple(r) for r in mine], size))

        def prepare(shared=shared):
            index = shared.value
            split = Splitter()
            lengths = {}
            for length in np.unique(index.length).tolist():
                at = np.flatnonzero(index.length == length)
                distinct, begin, count = np.unique(index.shingle[at], return_index=True, return_counts=True)
                lengths[length] = distinct, at[0] + begin, at[0] + begin + count

            def compute(texts: pa.Array) -> list:
                words = split.words(text_bytes(texts))
                hit = np.zeros(len(words.starts) + 1, np.int32)
                holders: dict[int, set[str]] = {}
                for first, stop, window in mark_windows(words, index, lengths):
                    hit[first] += 1
                    hit[stop] -= 1
                    row = int(np.searchsorted(words.bounds, first, side="right")) - 1
                    holders.setdefault(row, set()).update(
                        index.items[i] for i in index.holders[index.bounds[window]:index.bounds[window + 1]].tolist())
                places_hit = np.flatnonzero(np.cumsum(hit))
                cuts = np.searchsorted(places_hit, words.bounds)
                return [np.diff(words.bounds),
                        [places_hit[a:b] - o for a, b, o in zip(cuts[:-1], cuts[1:], words.bounds[:-1])],
                        [sorted(holders.get(row, ())) for row in range(len(texts))]]
            return compute

        column = into if found is None else into + "_more"
        if found is None:
            found = map_texts(docs, text, keep if blocks == 1 else [*dict.fromkeys([*keep, text])], fields, prepare, into)
        else:
            found = map_texts(found, text, found.columns, fields, prepare, column).withColumn(into, F.struct(
                F.col(f"{into}.n_words").alias("n_words"),
                F.array_sort(F.array_union(f"{into}.words", f"{column}.words")).alias("words"),
                F.array_sort(F.array_union(f"{into}.items", f"{column}.items")).alias("items"))).drop(column)
    return found.select(*[F.col(f"`{name}`") for name in keep], into)
