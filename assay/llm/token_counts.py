"""Token counts by byte-pair merging, without producing tokens."""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from assay.llm.texts import map_texts

# How byte-level vocabularies split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Counts that a worker process remembers; beyond it the memory starts afresh.
REMEMBERED = 700_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, back to the byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeCounts(dict):
    """Number of tokens of a piece of text, computed on first use.

    ``merges`` maps a pair of symbols to (rank, merged symbol). Symbols below 256 are
    bytes.
    """

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        super().__init__()
        self.merges = merges

    def __missing__(self, piece: str) -> int:
        symbols = list(piece.encode())
        count = len(symbols)
        merges = self.merges
        following = list(range(1, count + 1))
        previous = list(range(-1, count - 1))
        heap = [(found[0], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (found := merges.get(pair))]
        heapify(heap)
        end = len(symbols)
        while heap:
            _, left, pair = heappop(heap)
            right = following[left]
            if right >= end or (symbols[left], symbols[right]) != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left] = merged = merges[pair][1]
            symbols[right] = -1
            after = following[left] = following[right]
            count -= 1
            if after < end:
                previous[after] = left
                if found := merges.get((merged, symbols[after])):
                    heappush(heap, (found[0], left, (merged, symbols[after])))
            before = previous[left]
            if before >= 0 and (found := merges.get((symbols[before], merged))):
                heappush(heap, (found[0], before, (symbols[before], merged)))
        self[piece] = count
        return count


def read_merges(vocabulary: str) -> tuple[dict[tuple[int, int], tuple[int, int]], list[str]]:
    """Merge ranks over symbol numbers, and the strings that count as one token.

    ``vocabulary`` is the text of a byte-level BPE file of the ``tokenizers`` library.
    """
    spec = json.loads(vocabulary)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError("the vocabulary is not byte-level BPE")
    number: dict[str, int] = byte_letters()
    merges = {}
    for rank, merge in enumerate(spec["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merged = number.setdefault(left + right, 256 + rank)
        merges[number[left], number[right]] = (rank, merged)
    return merges, [t["content"] for t in spec["added_tokens"]]


@lru_cache(maxsize=1)
def merge_counts(vocabulary: str) -> tuple[MergeCounts, list[str]]:
    merges, special = read_merges(vocabulary)
    return MergeCounts(merges), special


def token_counts(docs: DataFrame, vocabulary_file: str, keep: list[str], text: str = "text",
                 budget: int = 512) -> DataFrame:
    """Bytes and tokens of each text, and whether the tokens exceed ``budget``.

    Pieces of text are merged with a heap of adjacent pairs over a linked list of
    symbols; the count is the number of bytes minus the merges. Each distinct piece is
    merged once per
    worker process. NULL and empty texts have 0 tokens; repeated rows each keep
    their row; texts of any length are read whole.

    Returns the ``keep`` columns, n_bytes, n_tokens and over_limit.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, a few MB

    def prepare():
        import regex
        counts, special = merge_counts(shared.value)
        split = regex.compile(SPLIT).findall
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

        def count(t: str) -> int:
            if len(counts) > REMEMBERED:
                counts.clear()
            parts = cut.split(t)
            return len(parts) - 1 + sum(sum(map(counts.__getitem__, split(part))) for part in parts)

        def compute(texts: pa.Array) -> list:
            values = [t or "" for t in texts.to_pylist()]
            tokens = [count(t) for t in values]
            return [[len(t.encode()) for t in values], tokens, [n > budget for n in tokens]]

        return compute

    fields = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])
    return map_texts(docs, text, keep, fields, prepare)
