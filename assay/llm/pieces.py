"""Encoding texts into the pieces of a SentencePiece model, and decoding them."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import pairwise
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from assay.llm.texts import map_texts

MARK = "▁"  # stands for a space, and begins every word
# Judged pairs of pieces, and bytes of encoded words, that a worker process remembers;
# beyond it the memory starts afresh. Words have no bound where texts have no spaces.
REMEMBERED = 700_000
REMEMBERED_BYTES = 160 << 20
ENTRY_BYTES = 60  # of the dictionary itself, for each word


class PrefixEncoder:
    """Encodes marked words of a merge-based (BPE) vocabulary.

    ``scores`` maps each piece to its score; the merge with the highest score comes
    first. Two neighbouring pieces are stable if merging their joint text leaves just
    these two; a word's encoding is its only path of stable pieces. A Viterbi pass finds
    it: a step between stable pieces scores 0, any other is excluded, and every prefix
    keeps the last piece of its path. That piece depends on the prefix alone, so words
    in sorted order reuse what they share with the word before: a depth-first walk
    through the trie of words.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.stable: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging neighbours, best score first."""
        score, none = self.scores.get, float("-inf")
        parts = list(text)
        joint = [score(a + b, none) for a, b in pairwise(parts)]
        while joint and (best := max(joint)) > none:
            i = joint.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joint):
                joint[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def encode_sorted(self, words: list[str]):
        """Yield the pieces of each word; ``words`` are distinct and sorted."""
        scores, stable, longest = self.scores, self.stable, self.longest
        last: list[str] = [""]  # last piece of each prefix's path
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = word[start:end]
                    if piece not in scores and end - start > 1:
                        continue
                    pair = (last[start], piece)
                    fits = stable.get(pair)
                    if fits is None:
                        fits = stable[pair] = self.merged(pair[0] + piece) == [p for p in pair if p]
                    if fits:
                        last.append(piece)
                        break
            path, end = [], len(word)
            while end:
                path.append(last[end])
                end -= len(last[end])
            yield path[::-1]
            before = word


class PieceCoder:
    """Encodes and decodes texts with a SentencePiece model, read from its bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = f"  a\n b ﬁ{MARK} "
        if library.normalize(probe) != MARK + probe.replace(" ", MARK):
            raise ValueError("the model changes characters or white space")
        self.number: dict[str, int] = {}
        self.byte_numbers = [0] * 256
        self.written = [b""] * library.vocab_size()
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_numbers[value], self.written[i] = i, bytes([value])
            elif not library.is_control(i) and not library.is_unknown(i):
                self.number[piece], self.written[i] = i, piece.replace(MARK, " ").encode()
        self.encoder = PrefixEncoder({piece: library.get_score(i) for piece, i in self.number.items()})
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def numbers(self, pieces: list[str]) -> bytes:
        try:
            return array("i", [self.number[p] for p in pieces]).tobytes()
        except KeyError:  # a character outside the vocabulary is written as its bytes
            return array("i", [i for p in pieces for i in (
                [self.number[p]] if p in self.number else [self.byte_numbers[b] for b in p.encode()])]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece numbers of each text; new words are encoded together, in sorted order."""
        known = self.known
        if self.known_bytes > REMEMBERED_BYTES:
            known.clear()
            self.known_bytes = 0
        if len(self.encoder.stable) > REMEMBERED:
            self.encoder.stable.clear()
        split = [marked_words(t) for t in texts]
        new = sorted({w for words in split for w in words}.difference(known))
        known.update(zip(new, map(self.numbers, self.encoder.encode_sorted([MARK + w for w in new]))))
        self.known_bytes += sum(getsizeof(w) + getsizeof(known[w]) + ENTRY_BYTES for w in new)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, numbers: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, numbers.tolist()))[1:].decode(errors="replace")


def marked_words(text: str) -> list[str]:
    """A text's words, each with the marks of the spaces before it but for the first mark."""
    if not text:
        return []
    words = text.split(" ")
    if MARK in text or "" in words:
        return [w[1:] for w in re.findall(f"{MARK}+[^{MARK}]*", MARK + text.replace(" ", MARK))]
    return words


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """The coder of this worker process, with what it has encoded so far."""
    return PieceCoder(model)


def encode_and_decode(docs: DataFrame, model_file: str, keep: list[str], text: str = "text",
                      into: str | None = None) -> DataFrame:
    """Piece numbers of each text, and the text decoded from them.

    Takes merge-based models that keep white space and change no characters. Numbers
    equal those of the SentencePiece library, without begin and end pieces; characters
    outside the vocabulary become bytes. Decoding gives back the text, with a space for
    the word mark itself. NULL and empty texts have no pieces and decode to an empty
    text; repeated rows keep their rows; texts of any length are read whole.

    Returns the ``keep`` columns, token_ids, n_tokens and decoded.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, under a MB

    def prepare():
        coder = piece_coder(shared.value)

        def compute(texts: pa.Array) -> list:
            ids = coder.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            return [lists.cast(pa.list_(pa.field("element", pa.int32()))), np.diff(ends).astype(np.int64),
                    list(map(coder.decode, ids))]

        return compute

    fields = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.LongType()), T.StructField("decoded", T.StringType())])
    return map_texts(docs, text, keep, fields, prepare, into)
