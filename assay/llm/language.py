"""Predicts the language of texts with a string kernel."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.hashed_words import MULTIPLIER
from assay.llm.texts import fresh_name, map_texts, text_bytes

# Documents that the classifier is fitted to, and landmarks among them, at most, over all
# languages; each language gets an equal share.
TRAINING_DOCUMENTS = 6_000
LANDMARKS = 96
# Landmarks are held by every task, so they are chosen among texts of these lengths, in bytes.
LANDMARK_BYTES = (200, 20_000)
# The spectrum: runs of 1 to so many bytes.
LONGEST_RUN = 4
TABLE_BITS = 21
PENALTY = 1e-3
# Texts compared with the landmarks at once, and bytes of them read at once.
ROWS = 64
PIECE = 1 << 20
UNKNOWN = "und"

# Letters in lower case and all bytes above ASCII stay; anything else parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def runs_of(letters: np.ndarray, length: int) -> np.ndarray:
    """Each run of ``length`` bytes as one number; the number also tells its length."""
    code = np.full(max(0, len(letters) - length + 1), length, np.uint64)
    for i in range(length):
        code = (code << np.uint64(8)) | letters[i:i + len(code)]
    return code


class Spectrum:
    """The byte runs that landmarks hold, and which of them other texts hold."""

    def __init__(self, landmarks: list[bytes]):
        sets = [np.unique(np.concatenate([runs_of(np.frombuffer(t.translate(LETTERS), np.uint8), n)
                                          for n in range(1, LONGEST_RUN + 1)])) for t in landmarks]
        runs, holders = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        runs = runs[holders > 1] if len(landmarks) > 1 else runs
        # A run whose place in the table is taken by an earlier one is left out.
        places, first = np.unique(self.place(runs), return_index=True)
        self.runs = runs[first]
        self.table = np.full(1 << TABLE_BITS, len(first), np.int32)
        self.table[places] = np.arange(len(first))

    @staticmethod
    def place(runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint64(MULTIPLIER)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def presence(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: 1 for each known run it holds, scaled to length 1."""
        known = np.append(self.runs, np.uint64(0))
        letters = np.frombuffer(b" ".join([*texts, b""]).translate(LETTERS), np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        held = np.zeros((len(texts), len(known)), np.float32)
        for start in range(0, len(letters), PIECE):
            piece = letters[start:start + PIECE + LONGEST_RUN - 1]
            inside = np.diff(np.clip(ends, start, start + len(piece)), prepend=start)
            owner = np.repeat(np.arange(len(texts)), inside)
            for length in range(1, LONGEST_RUN + 1):
                runs = runs_of(piece, length)
                slot = self.table[self.place(runs)]
                found = (known[slot] == runs) & (owner[:len(runs)] == owner[length - 1:])
                held[owner[:len(runs)][found], slot[found]] = 1
        held = held[:, :-1]
        return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


@dataclass
class Landmarks:
    """Texts that others are compared with by the normalised presence kernel."""
    texts: list[bytes]

    def __post_init__(self):
        self.spectrum = Spectrum(self.texts)
        self.held = self.spectrum.presence(self.texts).T if self.texts else np.zeros((0, 0), np.float32)

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: its kernel value with each landmark, a few texts at a time."""
        return np.concatenate([self.spectrum.presence(texts[i:i + ROWS]) @ self.held for i in range(0, len(texts), ROWS)])


def ridge(kernels: np.ndarray, among: np.ndarray, languages: np.ndarray, count: int, penalty: float) -> np.ndarray:
    """Weights that turn kernel values with the landmarks into one score per language.

    ``among`` holds the kernel between landmarks. By the Nyström method its inverse root
    maps kernel values to features, on which each language is fitted against the rest.
    """
    values, vectors = np.linalg.eigh(among.astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = np.column_stack([kernels @ root, np.ones(len(kernels))])
    is_language = np.equal.outer(languages, np.arange(count)).astype(float)
    # Every language weighs the same, however many examples it has.
    weight = (1 / np.maximum(is_language.sum(axis=0), 1))[languages][:, None]
    pull = np.diag(np.append(np.full(len(root), penalty), 1e-9))
    found = np.linalg.solve((features * weight).T @ features + pull, (features * weight).T @ is_language)
    return np.vstack([root @ found[:-1], found[-1:]])


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: list[bytes]
    weights: np.ndarray

    def predictor(self):
        """A function from texts to the best language of each and its score; NULL is unknown."""
        marks = Landmarks(self.landmarks)

        def predict(texts: pa.Array) -> list:
            read = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False)) if self.languages else []
            names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if len(read):
                scores = marks.kernel(text_bytes(texts.take(pa.array(read)))) @ self.weights[:-1] + self.weights[-1]
                sure[read] = np.clip(scores.max(axis=1), 0, 1)
                for row, best in zip(read, scores.argmax(axis=1)):
                    names[row] = self.languages[best]
            return [names, sure]

        return predict


def train_languages(examples: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    documents: int = TRAINING_DOCUMENTS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit the classifier to at most ``documents`` of the examples, an equal share per language.

    They are chosen by a hash of their key and text, so the choice is the same in every
    run. Examples without a language or a letter are left out. More languages than
    ``documents`` get one example each.
    """
    known = examples.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").cast("string").alias("text"),
                            F.xxhash64(F.col(f"`{key}`").cast("string"), F.col(f"`{text}`").cast("string")).alias("order"))
    known = known.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], [], np.zeros((1, 0)))

    def chosen(rows: DataFrame, total: int) -> DataFrame:
        share = max(1, total // len(languages))
        # The smallest hashes of each language, first within parts of it: no language is sorted by one task.
        part = Window.partitionBy("lang", F.col("order") % 64).orderBy("order")
        few = rows.withColumn("place", F.row_number().over(part)).where(F.col("place") <= share)
        return few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(
            F.col("place") <= share).select(*rows.columns)

    sized = known.where(F.octet_length("text").between(*LANDMARK_BYTES))
    limits = chosen(sized.select("lang", "order"), landmarks)
    marks = sized.join(F.broadcast(limits), ["lang", "order"]).dropDuplicates(["lang", "order"]).orderBy("lang", "order")
    texts = [r.text.encode() for r in marks.select("text").collect()]
    if not texts:  # only very short or very long examples
        texts = [name.encode() for name in languages]
    sample = known.join(F.broadcast(chosen(known.select("lang", "order"), documents)), ["lang", "order"])
    fields = T.StructType([T.StructField("kernel", T.BinaryType())])

    def prepare():
        model = Landmarks(texts)
        return lambda batch: [[row.tobytes() for row in model.kernel(text_bytes(batch)).astype(np.float32)]]

    rows = map_texts(sample, "text", ["lang", "order"], fields, prepare).dropDuplicates(["lang", "order"]).orderBy(
        "lang", "order").toPandas()
    kernels = np.frombuffer(b"".join(rows.kernel), np.float32).reshape(len(rows), len(texts))
    weights = ridge(kernels, Landmarks(texts).kernel(texts), np.searchsorted(languages, rows.lang), len(languages), PENALTY)
    return LanguageModel(languages, texts, weights)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The language of each text and how sure the model is, from 0 to 1.

    Only the text is looked at, all of it. NULL texts and texts without a letter are
    ``und`` with score 0, and so is every text if the model has learned no language.
    Repeated rows get equal results; an empty table gives no rows.

    Returns ``keep``, lang_pred and score.
    """
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    read = fresh_name(docs.columns, "readable_text")
    lettered = docs.withColumn(read, F.when(F.col(f"`{text}`").cast("string").rlike(r"\p{L}"), F.col(f"`{text}`")))
    return map_texts(lettered, read, keep, fields, model.predictor)
