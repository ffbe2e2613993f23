"""Rearranges texts so that a model learns to fill in a missing middle part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.boundaries import Boundaries
from assay.llm.texts import fresh_name, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
# Of 100 texts, so many are rearranged, and of these so many have their suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

FIELDS = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                       T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                       T.StructField("output", T.StringType())])


def draws(digests: pa.Array) -> np.ndarray:
    """Four unsigned numbers per row: the first 32 hex digits of its digest, eight at a time."""
    head = b"".join(d[:32] for d in digests.cast(pa.binary()).to_pylist())
    return np.frombuffer(bytes.fromhex(head.decode()), ">u4").reshape(-1, 4).astype(np.int64)


def rearranged(texts: list[bytes], drawn: np.ndarray, changed: int, suffix_first: int) -> list[list]:
    """``FIELDS`` of each text, by columns.

    The set of places where a character starts covers all texts at once; the byte behind
    each text belongs to it as well, since a cut may fall there.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    cuts = Boundaries((joined & 0xC0) != 0x80)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    places = np.add.reduceat((joined & 0xC0) != 0x80, starts[:-1], dtype=np.int64)
    first = np.cumsum(places) - places
    pair = np.sort(drawn[:, :2] % places[:, None], axis=1)
    offsets = cuts.select((pair + first[:, None]).ravel()).reshape(-1, 2) - starts[:-1, None]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    forms, outputs = [], []
    for text, (a, b), (_, _, change, order) in zip(texts, offsets.tolist(), drawn.tolist()):
        if not text or change % 100 >= changed or any(m in text for m in marks):
            form, parts = "plain", [text]
        elif order % 100 < suffix_first:
            form, parts = "spm", [marks[1], text[b:], marks[0], text[:a], marks[2], text[a:b]]
        else:
            form, parts = "psm", [marks[0], text[:a], marks[1], text[b:], marks[2], text[a:b]]
        forms.append(form)
        outputs.append(b"".join(parts))
    moved = np.array(forms) != "plain"
    lengths = [pa.array(x, pa.int64(), mask=~moved) for x in (pair[:, 0], pair[:, 1] - pair[:, 0])]
    return [places - 1, forms, *lengths, pa.array(outputs, pa.binary()).cast(pa.string())]


def fill_in_middle(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", seed: str = "1",
                   changed: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, into: str = "fim") -> DataFrame:
    """Cut each text at two random characters and move its middle part to the end.

    The cuts and the form depend only on ``seed`` and the row's ``key``, so every run
    gives the same. Form psm is <P>prefix<S>suffix<M>middle, spm is
    <S>suffix<P>prefix<M>middle. A text stays as it is (plain) if it is empty, holds one
    of the markers, or is drawn to stay; then it has no part lengths. NULL texts count as
    empty and NULL keys as empty keys; repeated rows get equal results; an empty table
    gives no rows. Texts are cut whole, however long they are.

    Returns ``keep`` and the struct ``into`` with ``FIELDS``; ``n`` counts characters.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    picked = docs.select(*[F.col(f"`{name}`") for name in keep], drawn.alias(fresh_name(keep, "drawn")),
                         F.col(f"`{text}`").cast("string").alias(fresh_name(keep, "text_to_cut")))
    schema = T.StructType([*picked.schema.fields[:-2], T.StructField(fresh_name(keep, into), FIELDS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                made = rearranged(text_bytes(part.column(part.num_columns - 1)), draws(part.column(part.num_columns - 2)),
                                  changed, suffix_first)
                struct = pa.StructArray.from_arrays([pa.array(x) if not isinstance(x, pa.Array) else x for x in made],
                                                    names=FIELDS.names)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], struct], names=schema.names)

    return picked.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    parts = F.split(output, MARKERS)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
