"""Removal of passages that an earlier document already holds, by suffix arrays.

Every 50-byte window of a text has a minimizer: the smallest hash among its 20-byte
strings. Consecutive windows with one minimizer form a piece, and equal windows have
equal minimizers wherever they occur. So pieces can be dealt to tasks by minimizer, and
each task finds all its equal windows with a suffix array over its pieces.

1. Minimizers are counted, and those of a single document are put aside: none of their
   windows repeats.
2. The pieces with other minimizers are cut from the texts and dealt out.
3. Each task sorts the suffixes of its pieces by difference cover; neighbours with the
   same first 50 bytes are equal windows, owned by the smallest document among them.
4. The covered stretches are joined to their documents.

Before anything is dealt out, a task settles what its own documents show: copies of a
piece or minimizer beyond the first are not sent. A passage in a third of all documents
therefore costs a row per task, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.hashed_words import INVERSE, MULTIPLIER, powers_of
from assay.llm.suffixes import equal_prefixes
from assay.llm.texts import slices, text_bytes

WINDOW = 50
SEED = 20  # bytes hashed for minimizers
# Pieces gathered by a task before it sends them on, and bytes in one suffix array.
GATHERED = 400_000
ARRAY_BYTES = 900_000
# Parts of a bucket that can be compared one after the other.
SHARES = 256
SEVERAL = 0  # in place of a document: more than one holds the minimizer


class Cutter:
    """Cuts texts into pieces: runs of windows with the same minimizer."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def pieces(self, texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts; per piece its text's index, first window, end window and minimizer."""
        buffer = b"".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        windows = len(buffer) - WINDOW + 1
        if windows <= 0:
            return buffer, *(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64)
        if len(self.powers) <= len(buffer):
            self.powers, self.inverses = powers_of(MULTIPLIER, len(buffer)), powers_of(INVERSE, len(buffer))
        sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum((np.frombuffer(buffer, np.uint8) + np.uint64(1)) * self.powers[:len(buffer)], out=sums[1:])
        least = (sums[SEED:] - sums[:-SEED]) * self.inverses[:len(buffer) - SEED + 1]
        least ^= least >> np.uint64(29)
        least *= np.uint64(MULTIPLIER)
        least ^= least >> np.uint64(32)
        span, width = WINDOW - SEED + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        ends = np.cumsum(sizes)
        outside = np.zeros(len(buffer) + 1, np.int32)  # windows that reach into the next text
        np.add.at(outside, np.maximum(ends - WINDOW + 1, ends - sizes), 1)
        np.add.at(outside, ends, -1)
        valid = np.cumsum(outside)[:windows] == 0
        new = np.concatenate([[True], (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])])
        new[ends[ends < windows]] = True
        first = np.flatnonzero(new)
        stop = np.append(first[1:], windows)
        keep = valid[first]
        first, stop = first[keep], stop[keep]
        return buffer, np.searchsorted(ends, first, side="right"), first, stop, least[first]


def joined_spans(rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching spans of the same row."""
    if not len(rows):
        return rows, starts, stops
    order = np.lexsort((starts, rows))
    rows, starts, stops = rows[order], starts[order], stops[order]
    group = np.cumsum(np.concatenate([[0], rows[1:] != rows[:-1]]))
    lift = group * (int(stops.max()) + 2)  # so that one running maximum serves all rows
    reach = np.maximum.accumulate(stops + lift)
    new = np.concatenate([[True], starts[1:] + lift[1:] > reach[:-1]])
    last = np.append(new[1:], True)
    return rows[new], starts[new], (reach - lift)[last]


def lists_by_row(rows: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(rows, kind="stable")
    rows, keys = rows[order], keys[order]
    cuts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else []
    for a, b in zip(cuts, [*cuts[1:], len(rows)]):
        yield int(rows[a]), keys[a:b].tobytes()


def shared_minimizers(docs: DataFrame, buckets: int) -> DataFrame:
    """Per document (``row``) the minimizers that another document has too, packed in ``keys``."""
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          names=["bucket", "settled", "keys", "holders"])

    def dealt(rows: np.ndarray, keys: np.ndarray) -> list[tuple]:
        """Settled minimizers, packed for the task that gathers a document's minimizers."""
        target = (rows.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        cuts = np.flatnonzero(np.diff(target[order])) + 1
        return [(int(target[part[0]]), True, keys[part].tobytes(), rows[part].tobytes())
                for part in np.split(order, cuts) if len(part)]

    def judge(keys: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sort by minimizer; where each begins and whether several documents hold it."""
        order = np.lexsort((holders, keys))
        keys, holders = keys[order], holders[order]
        head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        tail = np.append(head[1:], len(keys)) - 1
        return keys, holders, head, (holders[head] != holders[tail]) | (holders[head] == SEVERAL) | (holders[tail] == SEVERAL)

    def gather(batches):
        cutter, held, count = Cutter(), [], 0

        def flush():
            keys, holders, head, several = judge(*map(np.concatenate, zip(*held)))
            repeated = np.repeat(several, np.diff(np.append(head, len(keys))))
            rows = dealt(holders[repeated], keys[repeated])
            keys, holders = keys[head], np.where(several, SEVERAL, holders[head])
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((holders, bucket))
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                low = (keys[part] // np.uint64(buckets)).astype(np.uint32)
                rows.append((int(bucket[part[0]]), False, low.tobytes(), holders[part].tobytes()))
            yield batch_of(rows)

        for batch in batches:
            for part in slices(batch, 1):
                rows = part.column(0).to_numpy()
                _, text, _, _, least = cutter.pieces(text_bytes(part.column(1)))
                if len(text):
                    held.append((key_of(least, buckets), rows[text]))
                    count += len(text)
            if count > 8 * GATHERED:
                yield from flush()
                held, count = [], 0
        if held:
            yield from flush()

    def settle(batches):
        keys, holders = [], []
        for batch in batches:
            settled = batch.column(1)
            yield batch.filter(settled)
            for b, _, k, h in zip(*(c.to_pylist() for c in batch.filter(pc.invert(settled)).columns)):
                low = np.frombuffer(k, np.uint32).astype(np.uint64)
                keys.append((np.uint64(b) << np.uint64(32)) | low)
                holders.append(np.frombuffer(h, np.int64))
        if keys:
            found, owner, head, several = judge(np.concatenate(keys), np.concatenate(holders))
            repeated = np.repeat(several, np.diff(np.append(head, len(found)))) & (owner != SEVERAL)
            low, bucket = found[repeated] & np.uint64(0xFFFFFFFF), found[repeated] >> np.uint64(32)
            if repeated.any():
                yield batch_of(dealt(owner[repeated], restored(low, bucket, buckets)))

    def merge(batches):
        rows, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for batch in batches:
            rows += [np.frombuffer(x, np.int64) for x in batch.column(3).to_pylist()]
            keys += [np.frombuffer(x, np.uint64) for x in batch.column(2).to_pylist()]
        found = list(lists_by_row(np.concatenate(rows), np.concatenate(keys)))
        for i in range(0, len(found), 5000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found[i:i + 5000]), (pa.int64(), pa.binary()))],
                                             names=["row", "keys"])

    packed = "bucket int, settled boolean, keys binary, holders binary"
    return (docs.select("row", "text").mapInArrow(gather, packed).repartition(buckets, "bucket").mapInArrow(settle, packed)
            .repartition(buckets, "bucket").mapInArrow(merge, "row bigint, keys binary"))


def key_of(minimizers: np.ndarray, buckets: int) -> np.ndarray:
    """What is compared of a minimizer: 32 bits, and a bucket from the others."""
    low = minimizers & np.uint64(0xFFFFFFFF)
    return restored(low, (minimizers >> np.uint64(32)) % np.uint64(buckets), buckets)


def restored(low: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
    return low * np.uint64(buckets) + bucket


def covered_pieces(pieces: list[tuple[bytes, int]]) -> Iterator[tuple[int, int, int]]:
    """(piece, first byte, end byte) of what a piece of a smaller document covers too.

    ``pieces`` are distinct texts, each with the smallest document that holds it.
    """
    sizes = np.fromiter((len(p) for p, _ in pieces), np.int64, len(pieces))
    text = np.frombuffer(b"".join(p + b"\0" for p, _ in pieces), np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    symbols = text.astype(np.int64)
    symbols[ends] = 256 + np.arange(len(pieces))  # separators, each of its own
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    starts = np.flatnonzero(np.arange(len(text)) + WINDOW <= ends[owner])
    order, number = equal_prefixes(text, symbols, starts, WINDOW)
    docs = np.fromiter((d for _, d in pieces), np.int64, len(pieces))[owner[order]]
    smallest = np.minimum.reduceat(docs, np.flatnonzero(np.concatenate([[True], np.diff(number) > 0])))
    hit = order[docs > smallest[number]]
    piece = owner[hit]
    begin = hit - (ends - sizes)[piece]
    yield from zip(*(x.tolist() for x in joined_spans(piece, begin, begin + WINDOW)))


def packed_spans(covered: list[tuple[int, int, int]]) -> Iterator[tuple[int, bytes]]:
    """(row, spans) from single spans (row, start, stop), united per row."""
    if covered:
        row, start, stop = joined_spans(*(np.array(c, np.int64) for c in zip(*covered)))
        yield from lists_by_row(row, np.column_stack([start, stop]))


class Holders:
    """The distinct pieces seen so far, each with its smallest document and its places there.

    Places in larger documents are covered: the whole piece stands in a smaller one.
    """

    def __init__(self):
        self.first: dict[tuple[int, bytes], tuple[int, list[int]]] = {}
        self.covered: list[tuple[int, int, int]] = []

    def add(self, minimizer: int, piece: bytes, doc: int, places: list[int]) -> None:
        """``places`` alternates row and start."""
        key = minimizer, piece
        known = self.first.get(key)
        if known is None:
            self.first[key] = doc, places
        elif known[0] == doc:
            known[1].extend(places)
        else:
            if known[0] > doc:
                self.first[key] = doc, places
                places = known[1]
            self.cover(places, 0, len(piece))

    def cover(self, places: list[int], begin: int, end: int) -> None:
        self.covered.extend((row, start + begin, start + end) for row, start in zip(places[::2], places[1::2]))


def repeated_spans(docs: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Per document (``row``) the stretches that a smaller document holds, packed in ``spans``.

    Pieces travel as compressed Arrow batches, one per task and bucket of minimizers.
    """
    kinds = pa.schema([("share", pa.uint8()), ("doc", pa.int64()), ("piece", pa.binary()), ("places", pa.binary())])
    names = ["bucket", "row", "content"]

    def spans_of(covered: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
        rows = list(packed_spans(covered))
        for i in range(0, len(rows), 20_000):
            row, spans = zip(*rows[i:i + 20_000])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(row), pa.int32()), pa.array(row, pa.int64()), pa.array(spans, pa.binary())],
                                             names=names)

    def cut(batches):
        cutter, holders = Cutter(), Holders()

        def flush():
            yield from spans_of(holders.covered)
            if holders.first:
                minimizers = np.fromiter((m for m, _ in holders.first), np.uint64, len(holders.first))
                bucket, share = minimizers % np.uint64(buckets), (minimizers // np.uint64(buckets)) % np.uint64(SHARES)
                order = np.argsort(bucket, kind="stable")
                whole = pa.RecordBatch.from_arrays([
                    pa.array(share.astype(np.uint8)), pa.array([doc for doc, _ in holders.first.values()], pa.int64()),
                    pa.array([piece for _, piece in holders.first], pa.binary()),
                    pa.array([np.array(places, np.int64).tobytes() for _, places in holders.first.values()], pa.binary())],
                    schema=kinds).take(pa.array(order))
                cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) > 0, [True]]))
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, kinds, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                        stream.write_batch(whole.slice(a, b - a))
                    yield pa.RecordBatch.from_arrays([pa.array([int(bucket[order[a]])], pa.int32()), pa.nulls(1, pa.int64()),
                                                      pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=names)
            holders.__init__()

        for batch in batches:
            for part in slices(batch, 3):
                ids, rows, texts = part.column(0).to_pylist(), part.column(1).to_pylist(), text_bytes(part.column(3))
                buffer, text, begin, stop, least = cutter.pieces(texts)
                keys = key_of(least, buckets)
                cuts = np.searchsorted(text, np.arange(len(texts) + 1))
                known = [np.isin(keys[a:b], np.frombuffer(packed or b"", np.uint64))
                          for a, b, packed in zip(cuts[:-1], cuts[1:], part.column(2).to_pylist())]
                at = np.flatnonzero(np.concatenate(known))
                offset = np.cumsum([0, *map(len, texts)])[text[at]]
                for m, t, a, b, o in zip(least[at].tolist(), text[at].tolist(), begin[at].tolist(),
                                         stop[at].tolist(), offset.tolist()):
                    holders.add(m, buffer[a:b + WINDOW - 1], ids[t], [rows[t], a - o])
                if len(holders.first) + len(holders.covered) > GATHERED:
                    yield from flush()
        yield from flush()

    def compare(batches):
        parts = []
        for batch in batches:
            direct = batch.filter(batch.column(0).is_null())
            if direct.num_rows:
                yield direct
            for content in batch.filter(batch.column(0).is_valid()).column(2):
                parts.append(pa.ipc.open_stream(content.as_buffer()).read_all())
        if not parts:
            return
        pieces = pa.concat_tables(parts).sort_by("share").combine_chunks()
        shares = pieces.column("share").to_numpy()
        sizes = np.cumsum(pc.binary_length(pieces.column("piece")).to_numpy())
        start = 0
        while start < len(shares):  # as many whole shares as fit into one suffix array, one at least
            fits = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + ARRAY_BYTES))
            stop = int(np.searchsorted(shares, shares[min(fits, len(shares) - 1)])) if fits < len(shares) else len(shares)
            if stop <= start:
                stop = int(np.searchsorted(shares, shares[start], side="right"))
            holders, part = Holders(), pieces.slice(start, stop - start)
            for doc, piece, places in zip(*(part.column(c).to_pylist() for c in ("doc", "piece", "places"))):
                holders.add(0, piece, doc, np.frombuffer(places, np.int64).tolist())
            found = [(piece, *held) for (_, piece), held in holders.first.items()]
            for i, begin, end in covered_pieces([(piece, doc) for piece, doc, _ in found]):
                holders.cover(found[i][2], begin, end)
            yield from spans_of(holders.covered)
            start = stop

    sent = docs.join(shared, "row", "left").select("doc", "row", "keys", "text").mapInArrow(
        cut, "bucket int, row bigint, content binary")
    return (sent.repartition(buckets, F.coalesce("bucket", F.pmod("row", F.lit(buckets)).cast("int")))
            .mapInArrow(compare, "bucket int, row bigint, content binary")
            .groupBy("row").agg(F.collect_list("content").alias("spans")))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text what a document with a smaller ``key`` already holds.

    Texts are UTF-8 bytes. A byte goes if it lies in a 50-byte string that also starts
    in a document with a smaller key; strings are judged on the given texts, not on what
    is left of them, and don't cross documents.

    Keys are integers. Texts with a NULL key stay whole and take nothing from others;
    rows with equal keys take nothing from each other; NULL texts count as empty. Repeated
    rows keep their rows, and texts of any length are read whole.

    Returns ``key``, n_bytes, removed (the spans taken out, as start and stop) and kept
    (the remaining bytes).
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = F.xxhash64(f"`{key}`", f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").cast("bigint").alias("doc"), F.when(hashed == SEVERAL, 1).otherwise(hashed).alias("row"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    shared = shared_minimizers(rows.where(F.col("doc").isNotNull() & (F.octet_length("text") >= WINDOW)), buckets)
    # Both joins take the same rows by the same key, so the texts are shuffled once.
    spans = repeated_spans(rows, shared, buckets)

    def take_out(batches):
        for batch in batches:
            for part in slices(batch, 2):
                removed, kept, texts = [], [], text_bytes(part.column(2))
                for t, packed in zip(texts, part.column(1).to_pylist()):
                    pairs = np.frombuffer(b"".join(packed or []), np.int64).reshape(-1, 2)
                    _, start, stop = joined_spans(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
                    start, stop = start.tolist(), stop.tolist()
                    removed.append([{"start": a, "stop": b} for a, b in zip(start, stop)])
                    kept.append(b"".join(t[a:b] for a, b in zip([0, *stop], [*start, len(t)])))
                span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list(map(len, texts)), pa.int64()),
                     pa.array(removed, pa.list_(pa.field("element", span))), pa.array(kept, pa.binary())],
                    names=["doc", "n_bytes", "removed", "kept"])

    schema = "doc bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    return (rows.join(spans, "row", "left").select("doc", "spans", "text")
            .mapInArrow(take_out, schema).withColumnRenamed("doc", key))
