"""SimHash fingerprints of documents and the groups of near copies they form."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.texts import map_texts, text_bytes
from assay.operators.components import component_labels
from assay.session import fresh_dir

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Fingerprints that share a trie's root part on average, when tries are laid out.
ROOT_SHARE = 64
# Fingerprints that one task compares with each other; larger groups are cut into blocks.
BLOCK = 20_000
# Node pairs worked on at a time inside a task.
FRONTIER = 1 << 18


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half their hashes set it.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    import xxhash
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in
                       zip(starts[:len(starts) - span + 1].tolist(), ends[span - 1:].tolist())], np.uint64)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and each text's fingerprint as a signed 64-bit number."""
    def prepare():
        def compute(texts: pa.Array) -> list:
            return [np.array([fingerprint(t, words) for t in text_bytes(texts)], np.uint64).view(np.int64)]
        return compute
    return map_texts(docs, text, keep, T.StructType([T.StructField("fingerprint", T.LongType())]), prepare)


def linked_in_tries(keys: np.ndarray, roots: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Join each trie with itself and return, per key, the index of a key it is linked to.

    ``keys`` are sorted 64-bit keys; those with equal ``roots`` (their first ``depth``
    bits among them) form one binary trie. Node pairs are traversed together from the
    root down. Each level adds the bit in which two sibling branches differ, and a
    pair whose differing bits exceed ``budget`` is dropped with all below it. Every
    key gets the smallest index it reaches over the links found.
    """
    n = len(keys)
    label = np.arange(n)
    heads = np.flatnonzero(np.concatenate([[True], roots[1:] != roots[:-1]])) if n else np.empty(0, np.int64)
    ends = np.append(heads[1:], n)
    ones = np.zeros((BITS - depth, n + 1), np.int32)  # ones[d]: set bits at level d before each key
    for d in range(BITS - depth):
        np.cumsum((keys >> np.uint64(BITS - 1 - depth - d)) & np.uint64(1), out=ones[d, 1:])

    def link(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal label
        while len(a):
            a, b = label[a], label[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]

    many = ends - heads > 1
    heads, ends = heads[many], ends[many]
    stack = [(0, heads, ends, heads, ends, np.zeros(len(heads), np.int16))]
    while stack:
        level, a0, a1, b0, b1, spent = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(level, *(x[part] for x in (a0, a1, b0, b1, spent))) for part in (slice(half), slice(half, None))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():  # two keys: count the bits that are left at once
            a, b = a0[single], b0[single]
            below = np.uint64((1 << (BITS - depth - level)) - 1)
            near = spent[single] + np.bitwise_count((keys[a] ^ keys[b]) & below) <= budget
            link(a[near], b[near])
            a0, a1, b0, b1, spent = (x[~single] for x in (a0, a1, b0, b1, spent))
        if not len(a0) or level == BITS - depth:
            continue
        count = ones[level]
        a = a1 - (count[a1] - count[a0])  # where the branch with a set bit begins
        b = b1 - (count[b1] - count[b0])
        same, more = a0 == b0, spent + 1
        apart = ~same
        pairs = [(a0, a, b0, b, spent), (a, a1, b, b1, spent), (a0, a, b, b1, more),
                 tuple(x[apart] for x in (a, a1, b0, b, more))]
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*pairs))
        alive = (a1 > a0) & (b1 > b0) & (spent <= budget) & ~((a0 == b0) & (a1 - a0 == 1))
        if alive.any():
            stack.append((level + 1, *(x[alive] for x in (a0, a1, b0, b1, spent))))
    return label


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``distance`` bits apart.

    The bits are cut into more parts than ``distance``, so two near fingerprints agree
    on some choice of parts. For each choice, the agreeing parts become the root of a
    trie and the trie is joined with itself. With more fingerprints, parts are more and
    roots longer, which keeps tries small; links are the same for any layout. A trie
    too large for one task is cut into blocks, and each pair of blocks is joined.

    ``prints`` has a distinct column ``fingerprint``. Returns pairs ``a``, ``b``:
    enough to connect whatever is linked, at most one per key, trie and block pair.
    """
    total = prints.count()
    parts = distance + 1
    while parts < BITS and total >> (BITS * (parts - distance) // parts) > ROOT_SHARE:
        parts += 1
    cuts = [BITS * i // parts for i in range(parts + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    choices = [sum(masks[i] for i in chosen) for chosen in combinations(range(parts), parts - distance)]
    signed = [c - (1 << BITS) if c >> (BITS - 1) else c for c in choices]

    rows = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(c) for c in signed])).alias("trie", "mask")).select(
        "trie", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("root"), "fingerprint")
    large = (rows.groupBy("trie", "root").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
             .select("trie", "root", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (rows.join(large, ["trie", "root"], "left")
             .withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", F.explode(F.when(F.col("blocks") > 1, F.expr(
                 "filter(sequence(0, blocks - 1), b -> b != own)")).otherwise(F.array(F.lit(0)))))
             .select("trie", "root", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                     "fingerprint"))
    group = ["trie", "root", "one", "two"]

    def join(batches):
        held: list[pa.RecordBatch] = []

        def joined(table: pa.Table):
            trie = table.column("trie").to_numpy()
            columns = [table.column(name).to_numpy() for name in group]
            keys = table.column("fingerprint").to_numpy().view(np.uint64)
            new = np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])
            number = np.cumsum(new)
            for t in np.unique(trie):  # the root's bits come first, the rest follow
                mine = np.flatnonzero(trie == t)
                mask, turned, depth = choices[t], np.zeros(len(mine), np.uint64), 0
                for chosen in (True, False):
                    for a, b, m in zip(cuts, cuts[1:], masks):
                        if bool(mask & m) == chosen:
                            turned = (turned << np.uint64(b - a)) | ((keys[mine] & np.uint64(m)) >> np.uint64(a))
                            depth += (b - a) * chosen
                order = np.lexsort((turned, number[mine]))
                label = linked_in_tries(turned[order], number[mine][order], depth, distance)
                found = np.flatnonzero(label != np.arange(len(label)))
                source = keys[mine][order].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(source[found]), pa.array(source[label[found]])], names=["a", "b"])

        def last_group(batch: pa.RecordBatch) -> int:
            """Where the batch's last group begins."""
            same = np.all([(c := batch.column(name).to_numpy()) == c[-1] for name in group], axis=0)
            return len(same) - int(np.argmin(same[::-1])) if not same.all() else 0

        for batch in batches:
            if not batch.num_rows:
                continue
            cut = last_group(batch)
            first = [batch.column(name)[0].as_py() for name in group]
            if held and (cut or first != [held[-1].column(name)[-1].as_py() for name in group]):
                yield from joined(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield from joined(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield from joined(pa.Table.from_batches(held))

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(join, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                     distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document with its fingerprint and the smallest key among its near copies.

    Documents are linked when their fingerprints differ in at most ``distance`` bits,
    and a group is whatever links reach. Equal fingerprints are collapsed before the
    search, so thousands of copies cost as much as one. NULL texts, empty texts and
    texts without words have fingerprint 0 and are linked like any other; repeated rows
    keep their rows; a NULL key is never the smallest unless its group has no other.

    Returns ``key``, fingerprint (16 hexadecimal digits) and component_id.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "simhash")
    fingerprints(docs, [key], text, words).withColumnRenamed(key, "key").write.parquet(f"{work}/documents")
    documents = spark.read.parquet(f"{work}/documents")
    documents.groupBy("fingerprint").agg(F.min("key").alias("first")).write.parquet(f"{work}/fingerprints")
    prints = spark.read.parquet(f"{work}/fingerprints")
    labels = component_labels(near_links(prints.select("fingerprint"), distance))
    grouped = prints.join(labels, prints.fingerprint == labels.node, "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return documents.join(found, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
