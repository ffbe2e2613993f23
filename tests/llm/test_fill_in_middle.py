"""Rearranged texts against a plain version, and back again."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay.llm import queries
from assay.llm.boundaries import Boundaries
from assay.llm.fill_in_middle import fill_in_middle


@pytest.mark.parametrize("share", [0, 0.001, 0.3, 0.6, 0.9999, 1])
def test_members_are_found_by_rank(share):
    rng = np.random.default_rng(3)
    mask = rng.random(150_000) < share
    members, held = np.flatnonzero(mask), Boundaries(mask)
    ranks = rng.permutation(len(members))[:2000]
    assert len(held) == len(members) and (held.select(ranks) == members[ranks]).all()


def plainly(key, text):
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    text = text or ""
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_rearranged_and_restored(spark, tmp_path):
    texts = ["", None, "x", "é", "<P", "a<P>b", "<S<S", "S><M", "日本語\n😀 text", "\0\n\n", "ab " * 60_000, "ж" * 70_000]
    rows = [(i, texts[i % len(texts)], "kept", i) for i in range(300)] + [(None, "no key", "kept", 1), (7, "again", "kept", 2)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, drawn string, fim int").repartition(3)
    found = fill_in_middle(docs, ["doc_id", "text", "drawn", "fim"]).collect()
    assert len(found) == len(rows)
    assert all(tuple(r[-1]) == plainly(r.doc_id, r.text) and r.drawn == "kept" for r in found)

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.middle_last_texts(spark, str(tmp_path)).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    made = [(k, *plainly(k, t)[:4], digest(plainly(k, t)[4]), digest(t or "")) for k, t, *_ in rows]
    assert sorted(map(tuple, out), key=str) == sorted(made, key=str)
    assert fill_in_middle(docs.where(F.lit(False)), ["doc_id"]).collect() == []
