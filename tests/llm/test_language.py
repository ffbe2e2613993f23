"""Predicted languages on held-out documents, and the kernel against its plain definition."""

import math

import pytest
from pyspark.sql import functions as F

from assay.llm import language, queries


def test_held_out_documents_get_their_language(spark, sf001):
    found = queries.predicted_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[1] > 200 and right[0] > 0.98


def test_kernel_counts_common_runs():
    marks = ["Das Haus, die Maus", "the house and the mouse", "la maison", "das ist die Maus"]
    others = ["", "die  MAUS!", "é", "a mouse", "the house and the mouse"]
    runs = lambda t: {t[i:i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
    clean = lambda t: t.encode().translate(language.LETTERS)
    held = [runs(clean(t)) for t in marks]
    known = {r for s in held for r in s if sum(r in o for o in held) > 1}
    model = language.Landmarks([t.encode() for t in marks])
    assert len(model.spectrum.runs) == len(known)  # none of these few runs lost its place in the table
    for t, row in zip(others, model.kernel([t.encode() for t in others])):
        # A text is read with the space that follows it.
        mine = known & runs(clean(t) + b" ")
        for mark, value in zip(marks, row):
            other = known & runs(clean(mark) + b" ")
            expected = len(mine & other) / math.sqrt(len(mine) * len(other)) if mine and other else 0
            assert value == pytest.approx(expected, abs=1e-6)


def test_odd_texts_and_few_examples(spark):
    """Made-up lines in two languages."""
    german = ["der Hund und die Katze sind nicht hier", "wir haben das Haus mit einem Garten"]
    english = ["the dog and the cat are not here", "we have the house with a garden"]
    rows = [(i, t * 9, lang) for i, (t, lang) in enumerate([*((t, "de") for t in german), *((t, "en") for t in english)] * 3)]
    odd = [(100, None, "en"), (101, "", "en"), (102, "12 345 !?", "en"), (103, "die Katze und das Haus " * 90_000, None), (103, "the cat", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("mine"))
    model = language.train_languages(docs)
    assert model.languages == ["de", "en"]
    found = language.predict_languages(docs.drop("score"), model, ["doc_id", "text"]).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    got = {(r.doc_id, (r.text or "")[:7]): r.lang_pred for r in found}
    assert [got[k] for k in [(100, ""), (101, ""), (102, "12 345 "), (103, "die Kat"), (103, "the cat")]] == ["und"] * 3 + ["de", "en"]
    assert all(got[i, t[:7]] == lang for i, t, lang in rows)

    none = language.train_languages(docs.where(F.lit(False)))
    assert {r.lang_pred for r in language.predict_languages(docs, none, ["doc_id"]).collect()} == {"und"}
    assert language.predict_languages(docs.where(F.lit(False)), model, ["doc_id"]).collect() == []
