"""Each stage of the corpus pipeline on odd rows, and on tables without rows or without the optional column."""

import random

import pytest

import corpus_pipeline as pipeline
from assay.llm import secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, hits int, secrets int"


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(90))
    texts = [prose() for _ in range(5)]
    # The credential is made up for the test.
    return [(1, texts[0]), (2, texts[0]), (2, texts[0]), (3, texts[1]), (4, texts[2] + " token = 'hunter2hunter2'"), (5, None), (6, ""),
            (None, texts[3]), (7, texts[4]), (7, texts[1].upper())]


@pytest.fixture(scope="module")
def docs(spark, made_up):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "r", 1, 2) for i, t in made_up], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, made_up, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([("b1", " ".join(made_up[8][1].split()[20:40]))], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_stages_decide_as_stated(spark, docs, tables, made_up):
    by_text = lambda found: sorted(found, key=str)
    assert rows(pipeline.quality_rules(spark, docs, tables)) == by_text((i, t) for i, t in made_up if t)
    wordless = (5, None)
    assert rows(pipeline.near_copies(spark, docs, tables)) == by_text([made_up[0], made_up[3], made_up[4], wordless, made_up[7], made_up[8]])
    assert rows(pipeline.benchmark_passages(spark, docs, tables)) == by_text(row for row in made_up if row != made_up[8])
    masked = dict(rows(pipeline.secrets(spark, docs.where("doc_id in (4, 5)"), tables)))
    assert secrets.MASK in masked[4] and "hunter2" not in masked[4] and masked[5] is None
    assert pipeline.piece_numbers(spark, docs, tables).where("size(token_ids) = n_tokens").count() == len(made_up)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stages_keep_columns_and_take_empty_tables(spark, docs, tables, stage):
    assert stage(spark, docs, tables).columns[:8] == docs.columns
    assert stage(spark, docs.limit(0), tables).count() == 0
    assert stage(spark, docs.select("doc_id", "text", "source"), tables).columns[:3] == ["doc_id", "text", "source"]
