"""JSON arrays read in pieces against Python's parser."""

import json
import random

import pytest

from assay.sources.files import read_json

SCHEMA = "id INT, t STRING, tags ARRAY<STRING>, sub STRUCT<a: STRING, more: ARRAY<STRUCT<b: INT>>>, absent INT"


@pytest.mark.parametrize("block", ["1999", "128m"])
def test_documents_equal_python(spark, tmp_path, block):
    """Made-up documents whose texts hold braces, brackets, quotes and backslashes."""
    rng = random.Random(7)
    text = lambda: "".join(rng.choice(['{', '}', '[', ']', '"', "\\", "\\\"", ",", "é", "\n", "x", " "]) for _ in range(rng.randint(0, 12)))
    docs = [{"id": i, "t": text(), "tags": [text() for _ in range(rng.randint(0, 3))],
             "sub": rng.choice([None, {"a": text(), "more": [{"b": i}] * rng.randint(0, 3)}])} for i in range(300)]
    layouts = [dict(indent=2), dict(separators=(",", ":")), dict(ensure_ascii=False)]
    for n, layout in enumerate(layouts):
        (tmp_path / f"{n}.json").write_text(json.dumps(docs[n * 100:n * 100 + 100], **layout))
    (tmp_path / "none.json").write_text(" [ ]\n")
    (tmp_path / "lines.json").write_text('{"id": 300, "sub": {"a": "}"}}\n{"id": 301}\n')
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = {r["id"]: r.asDict(recursive=True) for r in read_json(spark, str(tmp_path), SCHEMA, flatten=False, split_arrays=True).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len(got) == 302 and got[300]["sub"]["a"] == "}" and got[301]["t"] is None
    assert all(got[d["id"]] == {**d, "absent": None} for d in docs)
