"""Histories from statements against a plain version, for ordinary and for hot keys."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from assay.operators import timeline
from assay.operators.history import HistorySpec
from brute import OPEN_END

SPEC = HistorySpec(keys=("id", "unit"), tracked=("a", "b"), carried=("n",), order_by="t")


def plainly(rows):
    """(id, unit, a, b, n, t) rows to (key, a, b, n, status, start, end) versions."""
    low = lambda values: tuple((v is not None, v or "") for v in values)
    kept = {}
    for *key, a, b, n, t in rows:
        best = kept.setdefault(tuple(key), {}).get(t)
        if best is None or low((a, b)) > low(best[:2]) or (low((a, b)) == low(best[:2]) and n < best[2]):
            kept[tuple(key)][t] = (a, b, n)
    found = Counter()
    for key, stated in kept.items():
        opened = []
        for t in sorted(stated):
            if not opened or opened[-1][1][:2] != stated[t][:2]:
                opened.append((t, stated[t]))
        for (t, values), (end, _) in zip(opened, [*opened[1:], (None, None)]):
            found[(*key, *values, "N" if end else "Y", t, end or OPEN_END)] += 1
    return found


@pytest.mark.parametrize("hot", [10_000, 5])
def test_versions_equal_a_plain_version(spark, monkeypatch, hot):
    monkeypatch.setattr(timeline, "HOT_STATEMENTS", hot)
    rng = random.Random(1)
    start = datetime(2025, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["x", None]), rng.choice(["", "p", None]), rng.choice(["q", None]),
             rng.randint(1, 9), start + timedelta(minutes=20 * rng.randint(0, 60))) for _ in range(400)]
    df = spark.createDataFrame(rows, "id INT, unit STRING, a STRING, b STRING, n INT, t TIMESTAMP_NTZ").repartition(5)
    got = timeline.versions_of(timeline.one_per_time(df, SPEC, "t", least_carried=True), SPEC)
    assert Counter(map(tuple, got.collect())) == plainly(rows)
    assert timeline.versions_of(timeline.one_per_time(df.where(F.lit(False)), SPEC, "t"), SPEC).collect() == []
