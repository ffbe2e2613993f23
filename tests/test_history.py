"""Type 2 history jobs against a plain-Python load-by-load brute force, plus their laws."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assay.operators import history as hist
from assay.plans import customer
from assay.plans.refresh import StoredHistory, refresh_history
from assay.plans.tables import load
from assay.session import fresh_dir
from brute import OPEN_END, scd2_loads
from compare import norm, scale_dir

COLS = ["target_customer_id", "target_name", "target_email", "target_phone", "target_batch_id",
        "active_status", "start_date", "end_date"]


def bag(rows):
    return Counter(tuple(norm(r[c]) for c in COLS) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_equals_file_by_file_loads(spark, tables_root, scale):
    tables = scale_dir(tables_root, scale)
    feed = [r.asDict() for r in load(spark, tables, "customer_feed").collect()]
    got = customer.scd2_replay(spark, tables).collect()
    assert bag(got) == bag(scd2_loads([], feed))


def test_replay_laws(spark, sf001):
    h = customer.scd2_replay(spark, sf001)
    per_key = h.groupBy("target_customer_id").agg(F.count_if(F.col("active_status") == "Y").alias("open"))
    assert per_key.where(F.col("open") != 1).count() == 0
    assert customer.hist.integrity(h).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_equals_loads_after_the_history(spark, tables_root, scale):
    tables = scale_dir(tables_root, scale)
    history = [r.asDict() for r in load(spark, tables, "customer_history").collect()]
    feed = [r.asDict() for r in load(spark, tables, "customer_feed").collect()]
    after = max(h["start_date"] for h in history)
    got = customer.customer_history_refresh(spark, tables).collect()
    assert bag(got) == bag(scd2_loads(history, feed, after))


def test_refresh_resumes_after_a_stop_and_applies_nothing_twice(spark, sf0001):
    history = load(spark, sf0001, "customer_history")
    feed = load(spark, sf0001, "customer_feed")
    state = fresh_dir(spark, "refresh-test")
    first = refresh_history(spark, history, feed, state, files_per_step=50, max_steps=2)
    assert first.steps_run == 2
    rest = refresh_history(spark, history, feed, state, files_per_step=50)
    again = refresh_history(spark, history, feed, state, files_per_step=50)
    assert again.steps_run == 0
    whole = refresh_history(spark, history, feed, fresh_dir(spark, "refresh-test"), files_per_step=1000)
    assert bag(rest.history.collect()) == bag(whole.history.collect())
    log = rest.log
    assert log.count() == log.select("file_name").distinct().count()
    expected_files = feed.where(F.col("batch_ts") > history.agg(F.max("start_date")).collect()[0][0]) \
        .select("file_name").distinct().count()
    assert log.count() == expected_files
    last = log.orderBy(F.col("batch_ts").desc()).first()
    assert last["carried"] + last["inserted"] + last["closed"] >= last["carried"]


def test_merge_twice_changes_nothing(spark, sf001):
    batch, kept = customer._first_kept(spark, sf001)
    once = hist.replay(kept, load(spark, sf001, "customer_history"))
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = hist.replay(kept, once)
    assert bag(once.collect()) == bag(twice.collect())


def test_merge_metrics_law(spark, sf001):
    m = customer.scd2_load_metrics(spark, sf001).first()
    merged = customer.scd2_merge(spark, sf001).count()
    assert m["history_rows_after"] == merged
    assert m["batch_keys"] == m["inserted_new"] + m["inserted_changed"] + m["unchanged_keys"]


def _feed(spark, rows):
    return spark.createDataFrame(rows, "customer_id BIGINT, name STRING, email STRING, phone STRING, "
                                       "batch_id INT, file_name STRING, batch_ts TIMESTAMP_NTZ, "
                                       "updated_at TIMESTAMP_NTZ")


def test_small_cases(spark):
    t1, t2, t3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    rows = [
        (1, None, None, None, 1, "f1", t1, t1),            # all tracked NULL: still inserted
        (2, "a", "x@y", "1", 1, "f1", t1, t1),
        (2, "b", "x@y", "1", 1, "f1", t1, t1),             # same key and time: greatest name wins
        (2, "b", "x@y", "1", 2, "f2", t2, t2),             # unchanged: no new version
        (2, "a", "x@y", "1", 3, "f3", t3, t3),             # back to an earlier value: new version
        (3, "c ", None, "", 2, "f2", t2, t2),
    ]
    feed = _feed(spark, rows)
    got = hist.replay(hist.kept_rows(feed), None).collect()
    want = scd2_loads([], [dict(zip(feed.columns, r)) for r in rows])
    assert bag(got) == bag(want)
    assert sum(1 for r in got if r["target_customer_id"] == 2) == 2
    assert all(r["end_date"] == OPEN_END for r in got if r["active_status"] == "Y")


def test_closing_before_a_version_start_fails(spark):
    t0, t1 = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 1)
    history = spark.createDataFrame(
        [(1, "a", None, None, 1, "Y", t0, OPEN_END)],
        "target_customer_id BIGINT, target_name STRING, target_email STRING, target_phone STRING, "
        "target_batch_id INT, active_status STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ")
    feed = _feed(spark, [(1, "b", None, None, 2, "f", t1, t1)])
    with pytest.raises(Exception, match="would close a version"):
        hist.replay(hist.kept_rows(feed), history).collect()


def test_compaction_law(spark, sf001):
    out = customer.scd2_history_compaction(spark, sf001).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["target_customer_id"], []).append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: (r["start_date"], r["end_date"]))
        for a, b in zip(rows, rows[1:]):
            same = (a["target_name"], a["target_email"], a["target_phone"]) == \
                (b["target_name"], b["target_email"], b["target_phone"])
            assert not (a["end_date"] == b["start_date"] and same)


def test_refresh_fails_on_a_renamed_feed_column(spark, sf0001):
    from assay.session import fresh_dir as _fresh
    folder = _fresh(spark, "renamed-tables")
    for name in ("customer_history", "customer_feed"):
        df = load(spark, sf0001, name)
        if name == "customer_feed":
            df = df.withColumnRenamed("batch_id", "batchid")
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(ValueError, match="batch_id"):
        customer.customer_history_refresh(spark, folder)


def test_refresh_report_accounts_for_every_version(spark, sf0001):
    history = load(spark, sf0001, "customer_history")
    state = fresh_dir(spark, "refresh-report")
    report = customer.history_refresh_report(spark, sf0001, state).collect()
    final = customer.customer_history_refresh(spark, sf0001, state).collect()
    before = history.collect()
    assert sum(r["inserted"] for r in report) == len(final) - len(before)
    closed_before = sum(1 for r in before if r["active_status"] == "N")
    closed_after = sum(1 for r in final if r["active_status"] == "N")
    assert sum(r["closed"] for r in report) == closed_after - closed_before
    rows = len(before)
    for r in sorted(report, key=lambda r: (r["batch_ts"], r["file_name"])):
        assert r["carried"] == rows - r["closed"]
        rows += r["inserted"]


def test_history_diff_matches_load_metrics(spark, sf001):
    diff = Counter(r["change"] for r in customer.scd2_history_diff(spark, sf001).collect())
    m = customer.scd2_load_metrics(spark, sf001).first()
    assert diff["inserted"] == m["inserted_new"] + m["inserted_changed"]
    distinct_closed = customer.scd2_change_set(spark, sf001).where("action = 'close'").count()
    assert diff["closed"] == distinct_closed
    assert diff["removed"] == 0 and diff["changed"] == 0


def test_loads_write_their_changes_and_folds_keep_the_history(spark, sf0001):
    """Many small steps with folds between them give the history of one large step."""
    history, feed = load(spark, sf0001, "customer_history"), load(spark, sf0001, "customer_feed")
    state = fresh_dir(spark, "refresh-folds")
    first = refresh_history(spark, history, feed, state, files_per_step=45, max_steps=5, fold_after=2)
    assert len(StoredHistory(spark, state, history).folds) == 2 and len(StoredHistory(spark, state, history).plans) == 1
    rest = refresh_history(spark, history, feed, state, fold_after=2)
    whole = refresh_history(spark, history, feed, fresh_dir(spark, "refresh-folds"), files_per_step=1000)
    assert first.steps_run == 5 and bag(rest.history.collect()) == bag(whole.history.collect())
    counts = lambda log: {r["file_name"]: (r["inserted"], r["closed"], r["carried"]) for r in log.collect()}
    assert counts(rest.log) == counts(whole.log)
    written = sum(spark.read.parquet(r["version"]).count() for r in rest.log.select("version").distinct().collect())
    assert written == rest.log.agg(F.sum("inserted")).first()[0]


def test_a_load_not_later_than_an_open_version_fails(spark):
    spec = hist.HistorySpec()
    row = lambda name, t: (1, name, None, None, 1, name, dt.datetime(2025, 1, t), dt.datetime(2025, 1, 1))
    nothing = hist.empty_history(_feed(spark, []), spec)
    store = StoredHistory(spark, fresh_dir(spark, "refresh-late"), nothing, spec)
    store.load(hist.kept_rows(_feed(spark, [row("a", 3)])), {"a": dt.datetime(2025, 1, 3)})
    with pytest.raises(Exception, match="would close a version"):
        store.load(hist.kept_rows(_feed(spark, [row("b", 3)])), {"b": dt.datetime(2025, 1, 3)})
    assert store.log().count() == 1 and store.history().count() == 1
