"""Identity resolution against union-find and e-mail folding in Python; estimates within bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from assay.functions import with_email_key
from assay.plans import customer, staff
from assay.plans.tables import load
from brute import clusters, email_key


def test_clusters_equal_union_find(spark, sf001):
    rows = [r.asDict() for r in load(spark, sf001, "customer_feed").select(
        "customer_id", "email", "phone").collect()]
    want = clusters(rows)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in customer.customer_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_email_key_matches_python_folding(spark):
    # Made-up addresses for the test: case, spaces, tabs, full-width letters, a no-break space.
    values = [" Ab@X.com ", "\tab@x.com", "\uff21\uff22@x.com", "ab@x.com\u00a0", "", "  ", None, "\u00c4@x.com"]
    df = spark.createDataFrame([(v,) for v in values], "e STRING")
    got = {r["e"]: r["email_key"] for r in with_email_key(df, "e").collect()}
    assert got == {v: email_key(v) for v in values}


def test_near_duplicates_equal_python(spark, sf001):
    cur = load(spark, sf001, "customer_history").where(F.col("active_status") == "Y").collect()
    ids = {}
    for r in cur:
        k = email_key(r["target_email"])
        if k:
            ids.setdefault(k, set()).add(r["target_customer_id"])
    want = {k: (len(v), min(v), max(v)) for k, v in ids.items() if len(v) > 1}
    got = {r["email_key"]: (r["customers"], r["smallest_id"], r["largest_id"])
           for r in customer.near_duplicate_customers(spark, sf001).collect()}
    assert got == want


def test_key_overlap_within_five_percent(spark, sf001):
    feed = {r[0] for r in load(spark, sf001, "customer_feed").select("customer_id").collect()}
    hist = {r[0] for r in load(spark, sf001, "customer_history").select("target_customer_id").collect()}
    est = customer.approx_key_overlap(spark, sf001).first()
    for got, exact in [(est["feed_keys"], len(feed)), (est["history_keys"], len(hist)),
                       (est["common_keys"], len(feed & hist))]:
        assert abs(got - exact) <= 0.05 * exact


def test_approx_profile_within_five_percent(spark, sf001):
    df = load(spark, sf001, "customer_feed")
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first().asDict()
    for r in customer.approx_column_profile(spark, sf001).collect():
        assert r["null_count"] == nulls[r["column_name"]]
        assert abs(r["approx_distinct"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]


def _position_ok(values, estimate, p):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(p * n)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return positions and min(abs(pos - exact) for pos in positions) <= 0.01 * n + 1


def test_salary_quantiles_close_to_exact(spark, sf001):
    src = load(spark, sf001, "staff_source").where("salary > 0").collect()
    tgt = load(spark, sf001, "staff_target").where("salary > 0").collect()
    groups = {}
    for side, rows in (("source", src), ("target", tgt)):
        for r in rows:
            groups.setdefault((side, r["dept_code"]), []).append(r["salary"])
    for r in staff.salary_quantile_drift(spark, sf001).collect():
        for side in ("source", "target"):
            vals = groups.get((side, r["dept_code"]))
            for p, col in ((0.5, f"{side}_p50"), (0.9, f"{side}_p90")):
                if vals is None:
                    assert r[col] is None
                else:
                    assert _position_ok(vals, r[col], p)


def test_sampled_compare_within_bounds(spark, sf001):
    summary = {r["column_name"]: r for r in staff.column_mismatch_summary(spark, sf001).collect()}
    k = summary["*"]["compared_keys"]
    differing = staff.data_compare(spark, sf001).where("outcome = 'differs'").select("emp_id").distinct().count()
    rate = differing / k
    s = staff.sampled_cell_compare(spark, sf001).first()
    m = s["sampled_keys"]
    assert abs(m - 0.1 * k) <= 4 * math.sqrt(0.09 * k) + 1
    assert abs(s["estimated_rate"] - rate) <= 4 * math.sqrt(rate * (1 - rate) / max(m, 1)) + 1 / max(m, 1)


def test_rarity_scores_cover_every_row_and_rank_odd_values_high(spark, sf001):
    scores = staff.row_anomaly_scores(spark, sf001)
    assert scores.count() == load(spark, sf001, "staff_source").count()
    rows = scores.collect()
    assert all(r["score"] >= 0 for r in rows)
    mean = sum(r["score"] for r in rows) / len(rows)
    odd_gender = load(spark, sf001, "staff_source").where(
        ~F.col("gender").isin("Male", "Female", "Non-binary") | F.col("gender").isNull()).select("hash_key")
    odd = {r[0] for r in odd_gender.collect()}
    odd_scores = [r["score"] for r in rows if r["hash_key"] in odd]
    assert odd_scores and sum(odd_scores) / len(odd_scores) > mean


def test_constraint_suggestions_hold_on_the_data(spark, sf001):
    rows = staff.constraint_suggestions(spark, sf001).collect()
    assert rows
    kinds = Counter(r["constraint"] for r in rows)
    assert kinds["complete"] > 0 and kinds["range"] > 0
    assert all(0.0 <= r["coverage"] <= 1.0 for r in rows)
    for r in rows:
        if r["constraint"] in ("allowed_values", "range"):
            assert r["coverage"] > 0.9


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    from assay.operators.identity import connected_components
    chain = [(i, f"g{i}") for i in range(40)] + [(i + 1, f"g{i}") for i in range(40)]
    links = spark.createDataFrame(chain + [(100, "solo"), (200, "x"), (201, "x")], "node BIGINT, grp STRING")
    nodes = spark.createDataFrame([(n,) for n in list(range(41)) + [100, 200, 201, 300]], "node BIGINT")
    got = {r["node"]: r["label"] for r in connected_components(nodes, links).collect()}
    assert all(got[i] == 0 for i in range(41))
    assert got[100] == 100 and got[300] == 300
    assert got[200] == 200 and got[201] == 200
    assert len(got) == 45


def test_feed_key_churn_equals_python(spark, sf001):
    import datetime as dt
    rows = load(spark, sf001, "customer_feed").select("customer_id", "file_name", "batch_ts").collect()
    per = {}
    for r in rows:
        k = (r["customer_id"], r["file_name"])
        per[k] = min(per.get(k, r["batch_ts"]), r["batch_ts"])
    by_cust = {}
    for (c, f), t in per.items():
        by_cust.setdefault(c, []).append((t, f))
    want = {}
    for c, seen in by_cust.items():
        seen.sort()
        prev = None
        for t, f in seen:
            n, new, back = want.get(f, (0, 0, 0))
            want[f] = (n + 1, new + (prev is None), back + (prev is not None and prev < t - dt.timedelta(days=30)))
            prev = t
    got = {r["file_name"]: (r["customers"], r["new_customers"], r["returning_customers"])
           for r in customer.feed_key_churn(spark, sf001).collect()}
    assert got == want
