"""Landed-file checks against Python parsing, rule checks against DuckDB, and whole runs
against the single checks they fuse."""

import csv
import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from assay.functions import split_csv_line
from assay.plans import landing, staff
from assay.plans.tables import load
from compare import TABLES, scale_dir


def test_csv_split_matches_python_csv(spark):
    # Made-up lines for the test: quoted commas, doubled quotes, empty and trailing fields.
    lines = ['a,b,c', '1,"x, y",2', '"O""Neil",z', ',,', '', 'one', '"a""b""c",d,"",e']
    df = spark.createDataFrame([(s,) for s in lines], "line STRING")
    got = [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()]
    assert got == [next(csv.reader([s])) if s else [""] for s in lines]


def test_quarantine_and_accepted_cover_every_data_line_once(spark, sf001):
    lines = load(spark, sf001, "landing_lines").where(F.col("file_name").startswith("landing/staff/"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("file_name", "line_no")
    bad = landing.malformed_line_quarantine(spark, sf001).select("file_name", "line_no")
    good = landing.accepted_landed_lines(spark, sf001).select("file_name", "line_no")
    assert Counter(map(tuple, data.collect())) == Counter(map(tuple, bad.union(good).collect()))


def _python_json_object(line):
    def refuse(_):
        raise ValueError("not RFC 8259")
    try:
        return isinstance(json.loads(line, parse_constant=refuse), dict)
    except ValueError:
        return False


def test_corrupt_json_lines_match_python(spark, tables_root):
    tables = str(tables_root / "sf0.1")
    lines = load(spark, tables, "landing_lines").where(F.col("file_name").startswith("landing/contacts/"))
    want = {(r["file_name"], r["line_no"]) for r in lines.collect()
            if r["line"] != "" and not _python_json_object(r["line"])}
    got = {(r["file_name"], r["line_no"]) for r in landing.json_corrupt_records(spark, tables).collect()}
    assert got == want


def test_json_validity_edge_cases(spark):
    from assay.operators.landing import json_object_valid
    # Made-up lines for the test, each a different way to break RFC 8259.
    cases = ['{"a":1}', ' {"a":[1,{"b":2}]} ', '{"a":1} x', '{"a":1}}', '{"a":1}]', "{'a':1}",
             '{"a":NaN}', '[1]', '"s"', '{"a":1', '{"a":1},{"b":2}', '{}', '{"a":01}']
    df = spark.createDataFrame([(c,) for c in cases], "line STRING")
    got = [r[0] for r in df.select(json_object_valid(F.col("line"))).collect()]
    assert got == [_python_json_object(c) for c in cases]


def _duck_rules(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rules = con.execute("SELECT rule_id, table_name, predicate FROM dq_rules ORDER BY rule_id").fetchall()
    return con, rules


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_check_matches_duckdb(spark, tables_root, scale):
    tables = scale_dir(tables_root, scale)
    con, rules = _duck_rules(tables)
    got = {r["rule_id"]: (r["violations"], r["row_count"]) for r in staff.rule_check(spark, tables).collect()}
    for rule_id, table, predicate in rules:
        want = con.execute(f"SELECT count_if(NOT coalesce(({predicate}), false)), count(*) FROM {table}").fetchone()
        assert got[rule_id] == tuple(want), rule_id


def test_rejected_rows_match_duckdb(spark, sf001):
    con, rules = _duck_rules(sf001)
    errors = con.execute("SELECT rule_name, predicate FROM dq_rules WHERE table_name = 'staff_source' "
                         "AND severity = 'error' ORDER BY rule_id").fetchall()
    listed = ", ".join(f"CASE WHEN NOT coalesce(({p}), false) THEN '{n}' END" for n, p in errors)
    want = Counter((r[0], r[1], tuple(r[2])) for r in con.execute(
        f"SELECT emp_id, hash_key, list_filter([{listed}], lambda x: x IS NOT NULL) FROM staff_source").fetchall())
    out = staff.rejected_rows_split(spark, sf001).collect()
    assert Counter((r["emp_id"], r["hash_key"], tuple(r["broken_rules"])) for r in out) == want
    assert all(r["accepted"] == (len(r["broken_rules"]) == 0) for r in out)


def test_failure_sample(spark, sf001):
    rows = {r["check"]: r for r in staff.failure_samples(spark, sf001).collect()}
    s_only = staff.only_in_source(spark, sf001).collect()
    assert rows["only_in_source"]["failed_count"] == len(s_only)

    def key(r):
        return tuple((0, "") if r[c] is None else (1, r[c]) for c in ("emp_id", "first_name", "last_name"))
    first = sorted(s_only, key=key)[:4]
    want = "[" + ",".join(json.dumps({"emp_id": r["emp_id"], "first_name": r["first_name"],
                                      "last_name": r["last_name"]}, ensure_ascii=False, separators=(",", ":"))
                          for r in first) + "]"
    assert rows["only_in_source"]["sample"] == want
    assert rows["null_check"]["sample"].startswith("[")


def test_reconciliation_run_agrees_with_single_checks(spark, sf001):
    run = {(r["check"], r["subject"]): r for r in staff.reconciliation_run(spark, sf001).collect()}
    assert len(run) == 15
    cnt = staff.count_check(spark, sf001).first()
    assert run[("count_check", "*")]["failed_count"] == cnt["failed_count"]
    key = "emp_id,first_name,last_name"
    assert run[("only_in_source", key)]["failed_count"] == staff.only_in_source(spark, sf001).count()
    assert run[("only_in_target", key)]["failed_count"] == staff.only_in_target(spark, sf001).count()
    nulls = {r["column_name"]: r["failed_count"] for r in staff.null_check(spark, sf001).collect()}
    for c in ("first_name", "last_name", "salary", "dept_code", "email"):
        assert run[("null_check", c)]["failed_count"] == nulls[c]
    assert run[("duplicate_check", "emp_id")]["failed_count"] == staff.duplicate_check(spark, sf001).count()
    diffs = Counter(r["column_name"] for r in staff.data_compare(spark, sf001).where("outcome = 'differs'").collect())
    for c in staff.COMPARED:
        assert run[("data_compare", c)]["failed_count"] == diffs.get(c, 0)
    assert all(r["source_count"] == cnt["source_count"] for r in run.values())
    assert all((r["status"] == "PASS") == (r["failed_count"] == 0) for r in run.values())


def test_transform_run_counts_each_check(spark, sf001):
    run = {r["check"]: r for r in staff.transform_validation_run(spark, sf001).collect()}
    assert len(run) == len(staff.TRANSFORM_CHECKS)
    for check, _subject, fn in staff.TRANSFORM_CHECKS:
        assert run[check]["failed_count"] == fn(spark, sf001).count(), check


def test_type_drift_names_one_sided_columns(spark, sf001):
    rows = {r["column_name"]: (r["source_type"], r["target_type"]) for r in staff.type_drift_check(spark, sf001).collect()}
    assert rows["hire_dt"] == (None, "DATE") and rows["hire_date"] == ("STRING", None)
    assert "emp_id" not in rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fused_rules_equal_single_rules(spark, tables_root, scale):
    tables = scale_dir(tables_root, scale)
    fused = staff.fused_set_checks(spark, tables).collect()
    by_rule = {}
    for r in fused:
        by_rule.setdefault(r["rule"], set()).add((r["emp_id"], r["flag"]))
    singles = {"one_to_one_check": staff.one_to_one_check, "concat_check": staff.concat_check,
               "join_check": staff.join_check, "date_conversion_check": staff.date_conversion_check}
    for rule, fn in singles.items():
        assert by_rule.get(rule, set()) == {(r["emp_id"], None) for r in fn(spark, tables).collect()}, rule
    conv = {(r["emp_id"], r["unmapped"]) for r in staff.conversion_check(spark, tables).collect()}
    assert by_rule.get("conversion_check", set()) == conv


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_equals_python(spark, tables_root, scale):
    import datetime as dt
    tables = scale_dir(tables_root, scale)
    df = load(spark, tables, "staff_source")
    rows = [r.asDict() for r in df.collect()]

    def text(v):
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        return None if v is None else str(v)
    got = {r["column_name"]: r.asDict() for r in staff.column_profile(spark, tables).collect()}
    for c in df.columns:
        vals = [r[c] for r in rows]
        present = [v for v in vals if v is not None]
        p = got[c]
        assert p["row_count"] == len(rows)
        assert p["null_count"] == len(vals) - len(present)
        assert p["blank_count"] == sum(1 for v in present if isinstance(v, str) and v.strip(" ") == "")
        assert p["distinct_count"] == len(set(present))
        assert p["min_value"] == text(min(present)) if present else p["min_value"] is None
        assert p["max_value"] == text(max(present)) if present else p["max_value"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fused_key_rules_equal_single_rules(spark, tables_root, scale):
    tables = scale_dir(tables_root, scale)
    fused = {}
    for r in staff.fused_key_checks(spark, tables).collect():
        fused.setdefault(r["rule"], set()).add(r["emp_id"])
    for rule, fn in (("conditional_split_check", staff.conditional_split_check),
                     ("filter_check", staff.filter_check), ("update_time_check", staff.update_time_check)):
        assert fused.get(rule, set()) == {r["emp_id"] for r in fn(spark, tables).collect()}, rule


def test_landed_file_inventory_adds_up(spark, sf001):
    inv = landing.landed_file_inventory(spark, sf001).collect()
    bad = Counter((r["file_name"], r["reason"]) for r in landing.malformed_line_quarantine(spark, sf001).collect())
    good = Counter(r["file_name"] for r in landing.accepted_landed_lines(spark, sf001).collect())
    files = {r[0] for r in load(spark, sf001, "landing_lines").where(
        F.col("file_name").startswith("landing/staff/")).select("file_name").distinct().collect()}
    assert {r["file_name"] for r in inv} == files
    for r in inv:
        assert r["accepted"] == good.get(r["file_name"], 0)
        assert r["accepted"] + r["quarantined"] == r["data_lines"]
        for reason in landing.REASONS:
            assert r[f"bad_{reason}"] == bad.get((r["file_name"], reason), 0)
        assert r["header_ok"] == (r["bad_header"] == 0 or r["data_lines"] == 0)
