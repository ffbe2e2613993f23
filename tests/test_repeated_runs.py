"""Jobs that add to stored tables: later rows are added, a repeated run changes nothing."""

from collections import Counter

from assay.plans.landing import ingest_landed_staff, recover_lines
from assay.plans.table_history import load_table_history, run_log
from assay.sources.files import read_lines

CONFIG = {"key_columns": ["id", "unit"], "tracked_columns": ["city"], "time_column": "at"}
ROWS = "id INT, unit STRING, city STRING, note STRING, at TIMESTAMP_NTZ"


def timed(spark, rows):
    texts = spark.createDataFrame(rows, ROWS.replace("TIMESTAMP_NTZ", "STRING"))
    return texts.withColumn("at", texts["at"].cast("timestamp_ntz"))


def versions(history):
    return Counter((r["target_id"], r["target_unit"], r["target_city"], r["target_note"], r["active_status"],
                    r["start_date"].day, r["end_date"].year) for r in history.collect())


def test_table_history_grows_and_ignores_a_repeated_run(spark, tmp_path):
    first = [(1, None, "Ulm", "a", "2025-01-01"), (1, None, "Ulm", "a", "2025-01-01"), (1, None, "Ulm", "b", "2025-01-02"),
             (1, "x", None, "c", "2025-01-01"), (1, None, "Bonn", "d", "2025-01-03")]
    folder = str(tmp_path / "history")
    want = Counter({(1, None, "Ulm", "a", "N", 1, 2025): 1, (1, None, "Bonn", "d", "Y", 3, 9999): 1,
                    (1, "x", None, "c", "Y", 1, 9999): 1})
    assert versions(load_table_history(spark, timed(spark, first), CONFIG, folder)) == want
    assert versions(load_table_history(spark, timed(spark, first), CONFIG, folder)) == want
    later = first + [(1, "x", "Kiel", "e", "2025-01-05")]
    got = versions(load_table_history(spark, timed(spark, later), CONFIG, folder))
    assert got == want - Counter({(1, "x", None, "c", "Y", 1, 9999): 1}) + Counter(
        {(1, "x", None, "c", "N", 1, 2025): 1, (1, "x", "Kiel", "e", "Y", 5, 9999): 1})


def test_recovered_lines_are_stored_once(spark, tmp_path):
    usual = "emp_id,first_name,last_name,gender,salary,dept_code,city,hire_date"
    # Made-up extracts: a renamed and an extra column, another delimiter, other dates.
    files = {
        "renamed": [usual.replace("dept_code", "dept") + ",batch_id", '1,Ann,"Li, B",F,5,D001,Ulm,01/02/2020,7', "2,short"],
        "usual": [usual, "3,Bo,Ek,M,,D1,Ulm,01/02/2020", "4,Cy,Fo,M,6,D1,Ulm,2020/02/01", "5|Di|Go|F|7|D1|\"a|b\"|",
                  "x,Ed,Ha,M,8,D1,Ulm,01/02/2020", "6,Fi,Ib,F,9,D1,Ulm,2021/02/30"],
        "twice": [usual + ",dept", "7,Gu,Ja,M,1,D1,Ulm,01/02/2020,D2"],
    }
    lines = spark.createDataFrame([(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)],
                                  "file_name STRING, line_no INT, line STRING")
    for _ in range(2):
        got = {(r["file_name"], r["line_no"]): r for r in recover_lines(spark, lines, str(tmp_path / "staff")).collect()}
        assert {k: r["reason"] for k, r in got.items()} == {
            ("renamed", 2): "header", ("usual", 3): "hire_date", ("usual", 4): "field_count"}
    assert got["renamed", 2]["last_name"] == "Li, B" and got["renamed", 2]["dept_code"] == "D001"
    assert str(got["usual", 3]["hire_date"]) == "2020-02-01"
    assert (got["usual", 4]["city"], got["usual", 4]["hire_date"], got["usual", 4]["emp_id"]) == ("a|b", None, 5)
    failing = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "staff" / "quarantine"))
    assert failing.distinct().count() == 4


def test_recovered_lines_join_the_ingested_staff_table(spark, tmp_path):
    header = "emp_id,first_name,last_name,gender,salary,dept_code,city,hire_date"
    # Made-up extracts: a line with another date pattern, a quote inside a plain field, a renamed column.
    files = {"a.csv": [header, '1,Ann,O"Neil,F,5,D001,Ulm,01/02/2020', "2,Bo,Ek,M,6,D1,Ulm,2020/02/01"],
             "b.csv": [header.replace("dept_code", "dept"), "3,Cy,Fo,M,6,D1,Ulm,01/02/2020", "4,short"]}
    root, state = tmp_path / "in", str(tmp_path / "state")
    (root / "landing" / "staff").mkdir(parents=True)
    for name, lines in files.items():
        (root / "landing" / "staff" / name).write_text("\n".join(lines) + "\n")
    assert [r["last_name"] for r in ingest_landed_staff(spark, str(root), state).accepted.collect()] == ['O"Neil']
    landed = read_lines(spark, [str(root / "landing" / "staff")], base=str(root))
    for _ in range(2):
        assert {r["emp_id"] for r in recover_lines(spark, landed, state).collect()} == {2, 3}
        again = ingest_landed_staff(spark, str(root), state)
        assert again.files_ingested == 0 and sorted(r["emp_id"] for r in again.accepted.collect()) == [1, 2, 3]


def test_late_rows_reach_the_versions_they_belong_to(spark, tmp_path):
    """Each order of runs gives the history of all rows in time order."""
    rows = [(1, "x", "Ulm", "a", "2025-01-01"), (1, "x", "Ulm", "b", "2025-01-05"), (1, "x", "Bonn", "c", "2025-01-03"),
            (1, "x", "Kiel", "d", "2024-12-01"), (1, "x", None, "e", "2025-01-09")]
    for number, order in enumerate([[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [1, 4, 0, 3, 2, 2]]):
        folder = str(tmp_path / str(number))
        for i in order:
            got = load_table_history(spark, timed(spark, rows[i:i + 1]), CONFIG, folder)
        found = [(r["target_note"], r["active_status"], r["start_date"].day, r["end_date"].day)
                 for r in got.orderBy("start_date").collect()]
        assert found == [("d", "N", 1, 1), ("a", "N", 1, 3), ("c", "N", 3, 5), ("b", "N", 5, 9), ("e", "Y", 9, 31)]
        log = run_log(spark, folder).orderBy("number").collect()
        assert len(log) == 5 and [r["added"] for r in log] == [1] * 5
        assert sum(r["late"] for r in log) == [2, 4, 3][number]
