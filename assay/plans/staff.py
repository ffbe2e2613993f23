"""Checks of the staff load: the source extract against its warehouse load.

Every public function takes ``(spark, tables_dir)`` and returns a lazy DataFrame,
except the two whole runs, which write their verdicts to a results table first.
Audit columns (batch, hash, extraction and load times) never take part in a
comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions import null_or_blank, strict_date
from assay.operators import quality, reconcile, shaping, transforms
from assay.operators.reconcile import SOURCE, TARGET, failure_sample, status_of, tag_sides
from assay.plans.results import append_results, new_run_id, results_dir
from assay.plans.suite import ReconcileSpec
from assay.plans.suite import reconcile as reconcile_suite
from assay.plans.table_history import load_table_history
from assay.plans.tables import load, table_path
from assay.session import fresh_dir, path_exists
from assay.sources.files import read_parquet

KEY = "emp_id"
NAME_KEY = ["emp_id", "first_name", "last_name"]
COMPARED = ["first_name", "last_name", "salary", "dept_code", "blood_group", "email"]
AUDIT = ["created_date", "updated_date", "hash_key", "batch_id"]
RUN_AUDIT = ["batch_id", "hash_key", "updated_at", "loaded_at"]
TARGET_NULL_COLUMNS = ["first_name", "last_name", "full_name", "gender_code", "salary", "dept_code",
                       "dept_name", "work_city", "blood_group", "hire_dt", "email"]
HIRE_DATE_PATTERNS = ("dd/MM/yyyy", "MM/dd/yyyy", "yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy", "dd.MM.yyyy", "yyyyMMdd")
PRE_TRANSFORM_SQL = ("SELECT emp_id, upper(trim(work_city)) AS city FROM t "
                     "WHERE work_city IS NOT NULL")


def positive_salary():
    """Salary greater than 0 (NULL is not)."""
    return F.col("salary") > 0


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "staff_source"), load(spark, tables_dir, "staff_target")


# ---------------------------------------------------------------- reconciliation

def count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do source and target hold the same number of rows?"""
    return reconcile.count_check(*_sides(spark, tables_dir))


def only_in_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(emp_id, first_name, last_name) tuples the source has more often than the target."""
    return reconcile.only_in_source(*_sides(spark, tables_dir), NAME_KEY)


def only_in_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(emp_id, first_name, last_name) tuples the target has more often: strays and double loads."""
    return reconcile.only_in_target(*_sides(spark, tables_dir), NAME_KEY)


def failure_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing counts with ordered samples: both key differences and blank target e-mails."""
    source, target = _sides(spark, tables_dir)
    s_only = reconcile.only_in_source(source, target, NAME_KEY)
    t_only = reconcile.only_in_target(source, target, NAME_KEY)
    no_email = target.where(null_or_blank(F.col("email"), True))
    return (failure_sample("only_in_source", s_only, NAME_KEY, 4)
            .unionByName(failure_sample("only_in_target", t_only, NAME_KEY, 4))
            .unionByName(failure_sample("null_check", no_email, [KEY], 5)))


def data_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing cells of employees found once on each side; ambiguous employees flagged."""
    return reconcile.data_compare(*_sides(spark, tables_dir), [KEY], COMPARED)


def key_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per employee across both sides from a single grouped count."""
    return reconcile.key_status_summary(*_sides(spark, tables_dir), [KEY])


def full_row_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row bag difference over the shared non-audit columns."""
    return reconcile.full_row_reconcile(*_sides(spark, tables_dir), [KEY] + COMPARED)


def column_mismatch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many compared employees disagree per column."""
    return reconcile.column_mismatch_summary(*_sides(spark, tables_dir), [KEY], COMPARED)


def grouped_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per department on both sides."""
    return reconcile.grouped_count_check(*_sides(spark, tables_dir), ["dept_code"])


def sampled_cell_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatch rate estimated from a 10% hash sample of compared employees."""
    return reconcile.sampled_cell_compare(*_sides(spark, tables_dir), [KEY], COMPARED, 0.1)


# ---------------------------------------------------------------- data quality

def null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank counts per loaded column of the target."""
    return quality.null_check(load(spark, tables_dir, "staff_target"), TARGET_NULL_COLUMNS)


def duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees loaded more than once."""
    return quality.duplicate_check(load(spark, tables_dir, "staff_target"), [KEY])


def uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values and surplus of the extract's candidate keys."""
    return quality.uniqueness_check(load(spark, tables_dir, "staff_source"),
                                    [["emp_id", "updated_at"], ["emp_id"], ["dept_code"], ["email"]])


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(emp_id, dept_code) values of the target that have a NULL part or repeat."""
    return quality.primary_key_check(load(spark, tables_dir, "staff_target"), ["emp_id", "dept_code"])


def rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of the rule table evaluated on the table it names."""
    names = ["staff_source", "staff_target", "customer_feed", "person_docs"]
    return quality.rule_check(load(spark, tables_dir, "dq_rules"),
                              {n: load(spark, tables_dir, n) for n in names})


def rejected_rows_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the extract by its error rules; accepted and rejected rows go to separate
    folders (``accepted=true`` / ``accepted=false``) and are returned as stored."""
    source = load(spark, tables_dir, "staff_source")
    rules = quality.load_rules(load(spark, tables_dir, "dq_rules"), "staff_source", "error")
    split = quality.split_rejected(source, rules, ["emp_id", "updated_at", "hash_key"])
    path = out_dir or fresh_dir(spark, "staff-rejected-split")
    split.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    stored = spark.read.schema("emp_id BIGINT, updated_at TIMESTAMP_NTZ, hash_key STRING, "
                               "broken_rules ARRAY<STRING>, accepted BOOLEAN").parquet(path)
    return stored.select("emp_id", "updated_at", "hash_key", "accepted", "broken_rules")


def derived_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows whose full_name is not first and last name joined by a space."""
    target = load(spark, tables_dir, "staff_target")
    formula = transforms.concat_parts(["first_name", "last_name"], " ")
    return quality.derived_mismatches(target, "full_name", formula, [KEY])


def date_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows whose hire_date is not a real dd/MM/yyyy date."""
    return quality.bad_dates(load(spark, tables_dir, "staff_source"), "hire_date", "dd/MM/yyyy", [KEY])


def date_pattern_profile(spark: SparkSession, tables_dir: str, patterns: Sequence[str] = HIRE_DATE_PATTERNS) -> DataFrame:
    """How many hire dates fit each pattern, and how many only that one."""
    return quality.date_pattern_profile(load(spark, tables_dir, "staff_source"), "hire_date", patterns)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values, min and max of every extract column."""
    return quality.column_profile(load(spark, tables_dir, "staff_source"))


def exclude_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target without its audit columns, ready for comparison."""
    return shaping.exclude_columns(load(spark, tables_dir, "staff_target"), AUDIT)


def type_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose type differs between extract and load, or that exist on one side.

    The types are those that the files carry, read from their footers.
    """
    return quality.type_drift(*[read_parquet(spark, table_path(tables_dir, name))
                                for name in ("staff_source", "staff_target")])


def salary_quantile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary median and 90th percentile per department on both sides.

    One aggregation with a Greenwald-Khanna sketch per department and side
    (relative rank error 1/10000), so no department is ever sorted in one task.
    """
    source, target = _sides(spark, tables_dir)
    tagged = tag_sides(source.where(positive_salary()), target.where(positive_salary()),
                       ["dept_code", "salary"])
    qs = F.array(F.lit(0.5), F.lit(0.9))
    per = tagged.groupBy("dept_code").agg(
        F.percentile_approx(F.when(F.col(SOURCE) == 1, F.col("salary")), qs, 10000).alias("_s"),
        F.percentile_approx(F.when(F.col(TARGET) == 1, F.col("salary")), qs, 10000).alias("_t"))
    return per.select("dept_code",
                      F.col("_s")[0].cast("double").alias("source_p50"),
                      F.col("_s")[1].cast("double").alias("source_p90"),
                      F.col("_t")[0].cast("double").alias("target_p50"),
                      F.col("_t")[1].cast("double").alias("target_p90"))


# ---------------------------------------------------------------- transformation rules

def update_time_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose latest load is missing or older than their latest change."""
    source, target = _sides(spark, tables_dir)
    return transforms.stale_keys(source, target, [KEY], "updated_at", "loaded_at", 0)


def reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows whose department code is not in the department lookup."""
    return transforms.orphans(load(spark, tables_dir, "staff_target"),
                              load(spark, tables_dir, "dept_lookup"),
                              {"dept_code": "dept_code"}, [KEY, "dept_code"])


def one_to_one_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose work_city is not their source city."""
    source, target = _sides(spark, tables_dir)
    return transforms.check_direct(source, target, [KEY], "city", "work_city")


def concat_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose full_name is not first name, space, last name."""
    source, target = _sides(spark, tables_dir)
    return transforms.check_concat(source, target, [KEY], ["first_name", "last_name"], " ", "full_name")


def join_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose dept_name is not the lookup name of their source department."""
    source, target = _sides(spark, tables_dir)
    return transforms.check_join(source, load(spark, tables_dir, "dept_lookup"), target, [KEY],
                                 {"dept_code": "dept_code"}, "dept_name", "dept_name")


def conversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose gender_code is not their gender recoded; unmapped genders flagged."""
    source, target = _sides(spark, tables_dir)
    mapping = load(spark, tables_dir, "code_mappings").where(F.col("mapping_name") == "gender")
    return transforms.check_conversion(source, target, [KEY], "gender", mapping, "gender_code")


def date_conversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose hire_dt is not their hire_date text read as dd/MM/yyyy."""
    source, target = _sides(spark, tables_dir)
    return transforms.check_expected(source, target, [KEY], strict_date(F.col("hire_date")), "hire_dt")


def conditional_split_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees not routed to the load (positive salary) or the reject table (otherwise)."""
    source, target = _sides(spark, tables_dir)
    rejects = load(spark, tables_dir, "staff_rejects")
    route = F.when(F.coalesce(positive_salary(), F.lit(False)), F.lit("target")).otherwise(F.lit("rejects"))
    return transforms.check_split(source, route, {"target": target, "rejects": rejects}, [KEY])


def filter_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose loaded row count differs from their positive-salary source rows."""
    source, target = _sides(spark, tables_dir)
    return transforms.check_filter(source, target, [KEY], positive_salary())


def aggregate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments whose loaded row count or salary total differs from what the source sends."""
    source, target = _sides(spark, tables_dir)
    return transforms.check_aggregate(source, target, ["dept_code"], "salary", positive_salary())


def pre_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target's cities normalised by the configured SQL statement."""
    return transforms.pre_transform(load(spark, tables_dir, "staff_target"), PRE_TRANSFORM_SQL, "t")


# ---------------------------------------------------------------- whole runs

def reconciliation_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       sample_size: int = 4) -> DataFrame:
    """The whole reconciliation of the staff load, stored as verdict rows.

    Both sides are read with their declared schemas, audit columns are dropped, and
    :func:`assay.plans.suite.reconcile` runs count, key, null (target), duplicate
    (target) and cell checks from one grouped table of both sides, appending the
    verdicts with ordered samples of failing keys to the results table.
    """
    source, target = _sides(spark, tables_dir)
    source = shaping.exclude_columns(source, RUN_AUDIT)
    target = shaping.exclude_columns(target, RUN_AUDIT)
    spec = ReconcileSpec(key_columns=NAME_KEY, compare_key=[KEY], compare_columns=COMPARED,
                         null_columns=["first_name", "last_name", "salary", "dept_code", "email"],
                         duplicate_key=[KEY], sample_size=sample_size)
    return reconcile_suite(spark, source, target, spec,
                           out_dir or results_dir(spark, "staff_reconciliation"))


TRANSFORM_CHECKS = [
    ("one_to_one_check", "work_city", one_to_one_check),
    ("concat_check", "full_name", concat_check),
    ("join_check", "dept_name", join_check),
    ("conversion_check", "gender_code", conversion_check),
    ("date_conversion_check", "hire_dt", date_conversion_check),
    ("conditional_split_check", "route", conditional_split_check),
    ("filter_check", "salary > 0", filter_check),
    ("aggregate_check", "dept_code", aggregate_check),
    ("update_time_check", "loaded_at", update_time_check),
    ("reference_check", "dept_code", reference_check),
]


SET_RULES = ["one_to_one_check", "concat_check", "join_check", "conversion_check", "date_conversion_check"]


def fused_set_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five value-mapping rules (city, full name, department name, gender code,
    hire date) evaluated together: one row per failing (rule, emp_id).

    Source and target are each read once; the lookups are joined (broadcast when a
    bounded count proves them small) to derive every expected value in one
    projection, and one unpivot feeds two shared aggregations.
    """
    source, target = _sides(spark, tables_dir)
    depts = load(spark, tables_dir, "dept_lookup").select(
        F.col("dept_code").alias("_dc"), F.col("dept_name").alias("_dn"))
    genders = load(spark, tables_dir, "code_mappings").where(F.col("mapping_name") == "gender").select(
            F.col("source_value").alias("_gv"), F.col("target_value").alias("_gc"), F.lit(True).alias("_gm"))
    src = (source.join(depts, source["dept_code"] == depts["_dc"], "left")
           .join(genders, source["gender"] == genders["_gv"], "left"))
    expected = src.select(
        KEY, F.col("city").alias("one_to_one_check"),
        transforms.concat_parts(["first_name", "last_name"], " ").alias("concat_check"),
        F.col("_dn").alias("join_check"), F.col("_gc").alias("conversion_check"),
        strict_date(F.col("hire_date")).alias("date_conversion_check"),
        (F.col("gender").isNotNull() & F.col("_gm").isNull()).alias("_unmapped"))
    actual = target.select(
        KEY, F.col("work_city").alias("one_to_one_check"), F.col("full_name").alias("concat_check"),
        F.col("dept_name").alias("join_check"), F.col("gender_code").alias("conversion_check"),
        F.col("hire_dt").alias("date_conversion_check"))
    return transforms.fused_set_mismatch(expected, actual, [KEY], SET_RULES,
                                         {"conversion_check": "_unmapped"})


KEY_COUNT_RULES = ["conditional_split_check", "filter_check", "update_time_check"]


def fused_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing, filter and freshness rules evaluated together: one row per failing
    (rule, emp_id).

    One aggregation per employee over the tagged union of extract, load and reject
    table gives the expected and actual routes, the filtered and loaded row counts,
    and the latest change and load times; each rule is a condition on that row.
    """
    source, target = _sides(spark, tables_dir)
    rejects = load(spark, tables_dir, "staff_rejects")
    positive = F.coalesce(positive_salary(), F.lit(False))
    ts_null = F.lit(None).cast("timestamp_ntz")
    src = source.select(KEY, positive.cast("int").alias("_pos"), (~positive).cast("int").alias("_neg"),
                        F.lit(0).alias("_in_t"), F.lit(0).alias("_in_r"), F.lit(1).alias("_in_s"),
                        F.col("updated_at").alias("_st"), ts_null.alias("_tt"))
    tgt = target.select(KEY, F.lit(0).alias("_pos"), F.lit(0).alias("_neg"), F.lit(1).alias("_in_t"),
                        F.lit(0).alias("_in_r"), F.lit(0).alias("_in_s"), ts_null.alias("_st"),
                        F.col("loaded_at").alias("_tt"))
    rej = rejects.select(KEY, F.lit(0).alias("_pos"), F.lit(0).alias("_neg"), F.lit(0).alias("_in_t"),
                         F.lit(1).alias("_in_r"), F.lit(0).alias("_in_s"), ts_null.alias("_st"), ts_null.alias("_tt"))
    per_key = src.unionByName(tgt).unionByName(rej).groupBy(KEY).agg(
        F.sum("_pos").alias("expected_count"), F.sum("_in_t").alias("actual_count"),
        F.max("_neg").alias("_exp_r"), F.max("_in_r").alias("_act_r"), F.max("_in_s").alias("_in_s"),
        F.max("_st").alias("latest_source"), F.max("_tt").alias("latest_target"))
    split_fails = ((F.col("expected_count") > 0) != (F.col("actual_count") > 0)) | (F.col("_exp_r") != F.col("_act_r"))
    filter_fails = F.col("expected_count") != F.col("actual_count")
    stale = (F.col("_in_s") == 1) & (F.col("latest_target").isNull()
                                     | (F.col("latest_target") < F.col("latest_source")))
    rules = F.array_compact(F.array(
        F.when(split_fails, F.lit("conditional_split_check")),
        F.when(filter_fails, F.lit("filter_check")),
        F.when(stale, F.lit("update_time_check"))))
    return per_key.select(F.explode(rules).alias("rule"), KEY)


def transform_validation_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every transformation rule of the staff load checked and stored as verdict rows.

    The five value-mapping rules run fused (:func:`fused_set_checks`), and so do the
    routing, filter and freshness rules (:func:`fused_key_checks`); the aggregate
    and reference rules run as their own checks. All failing rows go, in one job,
    to a side table partitioned by run id and check (each row as JSON); the
    verdicts are counts over that side table, so the failing keys behind every
    verdict stay available for the run.
    """
    run_id = new_run_id()
    base = out_dir or results_dir(spark, "staff_transform_validation")
    fused = fused_set_checks(spark, tables_dir).select("rule", KEY).unionByName(fused_key_checks(spark, tables_dir))
    failing = fused.select(F.col("rule").alias("check"),
                           F.to_json(F.struct(F.col(KEY)), {"ignoreNullFields": "false"}).alias("row"))
    for check, _subject, fn in TRANSFORM_CHECKS:
        if check in SET_RULES or check in KEY_COUNT_RULES:
            continue
        rows = fn(spark, tables_dir)
        part = rows.select(F.lit(check).alias("check"),
                           F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"))
        failing = failing.unionByName(part)
    failing.select("*", F.lit(run_id).alias("run_id")).write.mode("append").partitionBy(
        "run_id", "check").parquet(f"{base}/failing")
    run_folder = f"{base}/failing/run_id={run_id}"  # absent when nothing fails
    stored = (spark.read.schema("check STRING, row STRING").option("basePath", f"{base}/failing").parquet(run_folder)
              if path_exists(spark, run_folder) else failing.limit(0))
    counts = stored.groupBy("check").agg(F.count("*").alias("n"))
    listed = spark.createDataFrame([(c, s, i) for i, (c, s, _f) in enumerate(TRANSFORM_CHECKS)],
                                   "check STRING, subject STRING, pos INT")
    verdicts = listed.join(F.broadcast(counts), "check", "left").select(
        "check", "subject", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failed_count"))
    verdicts = verdicts.select("check", "subject", status_of(F.col("failed_count")).alias("status"),
                               "failed_count")
    out = append_results(verdicts, f"{base}/verdicts", run_id)
    return out.select("check", "subject", "status", "failed_count")


# ---------------------------------------------------------------- repair and history

def expected_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that the load rules make of the extract."""
    source = load(spark, tables_dir, "staff_source").where(positive_salary())
    depts = load(spark, tables_dir, "dept_lookup").select("dept_code", "dept_name")
    genders = (load(spark, tables_dir, "code_mappings").where(F.col("mapping_name") == "gender")
               .groupBy(F.col("source_value").alias("gender")).agg(F.min_by("target_value", "mapping_id").alias("gender_code")))
    return source.join(depts, "dept_code", "left").join(genders, "gender", "left").select(
        KEY, "first_name", "last_name", transforms.concat_parts(["first_name", "last_name"], " ").alias("full_name"),
        "gender_code", "salary", "dept_code", "dept_name", F.col("city").alias("work_city"), "blood_group",
        strict_date(F.col("hire_date")).alias("hire_dt"), "email")


def load_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows to delete from and insert into the load so that it holds what the rules demand.

    The repaired table is written to a new folder; the load itself stays as it is.
    """
    path = out_dir or fresh_dir(spark, "staff-repaired")
    expected_load(spark, tables_dir).write.mode("errorifexists").parquet(path)
    repaired = spark.read.parquet(path)
    return reconcile.repairs(repaired, load(spark, tables_dir, "staff_target"), repaired.columns)


STAFF_HISTORY = {"key_columns": ["emp_id", "dept_code"], "time_column": "updated_at",
                 "tracked_columns": ["first_name", "last_name", "salary", "city", "blood_group"]}


def history_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The extract's type 2 history per employee and department, every column included."""
    return load_table_history(spark, load(spark, tables_dir, "staff_source"), STAFF_HISTORY,
                              state_dir or fresh_dir(spark, "staff-history"))


# ---------------------------------------------------------------- learned checks

def constraint_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality rules suggested from the current content of the extract and the feed."""
    from assay.operators.profiling import suggest_constraints
    return suggest_constraints(load(spark, tables_dir, "staff_source"), "staff_source").unionByName(
        suggest_constraints(load(spark, tables_dir, "customer_feed"), "customer_feed"))


def row_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract row scored by how rare its combination of values is."""
    from assay.operators.profiling import rarity_scores
    source = load(spark, tables_dir, "staff_source")
    return rarity_scores(source, ["emp_id", "updated_at", "hash_key"],
                         ["gender", "dept_code", "city", "blood_group", "salary", "hire_date", "email"])



def database_reconciliation(spark: SparkSession, tables_dir: str, settings, partitions: int = 8) -> DataFrame:
    """Count and key verdicts of the file extract against the load held in a database.

    The database table is read through JDBC in ``partitions`` parallel ranges of
    emp_id (every row exactly once), with the connection settings given.
    """
    from assay.sources.jdbc import read_jdbc
    source = load(spark, tables_dir, "staff_source")
    target = read_jdbc(spark, settings, partition_column=KEY, num_partitions=partitions,
                       prefer_timestamp_ntz=True)
    return reconcile.key_verdicts(source, target, [KEY])
