"""The tables the configured jobs read, with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables folder.
They are read with the declared schema: a retyped column fails the job at the scan, and
a renamed one reads as NULL unless the load is strict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from assay.sources.files import read_parquet

SCHEMAS = {
    "staff_source": (
        "emp_id BIGINT, first_name STRING, last_name STRING, gender STRING, salary BIGINT, "
        "dept_code STRING, city STRING, blood_group STRING, hire_date STRING, email STRING, "
        "updated_at TIMESTAMP_NTZ, batch_id INT, hash_key STRING"),
    "staff_target": (
        "emp_id BIGINT, first_name STRING, last_name STRING, full_name STRING, gender_code STRING, "
        "salary BIGINT, dept_code STRING, dept_name STRING, work_city STRING, blood_group STRING, "
        "hire_dt DATE, email STRING, loaded_at TIMESTAMP_NTZ, batch_id INT, hash_key STRING"),
    "staff_rejects": (
        "emp_id BIGINT, first_name STRING, last_name STRING, salary BIGINT, dept_code STRING, "
        "reject_reason STRING, rejected_at TIMESTAMP_NTZ"),
    "customer_feed": (
        "customer_id BIGINT, name STRING, email STRING, phone STRING, batch_id INT, "
        "file_name STRING, batch_ts TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"),
    "customer_history": (
        "target_customer_id BIGINT, target_name STRING, target_email STRING, target_phone STRING, "
        "target_batch_id INT, active_status STRING, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ"),
    "person_docs": (
        "person_id BIGINT, firstName STRING, lastName STRING, gender STRING, age BIGINT, "
        "address STRUCT<streetAddress: STRING, city: STRING, state: STRING, postalCode: STRING>, "
        "phoneNumbers ARRAY<STRUCT<type: STRING, number: STRING>>, emails ARRAY<STRING>, "
        "updatedAt TIMESTAMP_NTZ"),
    "landing_lines": "file_name STRING, line_no INT, line STRING",
    "dept_lookup": "dept_code STRING, dept_name STRING, cost_center STRING, active BOOLEAN",
    "code_mappings": "mapping_id INT, mapping_name STRING, source_value STRING, target_value STRING",
    "dq_rules": "rule_id INT, table_name STRING, rule_name STRING, predicate STRING, severity STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str, strict: bool = False) -> DataFrame:
    """A table read with its declared schema (the files' own schema for unknown names).

    With ``strict`` the files' own column names are checked first (one footer
    read), so a renamed or missing column fails instead of reading as NULL.
    """
    path = table_path(tables_dir, name)
    if strict and name in SCHEMAS:
        require_columns(read_parquet(spark, path).schema, SCHEMAS[name], name)
    return read_parquet(spark, path, schema=SCHEMAS.get(name))


def require_columns(actual: T.StructType, declared: str, what: str) -> None:
    """Raise, naming them, when declared columns are missing from ``actual``."""
    wanted = T.StructType.fromDDL(declared) if hasattr(T.StructType, "fromDDL") else None
    names = [f.name for f in wanted.fields] if wanted is not None else [
        part.strip().split(" ")[0] for part in declared.split(",")]
    missing = [n for n in names if n not in actual.names]
    if missing:
        raise ValueError(f"{what}: declared column(s) missing: {', '.join(missing)}; "
                         f"found: {', '.join(actual.names)}")
