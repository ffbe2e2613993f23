"""assay: validate ETL loads and keep type 2 history, built on Spark DataFrames.

Sub-packages:

* ``sources``   - readers for CSV, JSON, Parquet, Avro, text, JDBC and landed raw lines.
* ``functions`` - column expressions shared by the checks (blank tests, null-safe
  comparison, strict date parsing, CSV line splitting, e-mail and phone keys).
* ``operators`` - checks and transforms as plain functions from DataFrames to lazy
  DataFrames: reconciliation, data quality, transformation rules, nested-data
  flattening, SCD2 history, feed analytics, identity resolution, landed-file checks.
* ``plans``     - configured jobs over the staff, customer, person and landing tables,
  each a function of ``(spark, tables_dir)``; whole runs that store verdict rows.
* ``streaming`` - Structured Streaming versions of the feed and landing jobs.
"""

__all__ = ["session"]
