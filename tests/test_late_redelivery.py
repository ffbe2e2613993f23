"""A change delivered again long after its first delivery is dropped."""

from assay.plans.customer import CHANGE
from assay.streaming.feed import DEDUP_SCHEMA, StreamSettings, dedup_table, feed_dedup_stream


def test_redelivery_after_a_year_is_dropped(spark, tmp_path):
    def land(file, batch_ts, changes):
        rows = ", ".join(f"({key}, 'n', NULL, 'p', 1, '{file}', TIMESTAMP_NTZ '{batch_ts}', {changed})"
                         for key, changed in changes)
        spark.createDataFrame([], DEDUP_SCHEMA).unionByName(
            spark.sql(f"SELECT * FROM VALUES {rows} t({', '.join(c.split()[0] for c in DEDUP_SCHEMA.split(','))})")
        ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        feed_dedup_stream(spark, f"{tmp_path}/feed", DEDUP_SCHEMA, f"{tmp_path}/kept",
                          StreamSettings(f"{tmp_path}/progress"), CHANGE).awaitTermination()

    old, new = "TIMESTAMP_NTZ '2024-01-31 23:59:59.5'", "TIMESTAMP_NTZ '2025-02-01 00:00:00'"
    land("a", "2024-02-01 00:00:00", [(1, old), (2, "NULL")])
    land("b", "2025-02-02 00:00:00", [(1, old), (2, "NULL"), (1, new)])
    kept = dedup_table(spark, f"{tmp_path}/kept").collect()
    assert sorted((r.customer_id, r.file_name) for r in kept) == [(1, "a"), (1, "b"), (2, "a")]
