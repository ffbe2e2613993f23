"""Contiguous shards of near-equal byte size, cut by global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.session import fresh_dir

SHARDS = 8


def byte_balanced_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Deal documents, in the order of ``key``, into ``shards`` runs of equal bytes.

    A document's size is its UTF-8 length plus one. Rows are range-partitioned by key;
    each partition's total gives the bytes before it, and a running sum inside the
    partition gives the bytes before each row. The row goes to the shard that holds
    its middle byte, so a shard misses its target by less than one document.

    Only keys, sizes and checksums move, never texts. NULL texts count as empty, NULL
    keys come first, and equal keys are told apart by checksum, size and row position,
    so repeated rows are dealt out like any others. An empty table gives no rows.

    Returns ``key``, size, text_crc32, shard and slot (position in the shard, from 0).
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))
    sized = fresh_dir(spark, "shard-sizes")
    docs.select(F.col(f"`{key}`").alias("key"), (F.length(content) + 1).cast("long").alias("size"),
                F.crc32(content).alias("crc"),
                F.monotonically_increasing_id().alias("row")).write.parquet(sized)
    order = ["key", "crc", "size", "row"]
    placed = fresh_dir(spark, "shard-order")
    (spark.read.parquet(sized).repartitionByRange(*order)
     .withColumn("part", F.spark_partition_id()).write.parquet(placed))

    rows = spark.read.parquet(placed)
    parts = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    # One row per partition, however many documents there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = parts.select("part", F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
                           F.sum("part_bytes").over(everything).alias("total"))

    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    located = (rows.select("*", F.sum("size").over(running).alias("bytes_here"),
                           F.count("*").over(running).alias("rows_here"))
               .join(offsets, "part")
               .select("key", "size", "crc", (F.col("rows_before") + F.col("rows_here") - 1).alias("index"),
                       F.expr(f"int(((2 * (bytes_before + bytes_here) - size) * {int(shards)}) div (2 * total))")
                       .alias("shard")))
    starts = located.groupBy("shard").agg(F.min("index").alias("first"))
    return (located.join(F.broadcast(starts), "shard")  # one row per shard
            .select(F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("index") - F.col("first")).alias("slot")))
