"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.session import fresh_dir


def component_labels(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns, the ends of each link; direction, repeats and
    self-links don't matter and NULL ends are ignored. Returns ``node``, ``label``
    for the nodes that are linked to another; any other node is its own component.

    Every round first hangs the larger neighbours of a node under the smallest
    neighbour, then does the same with the smaller ones. Trees lose a constant share
    of their height each time, so rounds grow with the logarithm of the longest chain,
    however nodes are numbered. A round is grouped minimums and joins; its links are
    written to the shared checkpoint folder, so a lost executor costs one round.
    """
    spark = links.sparkSession
    work = fresh_dir(spark, "components")
    a, b = (F.col(f"`{name}`") for name in links.columns)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.distinct().write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # Each link points from its larger end (high) to its smaller one (low).
    table = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")), "links")
    before, turn = None, 0
    while True:
        seen = table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == before:
            return table.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(
                table.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct())
        before, turn = seen, turn + 1
        lowest = (table.unionByName(table.select(F.col("low").alias("high"), F.col("high").alias("low")))
                  .groupBy("high").agg(F.min("low").alias("least"))
                  .select(F.col("high").alias("low"), F.least("high", "least").alias("least")))
        table = table.join(lowest, "low").select("high", F.col("least").alias("low")).distinct()
        lowest = table.groupBy("high").agg(F.min("low").alias("least"))
        pulled = table.join(lowest, "high")
        table = stored(pulled.select("high", F.col("least").alias("low")).unionByName(
            pulled.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))),
            f"round-{turn:04d}")
