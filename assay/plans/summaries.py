"""Stored summaries of a table, such as orders per customer, checked and brought up to date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.operators.transforms import summary_differences


@dataclass(frozen=True)
class Summary:
    """What a summary holds: its groups, the number of their rows and a total of one column."""
    group_by: tuple[str, ...]
    measure: str
    count: str
    total: str

    def of(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.group_by).agg(F.count("*").alias(self.count),
                                                F.coalesce(F.sum(self.measure), F.lit(0)).alias(self.total))


# Orders and their total price per customer.
CUSTOMER_ORDERS = Summary(("o_custkey",), "o_totalprice", "orders", "total")


def refresh_summary(rows: DataFrame, stored: DataFrame, what: Summary, out_dir: str, tolerance: float) -> DataFrame:
    """The groups whose stored figures depart from their rows; the new summary goes to ``out_dir``.

    Only departing groups get new figures, so sums that differ by the order of adding stay as
    they were and a second run finds nothing. ``out_dir`` must not exist yet.
    """
    names: Sequence[str] = what.group_by
    departing = summary_differences(rows, stored, names, what.measure, what.count, what.total, tolerance)
    departing.write.mode("errorifexists").parquet(f"{out_dir}/departing")
    found = rows.sparkSession.read.parquet(f"{out_dir}/departing")
    new = found.where(F.col(f"source_{what.count}") > 0).select(
        *names, F.col(f"source_{what.count}").alias(what.count), F.col(f"source_{what.total}").alias(what.total))
    changed = found.select(*[F.col(c).alias(f"_c_{c}") for c in names])
    same = F.lit(True)
    for c in names:
        same = same & stored[c].eqNullSafe(changed[f"_c_{c}"])
    kept = stored.select(*names, what.count, what.total).join(changed, same, "left_anti")
    kept.unionByName(new).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    return found
