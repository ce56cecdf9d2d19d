"""Stock snapshots of the branch warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def stock_on_hand(levels: DataFrame) -> DataFrame:
    """What each warehouse held of each variant on its latest snapshot day, repeated snapshots of that day added up.

    Warehouse codes are compared without spaces around them and in upper case. Counts are summed per day before the latest day is
    picked, so both steps combine rows before they shuffle them.
    """
    keys = ["variant_id", "tenant", "warehouse"]
    days = levels.select("variant_id", "tenant", F.upper(F.trim("warehouse")).alias("warehouse"), F.to_date("snapshot_at").alias("snapshot_day"),
                         F.col("on_hand").cast("bigint").alias("on_hand"), F.col("reserved").cast("bigint").alias("reserved"))
    per_day = days.groupBy(*keys, "snapshot_day").agg(F.sum("on_hand").alias("on_hand"), F.sum("reserved").alias("reserved"))
    latest = per_day.groupBy(*keys).agg(F.max(F.struct("snapshot_day", "on_hand", "reserved")).alias("last"))
    return latest.select(*keys, "last.snapshot_day", "last.on_hand", "last.reserved")
