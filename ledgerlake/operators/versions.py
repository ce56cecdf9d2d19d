"""Versioned rows: keep the latest version per key, upsert new versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def latest_versions(df: DataFrame, keys: Sequence[str] | str, version: str,
                    tie_breakers: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Written as ``row_number() = 1`` over a window so Spark inserts a partial
    per-key limit before the shuffle (only one candidate per key and input
    partition crosses the network). Exact duplicate rows collapse to one;
    ``tie_breakers`` order rows that share a version, descending.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)) \
        .where(F.col("_version_rank") == 1).drop("_version_rank")


def upsert_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str] | str,
                  version: str) -> DataFrame:
    """Merge ``updates`` into ``current`` by key; a row wins only with a later version.

    The result does not depend on the order or grouping in which updates
    arrive, so replaying a batch or resuming after a stop is harmless.
    """
    return latest_versions(current.unionByName(updates), keys, version)
