"""Connected components of a graph that is kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Links are rewired in rounds: first to the smallest neighbour of their
    smaller end, then to that of their larger end, until each id hangs on its component's smallest. The number of
    rounds grows with the logarithm of a component's extent.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct()
    down, before = stored(down, "links"), None
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return down.select("id", F.col("to").alias("component")).unionByName(
                down.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct())
        before = state
        # Larger neighbours of each id go to its smallest neighbour, or to the id itself.
        smallest = down.groupBy("id").agg(F.min("to").alias("low"))
        up = down.join(smallest.withColumnRenamed("id", "to"), "to", "left").select(
            "id", F.coalesce("low", "to").alias("to")).distinct()
        # Smaller neighbours of each id, and the id itself, go to the smallest of them.
        smallest = up.groupBy("id").agg(F.min("to").alias("low"))
        both = up.join(smallest, "id")
        down = stored(both.select(F.col("to").alias("id"), F.col("low").alias("to")).where("id <> to")
                      .unionByName(smallest.select("id", F.col("low").alias("to"))).distinct(), "links")
