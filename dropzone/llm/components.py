"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For every node in columns ``a`` and ``b``: ``node`` and ``root``, the smallest node of its component.

    Each round ties the larger neighbours of a node to its smallest neighbour,
    then does the same for the smaller ones, until every node hangs directly on
    its root. The number of rounds grows with the logarithm of the longest path.
    """
    tied = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low")
    tied, before = saved(tied.distinct(), "links"), None
    while True:
        both = tied.select(F.col("high").alias("node"), F.col("low").alias("near")).unionAll(
            tied.select(F.col("low").alias("node"), F.col("high").alias("near"))
        )
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("root"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("root").alias("low"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        joined = larger.join(least, "high")
        smaller = joined.select(F.explode(F.array("low", "high")).alias("high"), F.col("root").alias("low"))
        tied = saved(smaller.where("high > low").distinct(), "links")
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = tied.select("low").distinct()
    return tied.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(
        roots.select(F.col("low").alias("node"), F.col("low").alias("root"))
    )
