"""Groups of linked ids, by repeated joins that never gather a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in ``links(a, b)``: ``id`` and ``smallest``, the smallest id it is linked to.

    Alternates two steps: hang each id's larger neighbours on its smallest one, then its smaller
    neighbours. The links stay as many, or fewer, and after a few steps form stars, in which no id has both
    a smaller and a larger neighbour.
    """
    pairs = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("least").alias("b")).distinct()
        large = staged(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b != least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct())
        pairs = staged(small, "links")
        if pairs.join(pairs.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("smallest")).union(
                pairs.select("b", "b").distinct())
