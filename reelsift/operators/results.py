"""Search result messages: newest answer per key, and the first answer for each request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVIE_LIST = "array<string>"


def _decoded(results: DataFrame) -> DataFrame:
    return results.select(F.col("key").cast("string").alias("key"), "value", "partition",
                          "offset", "timestamp")


def newest_by_partition(decoded: DataFrame) -> DataFrame:
    """The message with the largest offset of each key in each topic partition."""
    return (decoded.groupBy("key", "partition")
            .agg(F.max_by(F.struct("value", "offset", "timestamp"), "offset").alias("m"))
            .select("key", "m.value", "partition", "m.offset", "m.timestamp"))


def latest_results(results: DataFrame) -> DataFrame:
    """Per decoded key, the newest message: largest offset within a partition, then the latest
    timestamp across partitions (ties to the larger partition). Two small aggregations by key;
    ``max_by`` keeps one value per group, so no group is ever collected whole.
    """
    newest = (newest_by_partition(_decoded(results))
              .groupBy("key")
              .agg(F.max_by(F.struct("value", "partition", "offset"),
                            F.struct("timestamp", "partition")).alias("n")))
    return newest.select(
        "key",
        F.from_json(F.col("n.value").cast("string"), MOVIE_LIST).alias("movies"),
        F.col("n.partition").alias("partition"), F.col("n.offset").alias("offset"))


def first_results(results: DataFrame) -> DataFrame:
    """Per decoded key, the first message: smallest offset within its partition, then the earliest
    timestamp across partitions (ties to the smaller partition)."""
    d = _decoded(results)
    per_partition = (d.groupBy("key", "partition")
                     .agg(F.min_by(F.struct("offset", "timestamp", "value"), "offset").alias("m")))
    return (per_partition.groupBy("key")
            .agg(F.min_by(F.col("m.value"),
                          F.struct(F.col("m.timestamp"), F.col("partition"))).alias("value"))
            .select("key", F.from_json(F.col("value").cast("string"), MOVIE_LIST).alias("movies")))


def match_results(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Each request with the movies of the first result whose key equals its raw query, else NULL.

    The results side is reduced to one row per key before the join, so a popular query costs one
    row there; the join is a left equi-join on the query text.
    """
    firsts = first_results(results).withColumnRenamed("key", "query")
    return (requests.select("request_id", "query")
            .join(firsts, "query", "left")
            .select("request_id", "query", "movies"))
