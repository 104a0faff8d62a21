"""Answers for waiting search requests, as soon as they arrive on the result topic.

Requests and answers are one stream. Each micro-batch is filed first, so requests wait without a time limit
and survive a restart; then its requests are matched with all answers so far, and its answers with the
earlier requests of their keys. A request's answer is the earliest of those found for it, so neither the
order of arrival nor the cut into micro-batches matters, and a late answer can replace a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsift.operators.waiting import first_after
from reelsift.sources.tables import table_exists, write_batch

#: A JSON array of strings and nulls.
STRINGS = (r'^[ \t\r\n]*+\[[ \t\r\n]*+(?:(?:"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"|null)[ \t\r\n]*+'
           r'(?:,(?=[ \t\r\n]*+["n])[ \t\r\n]*+|(?=\])))*+\][ \t\r\n]*+$')


def readable_answers(messages: DataFrame) -> DataFrame:
    """``key, answer`` of the result messages that hold a list of movies; others are left out."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    answer = F.struct(F.col("timestamp").alias("at"), "partition", "offset",
                      F.from_json(text, "array<string>").alias("movies"))
    return messages.where(text.rlike(STRINGS)).select("key", answer.alias("answer"))


def _answer_batch(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> None:
    write_batch(batch, f"{path}/events", batch_id)
    stored = spark.read.parquet(f"{path}/events").where(F.col("batch") <= batch_id)

    def requests(rows: DataFrame) -> DataFrame:
        return rows.where("request_id IS NOT NULL").select("key", "at", F.struct("request_id").alias("request"))

    def answers(rows: DataFrame) -> DataFrame:
        return rows.where("answer IS NOT NULL").select("key", "answer")

    new, old = stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") < batch_id)
    keys = answers(new).select("key").distinct()
    found = first_after(requests(new), answers(stored)).unionByName(
        first_after(requests(old).join(keys, "key", "left_semi"), answers(new)))
    write_batch(found.where("answer IS NOT NULL").select("request.request_id", "answer"), f"{path}/answered", batch_id)


def answer_waiting_requests(spark: SparkSession, requests: DataFrame, results: DataFrame, path: str,
                            checkpoint: str) -> StreamingQuery:
    """Keep matching a stream of requests with a stream of result messages; read them by :func:`answers_so_far`.

    ``path`` belongs to this stream alone. A repeated micro-batch replaces what it wrote before.
    """
    asked = requests.select(F.encode("query", "UTF-8").alias("key"), F.col("submitted_at").alias("at"), "request_id", "query")
    events = asked.unionByName(readable_answers(results), allowMissingColumns=True)
    return (events.writeStream.foreachBatch(lambda batch, n: _answer_batch(batch.sparkSession, path, batch, n))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def answers_so_far(spark: SparkSession, path: str) -> DataFrame:
    """``request_id, query, answered_at, movies``: every request, with NULLs while it waits."""
    if not table_exists(spark, f"{path}/events"):
        return spark.createDataFrame([], "request_id long, query string, answered_at timestamp, movies array<string>")
    asked = spark.read.parquet(f"{path}/events").where("request_id IS NOT NULL").select("request_id", "query")
    found = spark.read.parquet(f"{path}/answered").groupBy("request_id").agg(F.min("answer").alias("answer"))
    return asked.join(found, "request_id", "left").select(
        "request_id", "query", F.col("answer.at").alias("answered_at"), F.col("answer.movies").alias("movies"))
