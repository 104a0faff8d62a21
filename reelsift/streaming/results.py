"""The newest search answer of each key, kept up to date from the stream of result messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsift.operators.results import latest_results, newest_by_partition
from reelsift.sources.tables import table_exists, write_batch
from reelsift.streaming.common import batch_epoch


def stream_latest_results(spark: SparkSession, results: DataFrame, state_path: str,
                          output_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Write, for every micro-batch, the latest result of each key that it brought messages for.

    The output is an update log: a key's row in the last ``batch`` that has one is its latest
    result, as :func:`latest_results` gives it over all messages so far. The state table holds one
    message per key and topic partition, in a version per micro-batch, so a replayed micro-batch
    writes the same rows again.
    """
    epoch = batch_epoch(spark, checkpoint, state_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, epoch + batch_id
        messages = batch.select("key", "value", "partition", "offset", "timestamp")
        known = messages
        if table_exists(session, state_path):
            known = messages.unionByName(session.read.parquet(state_path)
                                         .where(F.col("batch") == version - 1).drop("batch"))
        write_batch(newest_by_partition(known), state_path, version)
        state = session.read.parquet(state_path).where(F.col("batch") == version)
        touched = messages.select(F.col("key").cast("string").alias("key")).distinct()
        write_batch(latest_results(state).join(touched, "key", "left_semi"), output_path, version)

    writer = (results.writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{checkpoint}/latest-results"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
