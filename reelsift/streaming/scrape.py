"""Scrape files cleaned as they land in a folder, and sent to the review topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsift.operators.cleaning import clean_rejects
from reelsift.plans.ingest import SCRAPE_ORDER, clean_review_messages, provenance_headers, scrape_ranges
from reelsift.session import spread, staged
from reelsift.sources.scrape import line_error
from reelsift.sources.tables import write_batch
from reelsift.sources.topics import publish
from reelsift.streaming.common import batch_epoch


def stream_scrape(spark: SparkSession, lines: DataFrame, topic: str, quarantine: str, checkpoint: str,
                  partitions: int = 4, available_now: bool = True) -> StreamingQuery:
    """Send each review of a stream of ``(line_id, line)`` that cleaning accepts to a stored topic.

    ``quarantine/reviews`` gets the review objects that cleaning rejects and ``quarantine/lines`` whole lines
    that can't be read, each with the reason. A micro-batch always writes the same batch of all three, the
    topic last, so one that is repeated after a failure replaces what it had written. Messages name the
    line, page and place they came from in their headers.
    """
    epoch = batch_epoch(spark, checkpoint, topic)

    def each(batch: DataFrame, batch_id: int) -> None:
        known = staged(spread(batch).select("line_id", "line", line_error(F.col("line")).alias("error")), "scrape-lines")
        sound = known.where("error IS NULL").drop("error")
        write_batch(known.where("error IS NOT NULL"), f"{quarantine}/lines", epoch + batch_id)
        write_batch(clean_rejects(sound), f"{quarantine}/reviews", epoch + batch_id)
        publish(clean_review_messages(sound).withColumn("headers", provenance_headers()), topic, SCRAPE_ORDER,
                topic_name="review", partitions=partitions, range_col=scrape_ranges(), batch_id=epoch + batch_id)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/scrape")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
