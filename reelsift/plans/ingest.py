"""Ingest jobs: scrape file -> cleaned reviews -> review table, directly or through the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.cleaning import clean_rejects, clean_reviews, review_object_json
from reelsift.operators.ordering import DEFAULT_RANGE_ROWS
from reelsift.schemas import REVIEW_FIELDS
from reelsift.sources.tables import append_rows, write_batch

# Arrival order of scraped reviews: line, then URL position in the line, then list position.
SCRAPE_ORDER = ["line_id", "url_pos", "pos"]


def scrape_ranges(range_rows: int = DEFAULT_RANGE_ROWS):
    return F.floor(F.col("line_id") / range_rows)


def clean_scrape_to_review_table(spark: SparkSession, lines: DataFrame, table_path: str,
                                 quarantine_path: str, range_rows: int = DEFAULT_RANGE_ROWS) -> int:
    """Clean a scrape and append the accepted reviews to the review table; returns the batch id.

    Ids continue after the table's largest id and rise in arrival order. Rejected review objects
    go, with their reason, to the quarantine table under the same batch id.
    """
    cleaned = clean_reviews(lines).select(*SCRAPE_ORDER, "url", *REVIEW_FIELDS)
    batch = append_rows(spark, cleaned, table_path, SCRAPE_ORDER, scrape_ranges(range_rows))
    write_batch(clean_rejects(lines), quarantine_path, batch)
    return batch


def clean_review_messages(lines: DataFrame) -> DataFrame:
    """Cleaned reviews as unkeyed JSON messages: ``(line_id, url_pos, url, pos, key, value)``."""
    cleaned = clean_reviews(lines, keep_fields=True)
    return (review_object_json(cleaned)
            .select(*SCRAPE_ORDER, "url", F.lit(None).cast("binary").alias("key"), "value"))


def provenance_headers() -> F.Column:
    """Message headers naming the scraped review a message came from."""
    return F.array(
        F.struct(F.lit("line_id").alias("key"), F.encode(F.col("line_id").cast("string"), "UTF-8").alias("value")),
        F.struct(F.lit("url").alias("key"), F.encode(F.col("url"), "UTF-8").alias("value")),
        F.struct(F.lit("pos").alias("key"), F.encode(F.col("pos").cast("string"), "UTF-8").alias("value")),
    )
