"""Tables that are replaced as a whole: readers see the old version or the new one, never a mixture.

A version is a folder of its own. A row in the table's manifest, written after all of its files, makes it
the current one, so a run that fails leaves the table as it was. The manifest also keeps the largest id, so
nobody has to scan the table for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelsift.schemas import REVIEW_FIELDS
from reelsift.sources.tables import table_exists, write_batch


def current_version(spark: SparkSession, path: str) -> Row | None:
    """``version, max_id, n_rows, folder`` of the current version, or None for a table without any."""
    if not table_exists(spark, f"{path}/manifest"):
        return None
    return spark.read.parquet(f"{path}/manifest").orderBy(F.desc("version")).first()


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the current version."""
    now = current_version(spark, path)
    if now is None:
        raise FileNotFoundError(f"{path} has no version yet")
    return spark.read.parquet(f"{path}/{now.folder}")


def write_version(rows: DataFrame, path: str) -> int:
    """Make ``rows``, which have an ``id``, the next version of the table; returns its number."""
    from uuid import uuid4

    spark = rows.sparkSession
    now = current_version(spark, path)
    version = 0 if now is None else now.version + 1
    folder = f"version-{version}-{uuid4().hex[:8]}"  # a run that failed may have left files behind
    rows.write.parquet(f"{path}/{folder}")
    written = spark.read.schema(rows.schema).parquet(f"{path}/{folder}")
    about = written.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"), F.count("*").alias("n_rows"))
    write_batch(about.select(F.lit(version).cast("long").alias("version"), "max_id", "n_rows", F.lit(folder).alias("folder")),
                f"{path}/manifest", version)
    return version


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review with equal fields (NULL equals NULL): the smallest id, and ``n_copies``."""
    return (reviews.groupBy(*REVIEW_FIELDS).agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
            .select("id", *REVIEW_FIELDS, "n_copies"))


def compact_review_table(spark: SparkSession, path: str, index_path: str | None = None) -> DataFrame:
    """Replace the review table at ``path`` by one without copies, and drop removed ids from a versioned index.

    A table that was compacted before keeps its counts of copies. The index, if there is one, is a table of
    versions with an ``id`` column; searches use the new one once it is complete.
    """
    before = read_version(spark, path)
    after = distinct_reviews(before)
    if "n_copies" in before.columns:
        known = before.groupBy(*REVIEW_FIELDS).agg(F.min("id").alias("id"), F.sum("n_copies").alias("n_copies"))
        after = known.select("id", *REVIEW_FIELDS, "n_copies")
    write_version(after, path)
    kept = read_version(spark, path)
    if index_path is not None and current_version(spark, index_path) is not None:
        write_version(read_version(spark, index_path).join(kept.select("id"), "id", "left_semi"), index_path)
    return kept
