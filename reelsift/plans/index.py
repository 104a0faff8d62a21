"""The searchable corpus: one unit vector per stored review, tagged with the model version.

Vectors of hashed words are stored as the few entries that the model makes them from, with the vector's
length, and multiplied by the model's weights when the index is read. That takes a small part of the room of
384 numbers for each review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.vectors import HashingEncoder, Projection, full_vectors
from reelsift.session import spread
from reelsift.sources.tables import next_batch_id, table_exists, write_batch

TASKS_A_CORE = 4
INDEX_COLUMNS = ["id", "movie", "embedding", "model_version"]


def select_corpus(reviews: DataFrame) -> DataFrame:
    """Reviews that can be searched: non-NULL text (empty text and NULL movies stay)."""
    return reviews.where(F.col("review").isNotNull()).select("id", "review", "movie")


def embed_corpus(reviews: DataFrame, projection: Projection,
                 encoder: HashingEncoder | None = None) -> DataFrame:
    """``(id, movie, embedding, model_version)`` for the searchable reviews."""
    encoder = encoder or HashingEncoder()
    emb = encoder.embed(select_corpus(reviews), "review", "embedding", projection, normalize=True)
    return emb.select("id", "movie", "embedding",
                      F.lit(projection.version).cast("long").alias("model_version"))


def index_rows(reviews: DataFrame, projection: Projection, encoder: HashingEncoder | None = None) -> DataFrame:
    """``(id, movie, slots, factors, length)`` as the index stores them; vectors of other encoders are stored whole."""
    encoder = encoder or HashingEncoder()
    if isinstance(encoder, HashingEncoder):
        return encoder.embed_sparse(select_corpus(reviews), "review", projection).select("id", "movie", "slots", "factors", "length")
    return embed_corpus(reviews, projection, encoder).select(
        "id", "movie", F.lit(None).cast("array<int>").alias("slots"), F.col("embedding").alias("factors"),
        F.lit(None).cast("double").alias("length"))


def version_path(index_path: str, version: int) -> str:
    """Each model version has its own index folder, so a new version is built before it is used."""
    return f"{index_path}/model_version={int(version)}"


def build_corpus_index(spark: SparkSession, reviews: DataFrame, projection: Projection,
                       index_path: str, encoder: HashingEncoder | None = None) -> DataFrame:
    """Embed the searchable reviews with ``projection`` and write the index for its version.

    If that version has an index already, only reviews that are not in it are added.
    """
    path = version_path(index_path, projection.version)
    if table_exists(spark, path):
        return refresh_corpus_index(spark, reviews, projection, index_path, encoder)
    write_batch(index_rows(reviews, projection, encoder), path, 0)
    return read_index(spark, index_path, projection)


def read_index(spark: SparkSession, index_path: str, projection: Projection) -> DataFrame:
    stored = spark.read.parquet(version_path(index_path, projection.version)).select("id", "movie", "slots", "factors", "length")
    # Scoring takes long for a few rows, so its tasks are small: no core then waits for the last of them.
    return (full_vectors(spread(stored, TASKS_A_CORE * spark.sparkContext.defaultParallelism), projection)
            .withColumn("model_version", F.lit(int(projection.version)).cast("long"))
            .select(*INDEX_COLUMNS))


def refresh_corpus_index(spark: SparkSession, reviews: DataFrame, projection: Projection,
                         index_path: str, encoder: HashingEncoder | None = None) -> DataFrame:
    """Bring the index of the latest model version up to date with ``reviews``.

    Only reviews whose id is not indexed yet are embedded (a ``left_anti`` join on id) and
    appended as a new batch; existing rows are not rewritten. A model version without an index
    yet gets a full build, so queries and corpus always share one version.
    """
    path = version_path(index_path, projection.version)
    if not table_exists(spark, path):
        return build_corpus_index(spark, reviews, projection, index_path, encoder)
    fresh = reviews.join(spark.read.parquet(path).select("id"), "id", "left_anti")
    write_batch(index_rows(fresh, projection, encoder), path,
                next_batch_id(spark, path))
    return read_index(spark, index_path, projection)
