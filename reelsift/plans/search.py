"""Batch semantic search: distinct query texts in, ranked reviews and movies out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.text import collapse_spaces
from reelsift.functions.vectors import HashingEncoder, Projection
from reelsift.operators.search import search_top_k


def prepare_queries(requests: DataFrame) -> DataFrame:
    """``(request_id, key, text, timestamp)``: raw query as key, spaces and newlines collapsed."""
    return requests.select("request_id", F.col("query").alias("key"),
                           collapse_spaces(F.col("query")).alias("text"),
                           F.col("submitted_at").alias("timestamp"))


def distinct_queries(requests: DataFrame) -> DataFrame:
    """One row per distinct raw query: ``(key, text)``. Text depends on the key alone."""
    return (requests.select(F.col("query").alias("key")).distinct()
            .withColumn("text", collapse_spaces(F.col("key"))))


def embed_queries(queries: DataFrame, projection: Projection,
                  encoder: HashingEncoder | None = None) -> DataFrame:
    encoder = encoder or HashingEncoder()
    return encoder.embed(queries, "text", "embedding", projection, normalize=True)


def base_vectors(queries: DataFrame, encoder: HashingEncoder | None = None) -> DataFrame:
    """``key, embedding`` as search takes them with a projection: most entries of a short text are 0."""
    return (encoder or HashingEncoder()).embed(queries, "text", "embedding").select("key", "embedding")


def semantic_search(requests: DataFrame, corpus_index: DataFrame, projection: Projection,
                    k: int = 10, distinct_movies: bool = False,
                    encoder: HashingEncoder | None = None, **kw) -> DataFrame:
    """``(key, rank, id, movie, score)``: the ``k`` best reviews per distinct query text."""
    q = base_vectors(distinct_queries(requests), encoder)
    return search_top_k(q, corpus_index.select("id", "movie", "embedding"), k, distinct_movies,
                        projection=projection, **kw)
