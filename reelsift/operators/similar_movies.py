"""Movies whose reviews read alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.functions.vectors import DEFAULT_DIM, l2_normalized
from reelsift.operators.pivot_search import build_rings, search_rings
from reelsift.operators.search import check_k, ranking_order
from reelsift.operators.word_vectors import sum_vectors
from reelsift.session import staged


def movie_vectors(index: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``movie, embedding``: the direction of the mean vector of each movie's reviews.

    Movies without a name, and those whose reviews all have zero vectors, are left out.
    """
    known = index.where((F.col("movie") != "") & F.exists("embedding", lambda x: x != 0))
    sums = staged(sum_vectors(known.select(F.col("movie").alias("token"), F.col("embedding").alias("vector")), dim), "movies")
    return sums.select(F.col("token").alias("movie"), l2_normalized(F.col("vector")).alias("embedding"))


def similar_movies(index: DataFrame, path: str, k: int = 10, dim: int = DEFAULT_DIM) -> DataFrame:
    """``movie, rank, other_movie, score``: the ``k`` other movies that score best with each movie.

    Equal scores (to 6 places) go by name. Movies are searched for like queries among all movies, stored at
    ``path`` so that most of those which can't be near are skipped.
    """
    k = check_k(k)
    movies = staged(movie_vectors(index, dim), "movie-vectors")
    rings = build_rings(movies.select(F.xxhash64("movie").alias("id"), "movie", "embedding"), path)
    found = search_rings(movies.select(F.col("movie").alias("key"), "embedding"), rings, k + 1)
    place = F.row_number().over(Window.partitionBy("key").orderBy(*ranking_order()))
    return (found.where("movie != key").withColumn("rank", place).where(F.col("rank") <= k)
            .select(F.col("key").alias("movie"), F.col("rank").cast("int").alias("rank"),
                    F.col("movie").alias("other_movie"), "score"))
