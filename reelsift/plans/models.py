"""Stored encoders: versions of ``dim x dim`` weight matrices, and of learnt word vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.vectors import DEFAULT_DIM, IDENTITY, Projection
from reelsift.operators.word_vectors import WordVectorEncoder

# Largest weight matrix side accepted; the matrix is broadcast to every executor.
MAX_DIM = 4096


def latest_projection(models: DataFrame | None, dim: int = DEFAULT_DIM) -> Projection:
    """The newest model version, or the identity (version 0) when the table is empty.

    Only the newest row leaves the cluster: ``max_by`` picks it in a distributed aggregate, and
    its size is bounded by ``dim * dim`` values.
    """
    if models is None:
        return IDENTITY
    row = models.agg(F.max_by(F.struct("model_version", "dim", "weights"),
                              "model_version").alias("m")).first()["m"]
    if row is None:
        return IDENTITY
    d = int(row["dim"])
    if d != dim or d > MAX_DIM:
        raise ValueError(f"model dim {d} does not match encoder dim {dim}")
    w = np.asarray(row["weights"], dtype=np.float64)
    if w.size != d * d or not np.all(np.isfinite(w)):
        raise ValueError("model weights must be a finite dim x dim matrix")
    return Projection(version=int(row["model_version"]), weights=w.reshape(d, d))


def newest_projection(models: DataFrame) -> Projection:
    """As :func:`latest_projection`, for tables of many versions: only the newest row's weights are read."""
    newest = models.agg(F.max("model_version")).first()[0]
    return latest_projection(models.where(F.col("model_version") == newest))


def save_word_vectors(vocabulary: DataFrame, path: str, version: int) -> None:
    """Store learnt word vectors as a version of the encoder; a version that exists is not replaced."""
    vocabulary.write.parquet(f"{path}/model_version={int(version)}")


def word_vector_encoder(spark: SparkSession, path: str, dim: int = DEFAULT_DIM) -> tuple[WordVectorEncoder, Projection]:
    """The encoder of the newest stored version, and what names that version to index and search."""
    stored = spark.read.parquet(path)
    version = int(stored.agg(F.max("model_version")).first()[0])
    return WordVectorEncoder(stored.where(F.col("model_version") == version).drop("model_version"), dim), \
        Projection(version, None)
