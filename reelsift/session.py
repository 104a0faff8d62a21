"""Session helpers: shared scratch locations and the JSON settings the jobs rely on."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_PREPARED: set[str] = set()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts all live below it, so that any executor
    can reach them and a lost executor does not take state with it. On a cluster the setting is
    required. A single-machine session (``local[...]``) without it gets a new folder in the
    warehouse, set in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and _is_local(spark):
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/reelsift-{uuid.uuid4().hex[:12]}"
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def prepare(spark: SparkSession) -> None:
    """Once per Spark application: make the package importable in local Python workers.

    On a cluster the package is deployed with the job (``spark-submit --py-files``); a local
    session started from any folder gets it shipped as a zip of this installed package.
    """
    app = spark.sparkContext.applicationId
    if app in _PREPARED:
        return
    if _is_local(spark):
        here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="reelsift-"),
                                                   "reelsift"), "zip", here, "reelsift")
        spark.sparkContext.addPyFile(archive)
    _PREPARED.add(app)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    prepare(spark)
    return f"{checkpoint_root(spark)}/reelsift-runs/{name}-{uuid.uuid4().hex[:12]}"


def use_json_settings(spark: SparkSession) -> None:
    """Parse JSON objects with repeated keys the way producers write them: the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared checkpoint folder and continue from it.

    Later steps then read the stored rows instead of computing them again, and a lost executor
    costs only its running tasks.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df, min_partitions: int | None = None):
    """Give a scan at least as many tasks as the cluster has cores.

    A table stored as a few large row groups scans as a few tasks, which leaves the per-row JSON,
    hashing and scoring work on a few cores. Such a scan is split round-robin; a scan that
    already has enough splits (any large table) is returned as it is, with no shuffle added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
