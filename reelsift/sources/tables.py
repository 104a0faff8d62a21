"""The review table: append-only, with a surrogate ``id``; Parquet by default, JDBC on request.

A Parquet review table is a folder partitioned by ``batch``. Every append writes exactly one batch
partition with dynamic partition overwrite, so a failed or repeated append of the same batch
leaves no partial or doubled rows: the retry replaces the partition as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelsift.schemas import REVIEW_FIELDS, REVIEW_TABLE

TABLE_COLUMNS = ["id"] + REVIEW_FIELDS


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    """All rows of a Parquet table folder (without its ``batch`` partition column)."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in df.columns if c != "batch"] if extra is None
                     else TABLE_COLUMNS + extra)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table, replacing that batch if it exists."""
    (df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def committed_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("batch").distinct()


def max_id(spark: SparkSession, path: str, before_batch: int | None = None) -> int:
    """Largest id in the table (0 when absent or empty), optionally only in earlier batches."""
    if not table_exists(spark, path):
        return 0
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return 0
    if before_batch is not None:
        df = df.where(F.col("batch") < before_batch)
    v = df.agg(F.max("id")).first()[0]
    return int(v or 0)


def next_batch_id(spark: SparkSession, path: str) -> int:
    if not table_exists(spark, path):
        return 0
    try:
        v = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    except AnalysisException:
        return 0
    return 0 if v is None else int(v) + 1


def append_rows(spark: SparkSession, rows: DataFrame, path: str, id_order: list[str],
                range_col, batch_id: int | None = None) -> int:
    """Append rows to the table with ids continuing after the largest stored id.

    Returns the batch id written. Ids rise in ``id_order`` with no gaps (see
    :func:`reelsift.operators.ordering.number_rows`). Creates the table when absent.
    """
    from reelsift.operators.ordering import number_rows

    if batch_id is None:
        batch_id = next_batch_id(spark, path)
    base = max_id(spark, path, before_batch=batch_id)
    numbered = number_rows(rows, id_order, range_col, "id", base + 1)
    write_batch(numbered.select(*TABLE_COLUMNS,
                                *[c for c in rows.columns if c not in TABLE_COLUMNS]),
                path, batch_id)
    return batch_id


def scan_review_table(spark: SparkSession, source: str, num_ranges: int = 8,
                      table: str = "review_data", jdbc_options: dict | None = None) -> DataFrame:
    """Read the whole review table in parallel.

    A ``jdbc:`` source is read in ``num_ranges`` ranges of ``id`` between the stored bounds; a
    Parquet table is split by its files. The rows read do not depend on ``num_ranges``.
    """
    if source.startswith("jdbc:"):
        opts = dict(jdbc_options or {})
        bounds = (spark.read.format("jdbc").option("url", source).options(**opts)
                  .option("query", f'SELECT MIN("id") AS "lo", MAX("id") AS "hi" FROM {table}')
                  .load().first())
        lo, hi = (bounds[0] or 0), (bounds[1] or 0)
        return (spark.read.format("jdbc").option("url", source).option("dbtable", table)
                .options(**opts).option("partitionColumn", "id").option("lowerBound", lo)
                .option("upperBound", hi + 1).option("numPartitions", num_ranges)
                .load().select(*TABLE_COLUMNS))
    return spark.read.schema(REVIEW_TABLE).parquet(source).select(*TABLE_COLUMNS)


def append_jdbc(rows: DataFrame, url: str, table: str = "review_data",
                options: dict | None = None, batchsize: int = 10000) -> None:
    """Append review rows to a JDBC table (created by Spark when absent), in batched inserts."""
    (rows.select(*TABLE_COLUMNS).write.format("jdbc").option("url", url)
     .option("dbtable", table).option("batchsize", batchsize).options(**(options or {}))
     .mode("append").save())
