"""Arrival-order numbering without a single-partition window.

Rows are numbered in the order of a sort key by splitting the key space into ranges of bounded
size: each range is counted (a small aggregate), running totals of the range counts give each
range its first number, and ``row_number`` runs within one range only. No task ever holds more
than one range, whatever the data size or skew of the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelsift.session import staged

DEFAULT_RANGE_ROWS = 1 << 20


def number_rows_and_total(df: DataFrame, order: list[str], range_col: F.Column,
                          out_col: str = "n", start: int = 0) -> tuple[DataFrame, int]:
    """Like :func:`number_rows`, and also return the number of rows.

    The input is computed once and written. One row for each range comes to the driver, where the
    running totals are made; they are joined back as a broadcast table.
    """
    rows = staged(df.withColumn("__range", range_col), "numbering")
    sizes = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__size")).collect()
    sizes.sort(key=lambda r: _sort_key(r["__range"]))
    firsts, before = [], 0
    for r in sizes:
        firsts.append((r["__range"], before))
        before += r["__size"]
    table = df.sparkSession.createDataFrame(firsts, StructType(
        [StructField("__range", rows.schema["__range"].dataType), StructField("__before", LongType())]))
    within = Window.partitionBy("__range").orderBy(*order)
    numbered = (rows.join(F.broadcast(table), rows["__range"].eqNullSafe(table["__range"]))
                .drop(table["__range"])
                .withColumn(out_col, F.col("__before") + F.row_number().over(within) - 1 + start)
                .drop("__range", "__before"))
    return numbered, before


def _sort_key(v):
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return (v is not None, v)


def number_rows(df: DataFrame, order: list[str], range_col: F.Column, out_col: str = "n",
                start: int = 0) -> DataFrame:
    """Add ``out_col``: ``start`` for the first row in ``order`` and rising by 1 with no gaps.

    ``range_col`` must be a non-decreasing function of ``order`` whose groups hold many rows, but a
    bounded number (see :func:`value_ranges`): their sizes are brought to the driver. Rows equal in ``order`` get
    consecutive numbers in an arbitrary order among themselves.
    """
    return number_rows_and_total(df, order, range_col, out_col, start)[0]


def value_ranges(col: str, range_rows: int = DEFAULT_RANGE_ROWS) -> F.Column:
    """Ranges of an integer column that few rows share a value of, such as an id."""
    return F.floor(F.col(col) / range_rows)


def offset_ranges(range_rows: int = DEFAULT_RANGE_ROWS) -> F.Column:
    """Ranges of (partition, offset): a partition cut into blocks of ``range_rows`` offsets."""
    return F.struct(F.col("partition"), F.floor(F.col("offset") / range_rows).alias("block"))


def assign_review_ids(ok_msgs: DataFrame, start: int = 1,
                      range_rows: int = DEFAULT_RANGE_ROWS) -> DataFrame:
    """Add ``id``: ``start`` for the first message in (partition, offset) order, rising by 1."""
    return number_rows(ok_msgs, ["partition", "offset"], offset_ranges(range_rows), "id", start)


def count_windows(ok_msgs: DataFrame, size: int = 300,
                  range_rows: int = DEFAULT_RANGE_ROWS) -> DataFrame:
    """Add ``window_id`` and ``pos``: tumbling windows of ``size`` messages in arrival order.

    Only complete windows are returned; the incomplete remainder waits for more messages.
    """
    if not isinstance(size, int) or size <= 0:
        raise ValueError("size must be a positive integer")
    numbered, total = number_rows_and_total(ok_msgs, ["partition", "offset"],
                                            offset_ranges(range_rows), "__n", 0)
    complete = (total // size) * size
    return (numbered.where(F.col("__n") < F.lit(complete))
            .withColumn("window_id", F.floor(F.col("__n") / size).cast("long"))
            .withColumn("pos", (F.col("__n") % size).cast("int"))
            .drop("__n"))
