"""Arrival-order numbering and count windows against a sorted Python list."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelsift.operators.ordering import count_windows, number_rows, offset_ranges


def _rows(n=700, seed=3):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(3), o, f"v{o}") for o in range(n)]
    rows += rows[:25]  # re-sent copies: same partition and offset
    rnd.shuffle(rows)
    return rows


def test_number_rows_dense_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "partition int, offset long, value string")
    got = (number_rows(df, ["partition", "offset"], offset_ranges(range_rows=50), "n", 1)
           .orderBy("n").collect())
    assert [r["n"] for r in got] == list(range(1, len(rows) + 1))
    keys = [(r["partition"], r["offset"]) for r in got]
    assert keys == sorted((p, o) for p, o, _ in rows)


def test_count_windows_only_complete(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "partition int, offset long, value string")
    got = count_windows(df, size=300, range_rows=64).collect()
    assert len(got) == (len(rows) // 300) * 300
    ordered = sorted(got, key=lambda r: (r["window_id"], r["pos"]))
    assert [(r["window_id"], r["pos"]) for r in ordered] == [
        (i // 300, i % 300) for i in range(len(got))]
    assert [(r["partition"], r["offset"]) for r in ordered] == sorted(
        (p, o) for p, o, _ in rows)[:len(got)]


def test_count_windows_refuses_bad_size(spark):
    df = spark.createDataFrame([(0, 0)], "partition int, offset long")
    for bad in (0, -1, 2.5):
        try:
            count_windows(df, size=bad)
        except ValueError:
            continue
        raise AssertionError(f"size {bad!r} was accepted")
    assert df.select(F.lit(1)).count() == 1
