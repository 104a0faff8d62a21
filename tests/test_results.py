"""Result messages: newest per key, first per request, and fixed-length encoding."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from reelsift.operators import results

T0 = dt.datetime(2026, 1, 1)


def _msgs(spark):
    rows = [  # (key, movies, partition, offset, minutes)
        ("a", ["m1"], 0, 0, 0), ("a", ["m2"], 0, 1, 5), ("a", ["m3"], 1, 0, 9),
        ("A", ["x"], 0, 2, 1), ("b ", [None, "m9"], 1, 1, 2), ("b ", ["late"], 0, 3, 2),
    ]
    return spark.createDataFrame(
        [(k.encode(), json.dumps(m).encode(), "inference-output", p, o, T0 + dt.timedelta(minutes=t))
         for k, m, p, o, t in rows],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_latest_results(spark):
    got = {r["key"]: (r["movies"], r["partition"], r["offset"])
           for r in results.latest_results(_msgs(spark)).collect()}
    # Equal times for "b ": the newest is taken from the larger partition.
    assert got == {"a": (["m3"], 1, 0), "A": (["x"], 0, 2), "b ": ([None, "m9"], 1, 1)}


def test_match_results(spark):
    req = spark.createDataFrame([(1, "a"), (2, "b "), (3, "zzz"), (4, "a")],
                                "request_id long, query string")
    got = {r["request_id"]: r["movies"] for r in results.match_results(req, _msgs(spark)).collect()}
    # Equal times for "b ": the first is taken from the smaller partition.
    assert got == {1: ["m1"], 2: ["late"], 3: None, 4: ["m1"]}
