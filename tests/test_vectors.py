"""The default hashing encoder against hashlib, and normalisation helpers."""

from __future__ import annotations

import hashlib
import math
from hashlib import md5

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from reelsift.functions import vectors
from reelsift.functions.vectors import HashingEncoder, l2_normalized, truncated
from reelsift.plans import table_jobs

TEXTS = ["A great film, truly GREAT.", "", "   ", "!!!", "Ünïcode ß and 日本語 text 42",
         "tabs\tand\nnewlines", "repeat repeat repeat"]


def brute(text, dim=384):
    v = np.zeros(dim)
    for tok in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        x = hashlib.md5(tok.encode("utf-8")).hexdigest()
        slot = int(x[0:8], 16) % dim
        v[slot] += 1 if int(x[8], 16) % 2 == 0 else -1
    return v


def test_hashing_encoder(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, text string")
    got = {r["id"]: np.array(r["e"]) for r in HashingEncoder().embed(df, "text", "e").collect()}
    for i, t in enumerate(TEXTS):
        assert np.array_equal(got[i], brute(t)), t


def test_normalize_and_truncate(spark):
    df = spark.createDataFrame([([3.0, 4.0, 0.0],), ([0.0, 0.0, 0.0],)], "v array<double>")
    rows = df.select(l2_normalized(F.col("v")).alias("n"),
                     truncated(l2_normalized(F.col("v")), 2).alias("t")).collect()
    assert np.allclose(rows[0]["n"], [0.6, 0.8, 0.0]) and rows[1]["n"] == [0.0, 0.0, 0.0]
    assert np.allclose(rows[0]["t"], [0.6, 0.8]) and math.isclose(sum(rows[0]["t"]), 1.4)


def test_length_is_taken_once_per_vector(spark):
    """Not once for each entry, which takes the square of the time."""
    plan = spark.range(1).select(F.array(F.col("id") * 3.0, F.col("id") * 4.0).alias("v")).select(
        l2_normalized(F.col("v")).alias("n"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("aggregate(") == 1


def test_truncated_job_keeps_the_first_values_of_unit_vectors(spark, small_dir):
    whole = {r.id: r.embedding for r in table_jobs.l2_normalize(spark, small_dir).collect()}
    cut = table_jobs.truncate_embedding(spark, small_dir)
    assert "aggregate(" not in cut._jdf.queryExecution().analyzed().toString()  # no sums entry by entry
    assert {r.id: r.embedding for r in cut.collect()} == {i: v[:64] for i, v in whole.items()}


def test_each_distinct_word_is_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(vectors, "md5", lambda word: hashed.append(word) or md5(word))
    codes = vectors._hashed(pa.array([["film", "good", "film"], None, [], ["good"]]), 384).to_pylist()
    assert sorted(hashed) == [b"film", b"good"]
    film, good = (int(h[:8], 16) % 384 * 2 + int(h[8], 16) % 2 for h in (md5(w).hexdigest() for w in (b"film", b"good")))
    assert codes == [[film, good, film], None, [], [good]]
