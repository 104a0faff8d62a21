"""Hard negatives against a brute-force search in exact whole numbers."""

import math
import random

from pyspark.sql import functions as F

from reelsift.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id long, window string"


def brute_force(rows):
    """``rows``: distinct ids with usable vectors, as (id, vector, label)."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = set()
    for anchor, vector, label in rows:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def table(spark, rows):
    return spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(3)


def test_negatives_equal_brute_force(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], rng.randrange(4)) for i in range(900)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, -0.5, 1.0], i % 2) for i in range(900, 1300)]  # ties
    rows += [(1300, [], 1), (1302, [0.0] * 6, 1), (-3, [1.0, 1.0], 9)]
    odd = [(None, [1.0] * 6, 1), (2001, None, 1), (2004, [1.0] * 6, None), (2007, [1.0, None], 1),
           (2010, [float("nan")] * 6, 1), (2013, [float("inf")] * 6, 1), (2016, [1e300] * 6, 1)]
    anchor = F.col("vec_id") % 3 == 0
    found = [tuple(r) for r in hard_negatives(table(spark, rows + odd), anchor, round_anchors=100).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_large_components_repeats_and_no_rows(spark):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) * 3e5 for _ in range(3)], i % 2) for i in range(60)]
    anchor = F.col("vec_id") % 3 == 0
    assert {tuple(r) for r in hard_negatives(table(spark, rows), anchor).collect()} == brute_force(rows)
    twice = hard_negatives(table(spark, [(3, [1.0], 1)] * 2 + [(4, [0.5], 2), (5, [1.0], 1)]), anchor).collect()
    assert [tuple(r) for r in twice] == [(3, 5, 1, 4, 65536, 32768)]
    assert hard_negatives(table(spark, rows).where("false"), anchor).count() == 0
    assert hard_negatives(table(spark, rows), F.lit(False)).count() == 0
