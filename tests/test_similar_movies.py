"""Movies that read alike, against a plain comparison of all mean vectors."""

from collections import defaultdict

import numpy as np

from reelsift.operators.similar_movies import similar_movies


def test_neighbours_equal_plain_comparison(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, f"m{i % 40}" if i % 41 else [None, ""][i % 2], v) for i, v in enumerate(rng.normal(size=(600, 6)))]
    rows += [(700, "opposite", np.ones(6)), (701, "opposite", -np.ones(6)), (702, "silent", np.zeros(6))]
    rows += [(800 + i, f"twin{i}", np.arange(6.0)) for i in range(13)]
    rows = [(i, m, (v / (np.linalg.norm(v) or 1)).tolist()) for i, m, v in rows]
    sums = defaultdict(lambda: np.zeros(6))
    for _, movie, v in rows:
        if movie and movie != "silent":
            sums[movie] += v
    unit = {m: v / (np.linalg.norm(v) or 1) for m, v in sums.items()}
    index = spark.createDataFrame(rows, "id long, movie string, embedding array<double>").repartition(3)
    found = defaultdict(list)
    for r in similar_movies(index, str(tmp_path / "rings"), 10, 6).orderBy("movie", "rank").collect():
        found[r.movie].append((r.other_movie, round(r.score, 6) + 0.0))
    assert set(found) == set(unit)
    for movie, vector in unit.items():
        scores = sorted((-round(float(v @ vector), 6), m) for m, v in unit.items() if m != movie)[:10]
        assert found[movie] == [(m, -s + 0.0) for s, m in scores], movie
