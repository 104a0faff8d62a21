"""Search with pruning gives the same answers as the full scan."""

import numpy as np
import pytest
from reelsift.plans import table_jobs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_answers_equal_the_full_scan(spark, data_root, tables):
    path = data_root / tables
    if not path.exists():
        pytest.skip("table folder not given")
    full = {(r.key, r["rank"], r.id, r.movie, round(r.score, 6) + 0.0) for r in table_jobs.semantic_search(spark, str(path)).collect()}
    found = table_jobs.pruned_search(spark, str(path)).collect()
    assert {(r.key, r["rank"], r.id, r.movie, round(r.score, 6) + 0.0) for r in found} == full and len(found) == len(full)
