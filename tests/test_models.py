"""Choosing the stored encoder weights that search applies."""

from __future__ import annotations

import numpy as np
import pytest

from reelsift.functions.vectors import IDENTITY
from reelsift.plans.models import latest_projection

SCHEMA = "model_version long, dim int, weights array<float>"


def test_newest_version_or_none(spark):
    models = spark.createDataFrame([(2, 2, [0.0, 1.0, 1.0, 0.0]), (1, 2, [1.0, 0.0, 0.0, 1.0])], SCHEMA)
    newest = latest_projection(models, dim=2)
    assert newest.version == 2 and np.array_equal(newest.weights, [[0, 1], [1, 0]])
    assert latest_projection(models.limit(0), dim=2) is IDENTITY and latest_projection(None) is IDENTITY


@pytest.mark.parametrize("row", [(1, 3, [0.0] * 9), (1, 2, [0.0] * 3), (1, 2, [0.0, 0.0, 0.0, float("nan")])])
def test_unusable_weights_are_refused(spark, row):
    with pytest.raises(ValueError):
        latest_projection(spark.createDataFrame([row], SCHEMA), dim=2)
