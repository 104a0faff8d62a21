"""The corpus index holds each review once, however often it is built."""

import numpy as np

from reelsift.functions.vectors import IDENTITY, Projection
from reelsift.plans.index import build_corpus_index, embed_corpus, refresh_corpus_index, version_path


def test_build_refresh_build(spark, tmp_path):
    reviews = spark.createDataFrame([(i, "slow but moving", "m") for i in range(1, 5)],
                                    "id long, review string, movie string")
    path = str(tmp_path / "index")
    build_corpus_index(spark, reviews.where("id < 3"), IDENTITY, path)
    refresh_corpus_index(spark, reviews.where("id < 4"), IDENTITY, path)
    ids = build_corpus_index(spark, reviews, IDENTITY, path).select("id").collect()
    assert sorted(r.id for r in ids) == [1, 2, 3, 4]


def test_index_stores_few_entries_and_gives_full_vectors(spark, tmp_path):
    reviews = spark.createDataFrame([(1, "a fine fine film", "m"), (2, "", "m"), (3, "dull", None)], "id long, review string, movie string")
    model = Projection(4, np.eye(384) + np.random.default_rng(0).normal(0, 0.01, (384, 384)))
    index = build_corpus_index(spark, reviews, model, str(tmp_path / "index")).orderBy("id").collect()
    expected = embed_corpus(reviews, model).orderBy("id").collect()
    assert [(r.id, r.movie, r.model_version) for r in index] == [(r.id, r.movie, r.model_version) for r in expected]
    np.testing.assert_allclose([r.embedding for r in index], [r.embedding for r in expected], atol=1e-12)
    stored = spark.read.parquet(version_path(str(tmp_path / "index"), 4)).orderBy("id").collect()
    assert [len(r.factors) for r in stored] == [3, 0, 1]


def test_an_index_of_one_file_is_read_in_small_tasks(spark, tmp_path):
    reviews = spark.createDataFrame([(i, f"word{i}", "m") for i in range(40)], "id long, review string, movie string").coalesce(1)
    index = build_corpus_index(spark, reviews, IDENTITY, str(tmp_path / "index"))
    assert index.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in index.collect()) == list(range(40))
