"""Stages of the corpus pipeline on rows whose ids repeat or are null."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from reelsift.llm.token_ids import read_token_ids


def prose(seed, words=80):
    return " ".join(f"word{seed}x{i}" for i in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


#: Columns of the input that are called like those that stages add for a time.
EXTRA = ["row_key", "copies", "copy", "row", "document", "size", "keep", "matched", "component_id", "label", "group"]


def run(spark, stage, rows, tables):
    docs = spark.createDataFrame([(i, t, "a", "en", *[5] * len(EXTRA)) for i, t in rows],
                                 "doc_id long, text string, source string, lang string, "
                                 + ", ".join(f"{name} int" for name in EXTRA))
    kept = stage(spark, docs, tables)
    assert set(docs.columns) <= set(kept.columns)
    rows = kept.collect()
    assert all(r[name] == 5 for r in rows for name in EXTRA)
    return Counter((r.doc_id, r.text) for r in rows)


def test_only_the_row_itself_is_dropped(spark, tables):
    good, leak = prose(51), prose(50, 30)
    rows = [(1, good), (1, " "), (None, good), (None, " "), (2, good)]
    assert run(spark, pipeline.keep_good, rows, tables) == Counter([(1, good), (None, good), (2, good)])
    rows = [(1, good), (1, leak), (None, good), (None, leak)]
    assert run(spark, pipeline.drop_benchmark_leaks, rows, tables) == Counter([(1, good), (None, good)])


def test_one_row_of_each_group_is_kept(spark, tables):
    a, b, c = prose(52), prose(53), prose(54)
    rows = [(None, a), (7, a), (3, a), (3, a), (None, b), (None, b), (3, c)]
    assert run(spark, pipeline.keep_one_of_each_group, rows, tables) == Counter([(3, a), (None, b), (3, c)])


def test_repeated_rows_are_mixed_as_rows(spark, tables):
    rows = [(5 if i < 4 else None if i < 8 else i, prose(60 + i)) for i in range(20)]
    mixed = run(spark, pipeline.mix_to_targets, rows, tables)
    assert set(mixed) == set(rows) and set(mixed.values()) == {1, 2} and sum(mixed.values()) == 30


def test_whole_pipeline(spark, tables, tmp_path):
    """Blank texts, copies and benchmark passages go; what stays is mixed and comes back from its ids."""
    from tokenizers import Tokenizer

    good = {i: prose(200 + i) for i in range(12)}
    texts = good | {20: good[3], 21: good[3] + " end", 22: " ", 23: None, 24: prose(50, 30)}
    rows = [(i, t, "a", "en", 1) for i, t in texts.items()]
    schema = "doc_id long, text string, source string, lang string, row_key int"
    for name, documents in [("some", rows), ("none", [])]:
        data = tmp_path / name
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{tables}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
        spark.createDataFrame(documents, schema).write.parquet(f"{data}/documents.parquet")
        path = str(tmp_path / f"{name}-ids")
        pipeline.run(spark, str(data)).write.parquet(path)
        stored = read_token_ids(spark, path).collect()
        if not documents:
            assert stored == []
            continue
        copies = Counter(r.doc_id for r in stored)
        assert set(copies) == set(good) and set(copies.values()) == {1, 2} and sum(copies.values()) == 18
        library = Tokenizer.from_file(pipeline.jobs.tokenizer_path("word_bpe_49k.json"))
        for r in stored:
            assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(good[r.doc_id], add_special_tokens=False).ids + [1]
