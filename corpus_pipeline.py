"""From raw documents to token ids for training: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one before it kept;
``sf_dir`` holds the other tables. ``run`` writes each stage's result and reads it back, so a lost
executor or a restart costs one stage at most.

Ids may repeat or be null: rows are told apart by a key of their own, which the first stage adds and
the mix, where rows are repeated on purpose, leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm import jobs
from reelsift.llm.common import staged, word_count
from reelsift.llm.decontamination import find_benchmark_passages
from reelsift.llm.mixing import mix_sources
from reelsift.llm.near_duplicates import near_duplicate_groups
from reelsift.llm.quality import rate_quality
from reelsift.llm.token_ids import encode_token_ids


MARK = {"corpus_pipeline": "row key"}  # tells the key from a column of the input with the same name


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the documents is called so."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key for each row, and its name; written once so that later reads find the same keys."""
    for field in docs.schema:
        if field.metadata == MARK:
            return docs, field.name
    key = free_name(docs, "row_key")
    return staged(docs.select("*", F.monotonically_increasing_id().alias(key, metadata=MARK)), "pipeline-rows"), key


def matching(docs: DataFrame, rows: DataFrame, key: str, how: str) -> DataFrame:
    """The documents whose key is among those of ``rows``, or isn't, with all their columns."""
    return docs.join(rows.select(key), key, how).select(*(f"`{c}`" for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs, key = keyed(docs)
    labels = jobs.table(spark, sf_dir, "labels").select("doc_id", "quality").join(docs.select("doc_id", key), "doc_id")
    return matching(docs, rate_quality(docs, labels, id_col=key).where(~F.col("keep")), key, "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates (80% of their five-word shingles in common), keep the smallest id.

    Of rows with equal ids one is kept, and one with a null id only if the group has no other.
    """
    docs, key = keyed(docs)
    groups = near_duplicate_groups(docs, id_col=key, size=5, percent=80).select(key, F.col("component_id").alias("group"))
    first = (groups.join(docs.select(key, F.col("doc_id").alias("name")), key).groupBy("group")
             .agg(F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", key)).alias("first")))
    return matching(docs, first.select(f"first.{key}"), key, "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs, key = keyed(docs)
    found = find_benchmark_passages(docs, jobs.table(spark, sf_dir, "benchmark"), id_col=key)
    return matching(docs, found.where("n_hit > 0"), key, "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their target shares of words."""
    docs, key = keyed(docs)
    words = word_count(F.col("text"), jobs.BLANK_SEPARATED)
    sizes = staged(docs.select(F.col(key).alias("row"), "source", words.alias("size")), "pipeline-sizes")
    plan = jobs.mix_plan(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    copies = mix_sources(sizes, plan, id_col="row").select("row", F.col("copies").cast("int").alias("copies"))
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != key)).alias("document")
    return (docs.select(F.col(key).alias("row"), rest).join(copies, "row")
            .select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix as blocks of token ids, each document with an end id."""
    return encode_token_ids(docs, jobs.tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_targets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is a table of token ids."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
