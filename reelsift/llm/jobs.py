"""The operators of this package run over a folder of tables, one function per job.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``, ``labels``, ``pages``
and ``benchmark`` as ``<name>.parquet``, and returns a report with a row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import word_count
from reelsift.session import new_run_dir

BLANK_SEPARATED = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_plan(sizes: DataFrame, share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Targets for a mix in which sources weigh 3, 1, 2, repeating, by code point, null last.

    ``sizes`` has ``source, source_size``, a row for each source. The sources together get
    ``share`` of all sizes and none gets more than ``cap`` times its own.
    """
    from reelsift.llm.mixing import capped_targets

    found = {r.source: int(r.source_size or 0) for r in sizes.collect()}
    names = sorted((s for s in found if s is not None)) + [None] * (None in found)
    weights = {s: float((3, 1, 2)[i % 3]) for i, s in enumerate(names)}
    targets = capped_targets(found, weights, share * sum(found.values()), cap)
    return sizes.sparkSession.createDataFrame(
        [(s, found[s], targets[s]) for s in names],
        "source string, source_size long, target double")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with set source weights takes from each document."""
    from reelsift.llm.common import staged
    from reelsift.llm.mixing import mix_sources

    docs = staged(table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text"), BLANK_SEPARATED).alias("size")), "mix-sizes")
    plan = mix_plan(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    return mix_sources(docs, plan).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, of which items, and how many words."""
    from reelsift.llm.decontamination import find_benchmark_passages

    found = find_benchmark_passages(table(spark, data_dir, "documents"),
                                    table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document for the 32,000-piece model, to find those over a context limit."""
    from reelsift.llm.token_counts import count_tokens

    return count_tokens(table(spark, data_dir, "documents"),
                        tokenizer_path("piece_bpe_32k.model"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and report each one's place in them."""
    from reelsift.llm.token_ids import encode_token_ids, read_token_ids

    path = f"{new_run_dir(spark, 'token-ids')}/ids"
    encode_token_ids(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                     end_id=1).write.parquet(path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens",
                                              F.crc32("ids").alias("ids_crc32"))


def pieces_and_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 32,000-piece model and decode the ids again, as digests of both."""
    from reelsift.llm.piece_encoding import decode_pieces, encode_pieces

    model = tokenizer_path("piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, data_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode_pieces(encoded, model).select("doc_id", "n_tokens", "ids_sha256",
                                                F.sha2("text", 256).alias("decoded_sha256"))


def run_digests(found: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all its runs and of what is kept."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.get(F.sort_array(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    length = -longest["shorter"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest["start"].alias("start"),
        length.alias("length"), longest["period"].alias("period"),
        F.floor(1000 * length / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, with sources as sites and languages as sections."""
    from reelsift.llm.quality import rate_quality

    return rate_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of a held-out fifth."""
    from reelsift.llm.toxicity import score_toxicity, train_toxicity

    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, data_dir, "documents")
    model = train_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or by links."""
    from reelsift.llm.near_duplicates import near_duplicate_groups

    return near_duplicate_groups(table(spark, data_dir, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    from reelsift.llm.repeated_passages import remove_repeats

    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    from reelsift.llm.html_text import extract_text

    return extract_text(table(spark, data_dir, "pages"))
