"""Every job run over a folder of the product's tables, one function per job.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet`` (``scrape_lines``, ``review_messages``, ``review_store``, ``search_requests``,
``result_messages``, ``encoder_models``). Jobs that write tables or run streams do so in a fresh
folder below the cluster's shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.vectors import (
    DEFAULT_DIM, IDENTITY, HashingEncoder, Projection, project_and_normalize, truncated,
)
from reelsift.operators import cleaning, messages, ordering, results, search, training, waiting
from reelsift.operators import similar_movies as similar
from reelsift.operators.pivot_search import build_rings, search_rings
from reelsift.operators.word_vectors import learn_word_vectors
from reelsift.plans import evaluation
from reelsift.plans import index as index_plan
from reelsift.plans import ingest as ingest_plan
from reelsift.plans import search as search_plan
from reelsift.plans.models import latest_projection, save_word_vectors, word_vector_encoder
from reelsift.schemas import REVIEW_FIELDS, SEARCH_REQUEST
from reelsift.session import new_run_dir, prepare, spread, staged, use_json_settings
from reelsift.sources import tables, topics, versions
from reelsift.sources.scrape import unreadable_lines
from reelsift.streaming import answers as stream_answers
from reelsift.streaming import common as stream_common
from reelsift.streaming import ingest as stream_ingest
from reelsift.streaming import retrain as stream_retrain_mod
from reelsift.streaming import search as stream_search_mod
from reelsift.streaming.scrape import stream_scrape


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def _messages(spark, data_dir):
    use_json_settings(spark)
    return _t(spark, data_dir, "review_messages")


# ---- scrape cleaning -------------------------------------------------------------------------

def scan_scraped_pages(spark, data_dir):
    from reelsift.sources.scrape import scan_scraped_pages as scan
    return scan(_t(spark, data_dir, "scrape_lines")).select("line_id", "url", "reviews")


def flatten_reviews(spark, data_dir):
    from reelsift.sources.scrape import scan_scraped_pages as scan
    return cleaning.flatten_reviews(scan(_t(spark, data_dir, "scrape_lines"))).select(
        "line_id", "url", "pos", "fields")


def extract_movie_slug(spark, data_dir):
    from reelsift.sources.scrape import scan_scraped_pages as scan
    return cleaning.extract_movie_slug(scan(_t(spark, data_dir, "scrape_lines"))).select(
        "line_id", "url", "movie")


def split_review_metadata(spark, data_dir):
    from reelsift.sources.scrape import scan_scraped_pages as scan
    flat = cleaning.flatten_reviews(scan(_t(spark, data_dir, "scrape_lines")))
    return cleaning.split_review_metadata(flat).select(
        "line_id", "url", "pos", "grade_raw", "date", "error")


def normalize_grades(spark, data_dir):
    return (cleaning.split_and_clean(_t(spark, data_dir, "scrape_lines"))
            .where(F.col("error").isNull())
            .select("line_id", "url", "pos", "grade_raw", "grade", "grade_score", "grade_kind"))


def unparsed_grades(spark, data_dir):
    graded = cleaning.split_and_clean(_t(spark, data_dir, "scrape_lines")).where(
        F.col("error").isNull())
    return cleaning.unparsed_grades(graded)


def clean_reviews(spark, data_dir):
    return cleaning.clean_reviews(_t(spark, data_dir, "scrape_lines")).drop("url_pos")


def clean_rejects(spark, data_dir):
    return cleaning.clean_rejects(_t(spark, data_dir, "scrape_lines")).drop("url_pos")


def grade_kind_counts(spark, data_dir):
    return cleaning.grade_kind_counts(cleaning.clean_reviews(_t(spark, data_dir, "scrape_lines")))


def clean_scrape_to_review_table(spark, data_dir):
    run = new_run_dir(spark, "scrape-load")
    ingest_plan.clean_scrape_to_review_table(spark, _t(spark, data_dir, "scrape_lines"),
                                             f"{run}/review_table", f"{run}/rejects")
    return tables.read_table(spark, f"{run}/review_table", extra=[]).select(
        "id", *REVIEW_FIELDS)


def publish_clean_reviews(spark, data_dir):
    run = new_run_dir(spark, "publish-reviews")
    lines = _t(spark, data_dir, "scrape_lines")
    msgs = ingest_plan.clean_review_messages(lines).withColumn(
        "headers", ingest_plan.provenance_headers())
    topics.publish(msgs, f"{run}/review", ingest_plan.SCRAPE_ORDER, topic_name="review",
                   partitions=4, range_col=ingest_plan.scrape_ranges())
    tables.write_batch(cleaning.clean_rejects(lines), f"{run}/rejects", 0)
    return _from_headers(topics.read_topic_batch(spark, f"{run}/review", include_headers=True)
                         ).select("line_id", "url", "pos", "key", "value")


def scrape_load_report(spark, data_dir):
    """Account for every scrape line; those that can't be read are put into quarantine."""
    lines = _t(spark, data_dir, "scrape_lines")
    use_json_settings(spark)
    tables.write_batch(unreadable_lines(lines), f"{new_run_dir(spark, 'load-report')}/quarantine", 0)
    return cleaning.scrape_load_report(lines)


def scrape_stream(spark, data_dir):
    """Clean scrape files that land in a folder and read back the messages sent to the review topic."""
    use_json_settings(spark)
    run = new_run_dir(spark, "scrape-stream")
    _t(spark, data_dir, "scrape_lines").write.parquet(f"{run}/landed")
    lines = spark.readStream.schema("line_id long, line string").parquet(f"{run}/landed")
    stream_common.run_to_end(stream_scrape(spark, lines, f"{run}/review", f"{run}/quarantine", f"{run}/checkpoint"))
    sent = _from_headers(topics.read_topic_batch(spark, f"{run}/review", include_headers=True))
    return messages.decode_reviews(sent).select("line_id", "url", "pos", "value", *REVIEW_FIELDS)


def _from_headers(msgs: DataFrame) -> DataFrame:
    h = F.map_from_entries("headers")
    return msgs.select(
        F.element_at(h, "line_id").cast("string").cast("long").alias("line_id"),
        F.element_at(h, "url").cast("string").alias("url"),
        F.element_at(h, "pos").cast("string").cast("int").alias("pos"),
        "key", "value", "partition", "offset")


# ---- review messages -------------------------------------------------------------------------

def screen_payloads(spark, data_dir):
    return messages.screen_payloads(_messages(spark, data_dir)).select(
        "partition", "offset", "verdict")


def validate_required_fields(spark, data_dir):
    ok = messages.accepted(_messages(spark, data_dir))
    return messages.validate_required_fields(ok).select("partition", "offset", "valid", "missing")


def decode_reviews(spark, data_dir):
    ok = messages.accepted(_messages(spark, data_dir))
    return messages.decode_reviews(ok).select("partition", "offset", *REVIEW_FIELDS)


def quarantine_bad_messages(spark, data_dir):
    return messages.quarantine(_messages(spark, data_dir))


def assign_review_ids(spark, data_dir):
    ok = messages.accepted(_messages(spark, data_dir))
    return ordering.assign_review_ids(ok).select("partition", "offset", "id")


def count_windows(spark, data_dir):
    ok = messages.accepted(_messages(spark, data_dir))
    return ordering.count_windows(ok.select("partition", "offset")).select("partition", "offset", "window_id", "pos")


def _pairs(spark, data_dir):
    ok = messages.accepted(_messages(spark, data_dir))
    windowed = ordering.count_windows(messages.decode_reviews(ok).select("partition", "offset", "review", "movie"))
    return windowed, training.training_pairs(windowed)


def training_pairs(spark, data_dir):
    _, pairs = _pairs(spark, data_dir)
    return pairs.select("partition", "offset", "window_id", "anchor", "positive")


def training_schedule(spark, data_dir):
    windowed, pairs = _pairs(spark, data_dir)
    return training.training_schedule(windowed, pairs)


def no_duplicate_batches(spark, data_dir, seed: int = 7):
    """Batches of training pairs without repeated texts; prints the pairs left out per window."""
    _, pairs = _pairs(spark, data_dir)
    batches = staged(training.no_duplicate_batches(pairs, 8, seed)[0], "training-batches")
    for row in training.left_out_counts(pairs, batches).orderBy("window_id").toLocalIterator():
        print(f"window {row.window_id}: {row.left_out} of {row.n_pairs} pairs left out")
    return batches


def in_batch_ranking_loss(spark, data_dir):
    _, pairs = _pairs(spark, data_dir)
    return training.in_batch_ranking_loss(training.consecutive_batches(pairs))


def read_topic(spark, data_dir):
    """Stream the stored review topic from the earliest offset until caught up."""
    run = new_run_dir(spark, "read-topic")
    stream = topics.read_topic(spark, _stage_topic(spark, data_dir, run), "earliest")
    q = (stream.writeStream.format("parquet").option("path", f"{run}/copy")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    stream_common.run_to_end(q)
    return spark.read.parquet(f"{run}/copy").select(*topics.ENVELOPE_COLUMNS)


def _stage_topic(spark, data_dir, run) -> str:
    """Store the review messages table as a file-backed topic folder in the run folder.

    A streaming file source watches a folder; the stored table is copied into one batch of a
    topic folder by a distributed write, so the stream reads every message of the table.
    """
    path = f"{run}/review-topic"
    topics.write_topic(_t(spark, data_dir, "review_messages").select(*topics.ENVELOPE_COLUMNS),
                       path, batch_id=0)
    return path


def stream_ingest_reviews(spark, data_dir):
    use_json_settings(spark)
    run = new_run_dir(spark, "stream-ingest")
    stream = topics.read_topic(spark, _stage_topic(spark, data_dir, run), "earliest")
    q = stream_ingest.stream_ingest_reviews(spark, stream, f"{run}/review_table",
                                            f"{run}/quarantine", f"{run}/checkpoint")
    stream_common.run_to_end(q)
    return tables.read_table(spark, f"{run}/review_table", extra=["partition", "offset"]).select(
        "partition", "offset", "id", *REVIEW_FIELDS)


def append_review_table(spark, data_dir):
    use_json_settings(spark)
    run = new_run_dir(spark, "append")
    table = f"{run}/review_table"
    tables.write_batch(_t(spark, data_dir, "review_store").select(*tables.TABLE_COLUMNS), table, 0)
    ok = messages.decode_reviews(messages.accepted(_t(spark, data_dir, "review_messages")))
    tables.append_rows(spark, ok.select("partition", "offset", *REVIEW_FIELDS), table,
                       ["partition", "offset"], ordering.offset_ranges())
    return tables.read_table(spark, table, extra=[]).select(*tables.TABLE_COLUMNS)


def scan_review_table(spark, data_dir):
    return tables.scan_review_table(spark, f"{data_dir.rstrip('/')}/review_store.parquet")


def scrape_to_table_via_topic(spark, data_dir):
    use_json_settings(spark)
    run = new_run_dir(spark, "via-topic")
    lines = _t(spark, data_dir, "scrape_lines")
    msgs = ingest_plan.clean_review_messages(lines).withColumn(
        "headers", ingest_plan.provenance_headers())
    topics.publish(msgs, f"{run}/review", ingest_plan.SCRAPE_ORDER, topic_name="review",
                   range_col=ingest_plan.scrape_ranges())  # one partition keeps the order
    tables.write_batch(cleaning.clean_rejects(lines), f"{run}/rejects", 0)
    stream = topics.read_topic(spark, f"{run}/review", "earliest", include_headers=True)
    q = stream_ingest.stream_ingest_reviews(
        spark, stream.withColumn("headers", F.to_json(F.map_from_entries("headers"))),
        f"{run}/review_table", f"{run}/quarantine", f"{run}/checkpoint")
    stream_common.run_to_end(q)
    stored = tables.read_table(spark, f"{run}/review_table", extra=["partition", "offset"])
    prov = topics.read_topic_batch(spark, f"{run}/review", include_headers=True)
    return (stored.join(_from_headers(prov).drop("key", "value"), ["partition", "offset"])
            .select("line_id", "url", "pos", "id", *REVIEW_FIELDS))


# ---- corpus, search and results ---------------------------------------------------------------

def _projection(spark, data_dir):
    return latest_projection(_t(spark, data_dir, "encoder_models"))


def select_corpus(spark, data_dir):
    return index_plan.select_corpus(_t(spark, data_dir, "review_store"))


def embed_text(spark, data_dir):
    corpus = index_plan.select_corpus(_t(spark, data_dir, "review_store"))
    return HashingEncoder().embed(corpus, "review", "embedding").select("id", "embedding")


def l2_normalize(spark, data_dir):
    return project_and_normalize(embed_text(spark, data_dir), "embedding", IDENTITY)


def truncate_embedding(spark, data_dir, dim: int = 64):
    return l2_normalize(spark, data_dir).select("id", truncated(F.col("embedding"), dim).alias(
        "embedding"))


def build_corpus_index(spark, data_dir):
    run = new_run_dir(spark, "index")
    return index_plan.build_corpus_index(spark, _t(spark, data_dir, "review_store"),
                                         _projection(spark, data_dir), f"{run}/index")


def _corpus(spark, data_dir):
    run = new_run_dir(spark, "index")
    return index_plan.build_corpus_index(spark, _t(spark, data_dir, "review_store"),
                                         _projection(spark, data_dir), f"{run}/index")


def prepare_queries(spark, data_dir):
    return search_plan.prepare_queries(_t(spark, data_dir, "search_requests"))


def apply_latest_model(spark, data_dir):
    proj = _projection(spark, data_dir)
    q = search_plan.prepare_queries(_t(spark, data_dir, "search_requests"))
    return (search_plan.embed_queries(q, proj)
            .select("request_id", "embedding",
                    F.lit(proj.version).cast("long").alias("model_version")))


def semantic_search(spark, data_dir):
    proj = _projection(spark, data_dir)
    return search_plan.semantic_search(_t(spark, data_dir, "search_requests"),
                                       _corpus(spark, data_dir), proj, 10)


def semantic_search_distinct_movies(spark, data_dir):
    proj = _projection(spark, data_dir)
    return search_plan.semantic_search(_t(spark, data_dir, "search_requests"),
                                       _corpus(spark, data_dir), proj, 10, distinct_movies=True)


def pruned_search(spark, data_dir):
    """The answers of ``semantic_search`` from an index that skips vectors, with the number not skipped."""
    rings = build_rings(_corpus(spark, data_dir), f"{new_run_dir(spark, 'rings')}/rings")
    return search_rings(_query_vectors(spark, data_dir), rings, 10)


def similar_movies(spark, data_dir):
    return similar.similar_movies(_corpus(spark, data_dir), f"{new_run_dir(spark, 'movies')}/rings")


def compact_review_table(spark, data_dir):
    """Store the reviews with their index, remove the copies from both and return the table."""
    run = new_run_dir(spark, "compact")
    versions.write_version(_t(spark, data_dir, "review_store").select(*tables.TABLE_COLUMNS), f"{run}/reviews")
    versions.write_version(index_plan.index_rows(versions.read_version(spark, f"{run}/reviews"),
                                                 _projection(spark, data_dir)), f"{run}/index")
    return versions.compact_review_table(spark, f"{run}/reviews", f"{run}/index")


def _query_vectors(spark, data_dir):
    proj = _projection(spark, data_dir)
    q = search_plan.distinct_queries(_t(spark, data_dir, "search_requests"))
    return search_plan.embed_queries(q, proj).select("key", "embedding")


def _base_queries(spark, data_dir):
    return search_plan.base_vectors(search_plan.distinct_queries(_t(spark, data_dir, "search_requests")))


def score_pairs(spark, data_dir):
    return search.score_pairs(_base_queries(spark, data_dir), _corpus(spark, data_dir),
                              projection=_projection(spark, data_dir))


def top_k(spark, data_dir, k: int = 5):
    """The five best movies per distinct search, one review per movie, over all scored pairs.

    Scores come from the same scan as ``score_pairs``, but each corpus partition keeps only its
    best candidates per query before the shuffle: the result equals cutting every pair.
    """
    return search.search_top_k(_base_queries(spark, data_dir), _corpus(spark, data_dir), k,
                               distinct_movies=True, projection=_projection(spark, data_dir))


def block_similarity(spark, data_dir, k: int = 100):
    return search.search_top_k(_base_queries(spark, data_dir), _corpus(spark, data_dir), k,
                               projection=_projection(spark, data_dir))


def rank_candidates(spark, data_dir):
    return search.rank_candidates(semantic_search(spark, data_dir))


def encode_results(spark, data_dir, k: int = 12):
    return search.encode_results(rank_candidates(spark, data_dir), k)


def publish_search_queries(spark, data_dir):
    run = new_run_dir(spark, "publish-queries")
    q = search_plan.prepare_queries(_t(spark, data_dir, "search_requests"))
    msgs = q.select("request_id", F.encode("key", "UTF-8").alias("key_bytes"),
                    F.encode("text", "UTF-8").alias("value"), "timestamp")
    written = topics.publish(msgs, f"{run}/inference-input", ["request_id"],
                             topic_name="inference-input", key_col="key_bytes",
                             timestamp_col="timestamp", partitions=4)
    return written.select("request_id", "key", "value", "timestamp")


def _request_stream(spark, data_dir, run):
    """The search requests table as a stream: copied into a watched folder, then read from it."""
    path = f"{run}/requests"
    _t(spark, data_dir, "search_requests").write.mode("overwrite").parquet(path)
    return spark.readStream.schema(SEARCH_REQUEST).parquet(path)


def stream_search(spark, data_dir):
    run = new_run_dir(spark, "stream-search")
    proj = _projection(spark, data_dir)
    index_path = f"{run}/index"
    index_plan.build_corpus_index(spark, _t(spark, data_dir, "review_store"), proj, index_path)
    q = stream_search_mod.stream_search(
        spark, _request_stream(spark, data_dir, run),
        lambda: index_plan.read_index(spark, index_path, proj), proj,
        f"{run}/inference-output", f"{run}/checkpoint", 10, console_rows=20)
    stream_common.run_to_end(q)
    out = topics.read_topic_batch(spark, f"{run}/inference-output", include_headers=True)
    h = F.map_from_entries("headers")
    return out.select(F.element_at(h, "request_id").cast("string").cast("long").alias(
        "request_id"), "key", "value")


def stream_running_top_k(spark, data_dir):
    run = new_run_dir(spark, "running")
    proj = _projection(spark, data_dir)
    index_path = f"{run}/index"
    index_plan.build_corpus_index(spark, _t(spark, data_dir, "review_store"), proj, index_path)
    q = stream_search_mod.stream_running_top_k(
        spark, _request_stream(spark, data_dir, run),
        lambda: index_plan.read_index(spark, index_path, proj), proj,
        f"{run}/state", f"{run}/output", f"{run}/checkpoint", 10)
    stream_common.run_to_end(q)
    out = spark.read.parquet(f"{run}/output")
    last = out.agg(F.max("batch")).first()[0]
    return out.where(F.col("batch") == last).select("key", "n_requests", "movies")


def stream_search_watermarked(spark, data_dir):
    run = new_run_dir(spark, "watermarked")
    proj = _projection(spark, data_dir)
    index_path = f"{run}/index"
    index_plan.build_corpus_index(spark, _t(spark, data_dir, "review_store"), proj, index_path)
    q = stream_search_mod.stream_search_watermarked(
        spark, _request_stream(spark, data_dir, run),
        lambda: index_plan.read_index(spark, index_path, proj), proj,
        f"{run}/output", f"{run}/checkpoint", 10)
    stream_common.run_to_end(q)
    if not tables.table_exists(spark, f"{run}/output"):
        return spark.createDataFrame([], "timestamp timestamp, key string, n_requests long, "
                                         "rank int, id long, movie string, score double")
    return spark.read.parquet(f"{run}/output").select(
        "timestamp", "key", "n_requests", "rank", "id", "movie", "score")


def latest_results(spark, data_dir):
    return results.latest_results(_t(spark, data_dir, "result_messages"))


def match_results(spark, data_dir):
    return results.match_results(_t(spark, data_dir, "search_requests"),
                                 _t(spark, data_dir, "result_messages"))


def search_service_report(spark, data_dir):
    return waiting.search_service_report(_t(spark, data_dir, "search_requests"), _t(spark, data_dir, "result_messages"))


def answer_waiting_requests(spark, data_dir):
    """Read requests and result messages as streams to their end and give each request its answer."""
    run = new_run_dir(spark, "waiting")
    topics.write_topic(_t(spark, data_dir, "result_messages").select(*topics.ENVELOPE_COLUMNS), f"{run}/results", batch_id=0)
    q = stream_answers.answer_waiting_requests(spark, _request_stream(spark, data_dir, run), topics.read_topic(
        spark, f"{run}/results", "earliest"), f"{run}/answers", f"{run}/checkpoint")
    stream_common.run_to_end(q)
    return stream_answers.answers_so_far(spark, f"{run}/answers")


def refresh_corpus_index(spark, data_dir):
    use_json_settings(spark)
    run = new_run_dir(spark, "refresh")
    proj = _projection(spark, data_dir)
    table = f"{run}/review_table"
    index_path = f"{run}/index"
    store = _t(spark, data_dir, "review_store").select(*tables.TABLE_COLUMNS)
    tables.write_batch(store, table, 0)
    index_plan.build_corpus_index(spark, tables.read_table(spark, table, extra=[]), proj,
                                  index_path)
    ok = messages.decode_reviews(messages.accepted(_t(spark, data_dir, "review_messages")))
    tables.append_rows(spark, ok.select("partition", "offset", *REVIEW_FIELDS), table,
                       ["partition", "offset"], ordering.offset_ranges())
    return index_plan.refresh_corpus_index(spark, tables.read_table(spark, table, extra=[]),
                                           proj, index_path)


def search_over_ingested_reviews(spark, data_dir):
    use_json_settings(spark)
    run = new_run_dir(spark, "ingest-search")
    proj = _projection(spark, data_dir)
    stream = topics.read_topic(spark, _stage_topic(spark, data_dir, run), "earliest")
    q = stream_ingest.stream_ingest_reviews(spark, stream, f"{run}/review_table",
                                            f"{run}/quarantine", f"{run}/checkpoint")
    stream_common.run_to_end(q)
    stored = tables.read_table(spark, f"{run}/review_table", extra=["partition", "offset"])
    index = index_plan.build_corpus_index(spark, stored, proj, f"{run}/index")
    # Ties break on (partition, offset): score with that position as the candidate id.
    position = (F.col("partition").cast("long") * (1 << 40) + F.col("offset"))
    corpus = (index.join(stored.select("id", "partition", "offset"), "id")
              .select(position.alias("id"), "movie", "embedding"))
    ranked = search.search_top_k(_base_queries(spark, data_dir), staged(corpus, "placed-index"), 10, projection=proj)
    return ranked.select("key", "rank",
                         F.floor(F.col("id") / (1 << 40)).cast("int").alias("partition"),
                         F.pmod(F.col("id"), F.lit(1 << 40)).alias("offset"), "movie", "score")


def learn_review_encoder(spark, data_dir):
    """Learn word vectors from the stored reviews and save them as a version of the encoder."""
    run = new_run_dir(spark, "encoder")
    save_word_vectors(learn_word_vectors(_t(spark, data_dir, "review_store")), f"{run}/encoders", 1)
    return word_vector_encoder(spark, f"{run}/encoders")[0].vocabulary_table


def search_by_meaning(spark, data_dir):
    """The ten best reviews per distinct search text by learnt word vectors instead of equal words."""
    run = new_run_dir(spark, "meaning")
    reviews = _t(spark, data_dir, "review_store")
    save_word_vectors(learn_word_vectors(reviews), f"{run}/encoders", 1)
    encoder, version = word_vector_encoder(spark, f"{run}/encoders")
    index = index_plan.build_corpus_index(spark, reviews, version, f"{run}/index", encoder)
    return search_plan.semantic_search(_t(spark, data_dir, "search_requests"), index, version, 10, encoder=encoder)


def search_quality(spark, data_dir):
    """How often search finds the movie of held-out reviews, with the latest and with newly fitted weights."""
    pairs = _t(spark, data_dir, "held_out_reviews")
    reviews = _t(spark, data_dir, "review_store")
    fitted = staged(fit_projection(spark, data_dir).select("dim", "weights"), "fitted")
    row = fitted.first()
    after = Projection(-1, np.asarray(row["weights"], np.float64).reshape(row["dim"], row["dim"]))
    n_pairs, found_before = evaluation.found_pairs(pairs, reviews, _projection(spark, data_dir))
    _, found_after = evaluation.found_pairs(pairs, reviews, after)

    def share(found):
        return F.lit(found / n_pairs if n_pairs else None).cast("double")

    return fitted.select(F.lit(n_pairs).cast("long").alias("n_pairs"), share(found_before).alias("recall_before"),
                         share(found_after).alias("recall_after"), "weights")


# ---- encoder tuning ---------------------------------------------------------------------------

def fit_projection(spark, data_dir, seed: int = 7):
    """Fit the encoder's linear map on every training pair, starting from the latest model."""
    run = new_run_dir(spark, "fit")
    pairs = staged(_pairs(spark, data_dir)[1].select("window_id", "partition", "offset", "anchor", "positive"), "pairs")
    proj = _projection(spark, data_dir)
    init = proj.weights if proj.weights is not None else np.eye(DEFAULT_DIM)
    batches, _ = training.no_duplicate_batches(pairs, training.BATCH_SIZE, seed)
    # Both sets are written once, a row for each batch: the fit scans them many times.
    for name, part in (("train", batches), ("check", training.consecutive_groups(pairs))):
        training.packed_batches(training.pair_inputs(part)).write.parquet(f"{run}/{name}")
    check = spark.read.parquet(f"{run}/check")
    n_pairs = check.agg(F.coalesce(F.sum(F.size("pairs")), F.lit(0))).first()[0]
    w, before, after = training.fit_with_backoff(spark.read.parquet(f"{run}/train"), check, init)
    return spark.createDataFrame(
        [(int(w.shape[0]), int(n_pairs), w.reshape(-1).astype(float).tolist(), float(before),
          float(after))],
        "dim int, n_pairs bigint, weights array<float>, loss_before double, loss_after double")


def stream_retrain(spark, data_dir, seed: int = 7):
    """Tune the encoder on each complete window of the review topic read as a stream."""
    use_json_settings(spark)
    run = new_run_dir(spark, "retrain")
    stream = topics.read_topic(spark, _stage_topic(spark, data_dir, run), "earliest")
    q = stream_retrain_mod.stream_retrain(spark, stream, _t(spark, data_dir, "encoder_models"),
                                          f"{run}/models", f"{run}/checkpoint", seed=seed)
    stream_common.run_to_end(q)
    if not tables.table_exists(spark, f"{run}/models"):
        return spark.createDataFrame([], "model_version bigint, window_id bigint, n_pairs bigint, "
                                         "dim int, weights array<float>")
    return spark.read.parquet(f"{run}/models").select(
        "model_version", "window_id", "n_pairs", "dim", "weights")
