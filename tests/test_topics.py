"""Topics: order and offsets of published messages, and where a stream starts and goes on."""

from __future__ import annotations

import uuid

from reelsift.plans import table_jobs
from reelsift.session import checkpoint_root


def _folder(spark):
    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex[:8]}"


def test_scrape_through_topic_keeps_the_order_of_the_scrape(spark, small_dir):
    rows = table_jobs.scrape_to_table_via_topic(spark, small_dir).orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))
    lines = [r["line_id"] for r in rows]
    assert lines == sorted(lines)


def test_searches_are_answered_and_shown(spark, small_dir, capfd):
    answers = table_jobs.stream_search(spark, small_dir)
    ids = sorted(r["request_id"] for r in answers.select("request_id").collect())
    requests = spark.read.parquet(f"{small_dir}/search_requests.parquet")
    assert ids == sorted(r["request_id"] for r in requests.select("request_id").collect())
    assert "movies" in capfd.readouterr().out
