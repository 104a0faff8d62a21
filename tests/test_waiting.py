"""First answers after requests, exact percentiles, and answers that reach waiting requests in any order."""

import json
import random
from datetime import datetime, timedelta, timezone

from reelsift.operators.waiting import exact_percentiles, search_service_report
from reelsift.schemas import ENVELOPE, SEARCH_REQUEST
from reelsift.streaming.answers import answer_waiting_requests, answers_so_far

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_percentiles_equal_sorted_values(spark):
    rng = random.Random(1)
    values = {"even": [7] * 500, "one": [0], "wide": [rng.randrange(10 ** rng.randrange(1, 13)) for _ in range(3000)],
              "few": list(range(1, 141))}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("none", None)], "day string, wait long")
    found = exact_percentiles(rows, "day", "wait", {"half": 50, "most": 95}).collect()
    assert {r.day: (r.half, r.most) for r in found} == {
        g: tuple(sorted(v)[(p * len(v) + 99) // 100 - 1] for p in (50, 95)) for g, v in values.items()}


def test_report_counts_each_request_once(spark):
    """Made-up service log: one query has nearly all requests and answers."""
    rng = random.Random(2)
    times = lambda n: [START + timedelta(seconds=rng.randrange(200_000), microseconds=rng.randrange(3)) for _ in range(n)]
    asked = [(i, 0, rng.choice(["hot"] * 9 + ["cold", "never"]), t) for i, t in enumerate(times(800))]
    sent = [(rng.choice([b"hot"] * 9 + [b"cold"]), b"x", "t", 0, i, t) for i, t in enumerate(times(90))] + [(None, b"x", "t", 0, 90, START)]
    report = search_service_report(spark.createDataFrame(asked, SEARCH_REQUEST), spark.createDataFrame(sent, ENVELOPE)).collect()
    want = {}
    for _, _, query, at in asked:
        after = [t for key, *_, t in sent if key == query.encode() and t >= at]
        want.setdefault(at.date(), []).append((min(after) - at).total_seconds() if after else None)
    assert {r.day for r in report} == set(want)
    for r in report:
        waits = sorted(w for w in want[r.day] if w is not None)
        assert (r.n_requests, r.n_answered) == (len(want[r.day]), len(waits))
        assert (r.median_wait, r.p95_wait) == tuple(waits[(p * len(waits) + 99) // 100 - 1] if waits else None for p in (50, 95))
