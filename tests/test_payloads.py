"""Payload screening and decoding of review messages against Python's json module."""

from __future__ import annotations

import json

from reelsift.operators import messages
from reelsift.schemas import REVIEW_FIELDS


def brute_verdict(value):
    if value is None:
        return "malformed"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed"
    try:
        v = json.loads(text)
    except ValueError:
        return "malformed"
    if v in ({}, [], "", None, False) or (type(v) in (int, float) and v == 0):
        return "empty"
    if not isinstance(v, dict):
        return "not_object"
    return "ok"


# Made-up payloads for the test, including broken ones on purpose.
PAYLOADS = [b'{"critic": "A", "movie": "m1"}', b"{}", b"[]", b"0", b"0.0", b'""', b"null",
            b"false", b"true", b"[1]", b'"text"', b"12", b"{'a': 1}", b'{"a": 1', b"",
            b"\xff\xfe", b"  {}  ", b'{"a": 1} x', b' {"review": "ok"}\n', None,
            b'{"critic": 5, "movie": null, "grade": 3.5, "review": ""}',
            b'{"movie": "a", "movie": "b"}']


def _msgs(spark):
    rows = [(i % 2, i, v) for i, v in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_verdicts(spark):
    got = {r["offset"]: r["verdict"] for r in messages.screen_payloads(_msgs(spark)).collect()}
    for i, v in enumerate(PAYLOADS):
        assert got[i] == brute_verdict(v), v


def test_decode_keeps_text_and_last_repeated_key(spark):
    ok = messages.decode_reviews(messages.accepted(_msgs(spark))).collect()
    by_offset = {r["offset"]: r for r in ok}
    r = by_offset[20]
    assert r["critic"] == "5" and r["movie"] is None and r["grade"] == "3.5" and r["review"] == ""
    assert by_offset[21]["movie"] == "b"
    assert set(REVIEW_FIELDS) <= set(ok[0].asDict())


def test_required_fields_may_be_null_but_not_absent(spark):
    full = {"critic": "A", "movie": None, "state": "", "date": 0}
    values = [full, {**full, "extra": 1}, {"critic": "A", "state": "x"}, {"nested": full}]
    rows = [(i, bytearray(json.dumps(v).encode())) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: (r.valid, r.missing) for r in messages.validate_required_fields(msgs).collect()}
    assert got == {0: (True, []), 1: (True, []), 2: (False, ["movie", "date"]),
                   3: (False, ["critic", "movie", "state", "date"])}
    only = messages.validate_required_fields(msgs, ["extra"]).where("valid").collect()
    assert [r.offset for r in only] == [1]
