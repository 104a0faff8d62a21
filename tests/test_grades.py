"""Grade normalisation against a plain-Python statement of the same rules."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from reelsift.functions.grades import grade_columns, with_grades

_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_OP = r"(\d+\.*\d*|\.\d+)"
_FRAC = re.compile(_OP + "/" + _OP)
_LETTERS = {"F": 1, "D": 4, "C": 7, "B": 10, "A": 13}


def _digits(s):
    return "".join(str(int(ch)) if ch.isdigit() else ch for ch in s)


def brute(raw):
    if raw is None:
        return None, None, "missing"
    g = raw.replace(" ", "")
    if _DEC.match(g):
        x = float(g)
        if math.isfinite(x):
            if x <= 1:
                return x, x, "numeric"
            m = 1.0
            while m < x:
                m *= 10
            return x / m, x / m, "numeric"
    f = _FRAC.search(g)
    if f:
        a_txt, b_txt = f.group(1), f.group(2)
        if a_txt.count(".") > 1 or b_txt.count(".") > 1:
            return g, None, "bad_fraction"
        a, b = float(_digits(a_txt)), float(_digits(b_txt))
        if b == 0:
            return g, None, "bad_fraction"
        if a / b > 1:
            return raw, None, "out_of_range"
        return a / b, a / b, "fraction"
    m = re.match(r"^\W*(\w)([+-]*)", g)
    if m and m.group(1).upper() in _LETTERS:
        adj = {"+": 1, "-": -1}.get(m.group(2)[-1:], 0)
        v = (_LETTERS[m.group(1).upper()] + adj) / 14.0
        return v, v, "letter"
    return g, None, "unparsed"


GRADES = ["3.5/4", "4/5", "B+", "b-", "A", "A+-", "F-", "9", "85", "100", "1e1", "0.5", "-2",
          "nan", "inf", "1_0", "5/0", "1..5/2", "6/5", "٣/٤", " 3 / 4 ", "Original", "", "**",
          "3 stars", ".5/1", "+1", "1.", None, "C+ (good)", "12/10"]


def test_grades_match_rules(spark):
    df = spark.createDataFrame([(g,) for g in GRADES], "raw string")
    grade, score, kind = grade_columns(F.col("raw"))
    rows = df.select("raw", grade.alias("grade"), score.alias("score"), kind.alias("kind")).collect()
    assert len(rows) == len(GRADES)
    for r in rows:
        want_grade, want_score, want_kind = brute(r["raw"])
        assert r["kind"] == want_kind, r
        if want_score is None:
            assert r["score"] is None, r
            assert r["grade"] == want_grade, r
        else:
            assert math.isclose(r["score"], want_score, rel_tol=1e-12), r
            assert math.isclose(float(r["grade"]), want_score, rel_tol=1e-12), r


def test_other_digits_and_small_scores(spark):
    """Values worked out by hand: digits of any script divide, and no text has an exponent."""
    want = {"３/４": ("0.75", 0.75, "fraction"), "३/४": ("0.75", 0.75, "fraction"),
            "0.0005": ("0.0005", 0.0005, "numeric"), "1/2": ("0.5", 0.5, "fraction"),
            "３/０": ("３/０", None, "bad_fraction")}
    rows = spark.createDataFrame([(k,) for k in want], "grade_raw string")
    got = {r.grade_raw: (r.grade, r.grade_score, r.grade_kind) for r in with_grades(rows).collect()}
    assert got == want
