"""Periodic runs and collapsed texts against a brute-force search over all periods."""

import random

from reelsift.llm.periodic_runs import find_periodic_runs


def brute_runs(words):
    """Every maximal stretch of at least six words and four periods, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def periodic_text(rng):
    """Made-up words with repeated stretches in them, one inside another at times."""
    words = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randrange(60))
    for _ in range(rng.randrange(4)):
        period = rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 60, 70])
        part = (words[-period:] + rng.choices("xyz", k=period))[:period]
        words += (part * 9)[:rng.randrange(3 * period, 7 * period)] + rng.choices("abz", k=rng.randrange(5))
    return words


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {i: periodic_text(rng) for i in range(1500)}
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n", " \t"]).join(w)) for i, w in texts.items()],
                                 "doc_id int, text string").repartition(3)
    rows = find_periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        runs = brute_runs(words)
        assert [tuple(r) for r in row.runs] == runs, words
        assert (row.n_words, row.collapsed) == (len(words), collapse(words, runs)), words


def test_odd_rows(docs, no_docs, texts, spark):
    assert find_periodic_runs(no_docs).count() == 0
    rows = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    for i, text in texts.items():
        words = (text or "").encode().split()
        assert rows[i].n_words == len(words)
        assert [tuple(r) for r in rows[i].runs] == (brute_runs(words) if len(words) < 1000 else [])
    long = spark.createDataFrame([(None, "x " * 500_000), (None, "a b  c " * 2)], "doc_id long, text string")
    found = sorted(find_periodic_runs(long).collect(), key=lambda r: r.n_words)
    assert [tuple(r) for r in found[1].runs] == [(0, 500_000, 1)] and found[1].collapsed == "x"
    assert found[0].runs == [] and found[0].collapsed == "a b c a b c"
