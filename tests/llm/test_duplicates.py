"""Near duplicates, repeated passages, fingerprints and benchmark passages against brute force."""

import re

import numpy as np
import pytest

from reelsift.llm.components import smallest_reachable
from reelsift.llm.decontamination import find_benchmark_passages
from reelsift.llm.fingerprints import add_fingerprints, fingerprint, likeness, phrases
from reelsift.llm.near_duplicates import near_duplicate_groups
from reelsift.llm.repeated_passages import remove_repeats
from reelsift.llm.run_index import RunIndex
from reelsift.llm.shingles import mixed


def test_near_duplicate_groups(docs, no_docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group = {i: group[a] if g == group[b] else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert got[3][1] == 1 and got[9][1] == 8 and got[6][1] == 6
    assert near_duplicate_groups(no_docs).count() == 0


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, 3), (9, 5)]
    got = {r.id: r.smallest for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 3: 3, 5: 3, 9: 3}


def test_repeats_are_removed_byte_for_byte(docs, no_docs, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                cut[k:k + 50] = True
        seen.update(own)
        want[i] = bytes(np.frombuffer(data, np.uint8)[~cut])
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()}
    assert got == want and got[2] == b"" and len(got[10]) < len(texts[10])
    assert remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("letters", [b"ab", b"\0a", b"\0\1a"])
@pytest.mark.parametrize("length", [3, 6])
def test_run_index_finds_first_owners(length, letters):
    rng = np.random.default_rng(length)
    strings = list({bytes(rng.choice(list(letters), rng.integers(length, 30)).astype(np.uint8)) for _ in range(40)})
    owners, first = rng.integers(0, 100, len(strings)), {}
    for s, o in zip(strings, owners):
        for k in range(len(s) - length + 1):
            first[s[k:k + length]] = min(first.get(s[k:k + length], 100), o)
    for s, found in zip(strings, RunIndex(strings, owners, length).first_owners()):
        assert [first[s[k:k + length]] for k in range(len(s) - length + 1)] == found.tolist()


def test_run_index_grows_with_runs_not_letters():
    text = np.random.default_rng(1).integers(97, 123, 500).astype(np.uint8).tobytes()
    strings = [text[i:i + 300] for i in range(200)]  # all different, of the same passages
    index = RunIndex(strings, np.arange(200), 50)
    kept = sum(v.size for v in vars(index).values() if isinstance(v, np.ndarray))
    assert kept < sum(map(len, strings)) / 10


def test_run_index_of_millions_of_letters():
    text = np.random.default_rng(2).integers(97, 99, 30_000).astype(np.uint8).tobytes()
    strings = [text[i:i + 75] for i in range(len(text) - 75)]
    first = {}
    for i, s in enumerate(strings):
        for k in range(26):
            first.setdefault(s[k:k + 50], i)
    found = RunIndex(strings, np.arange(len(strings)), 50).first_owners()
    assert all([first[s[k:k + 50]] for k in range(26)] == f.tolist() for s, f in zip(strings, found))


def test_fingerprints(docs, no_docs, texts):
    named = add_fingerprints(docs.select("doc_id", "text"), {"text": "mark"})
    marks = {r.doc_id: r.mark for r in named.collect()}
    assert marks[1] == marks[2] and marks[5] == marks[6] and marks[8] == marks[9]
    pair = named.where("doc_id = 1").crossJoin(named.selectExpr("doc_id AS other", "mark AS m"))  # a row by few
    like = {r.other: r.like for r in pair.select("other", likeness(pair.mark, pair.m).alias("like")).collect()}
    assert like[2] == 1 and like[3] > 0.7 and like[4] < 0.2
    shifted = fingerprint("xyz " + texts[1])  # the same phrases at another offset
    assert sum(a == b for a, b in zip(shifted[::3], marks[1][::3])) > 48
    assert add_fingerprints(no_docs.select("doc_id", "text"), {"text": "mark"}).count() == 0


def test_near_copies_are_alike_at_every_length(texts):
    """Texts of 60 to 68 short phrases, each with a copy that has a few words more."""
    sizes = set()
    for end in range(150, 450):
        text, longer = texts[1][:end], texts[1][:end + 12]
        n, more = (len(phrases(mixed(np.frombuffer(t.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))))
                   for t in (text, longer))
        if 60 <= n <= 68:
            sizes.add((n < 64, more < 64))
            a, b = fingerprint(text), fingerprint(longer)
            assert sum(a[i:i + 3] == b[i:i + 3] for i in range(0, len(a), 3)) > 40, (n, more)
    assert (True, False) in sizes


def test_benchmark_passages(spark, docs, no_docs, texts):
    passage = re.sub("[a-z]", lambda m: m[0].upper(), " ".join(texts[4].split()[20:32]))
    items = spark.createDataFrame([(1, passage), (2, "two words"), (3, None), (4, "--"), (None, "hôtel")],
                                  "item_id long, text string")
    rows = {r.doc_id: r for r in find_benchmark_passages(docs, items).collect()}
    assert len(rows) == len(texts)
    assert rows[8].items == ["2"] and rows[8].n_hit == 2 and rows[6].n_words == 0
    assert rows[5].items == [] and rows[5].n_hit == 0
    assert rows[4].items == ["1"] and rows[4].n_hit == len(re.findall(r"[^\W_]+", passage)) and rows[10].n_hit == 0
    assert find_benchmark_passages(no_docs, items).count() == 0
    assert not any(r.n_hit for r in find_benchmark_passages(docs, items.limit(0)).collect())
