"""Scrape cleaning against plain-Python statements: pages, review objects, slugs, metadata."""

from __future__ import annotations

import json
import re

from reelsift.operators import cleaning
from reelsift.sources.scrape import scan_scraped_pages

PREFIX = "https://www.filmcritics.example/m/"

# Made-up scrape lines for the test, with odd shapes on purpose.
PAGES = [
    {PREFIX + "alpha_2020/reviews": [
        {"critic": "Ann", "review": "Fine.", "additional": "Full Review | Original Score: 3/4 | Jan 1, 2020"},
        {"critic": "Bo", "review": None, "additional": "Full Review | Mar 3, 2021"},
        {"critic": "Cy", "additional": "Full Review | Original Score:B | 2020-01-02"},
        {"critic": "Di", "additional": None},
        {"critic": "Ed"},
        {"critic": "Fa", "additional": "one | two | three | four", "top_critic": True},
        {"critic": "Gu", "additional": "  Full Review  |   Original Score:   A-  |  May 5  "},
        {"critic": 7, "additional": "Full Review |"},
    ]},
    {PREFIX + "beta/reviews?type=top_critics": [],
     "http://www.filmcritics.example/m/gamma/reviews": [{"critic": "Ha", "additional": "x | y"}],
     "https://www.filmcritics.example/tv/delta/s01": [{"critic": "Io", "additional": "a | b"}]},
    {PREFIX + "eps/reviews?page=2": [{"critic": "Ju", "additional": "p | Original Score: 5 | d"}],
     PREFIX: [{"critic": "Ka", "additional": "p | q"}]},
]


def _lines(spark):
    rows = [(i, json.dumps(p, ensure_ascii=i % 2 == 0)) for i, p in enumerate(PAGES)]
    rows.append((len(PAGES), rows[0][1]))  # a repeated line under a new id
    return spark.createDataFrame(rows, "line_id long, line string")


def brute_slug(url):
    i = url.find(PREFIX)
    if i < 0:
        return None
    slug = url[i + len(PREFIX):].split("/")[0]
    return slug or None


def brute_split(additional):
    if additional is None:
        return None, None, "no_metadata"
    parts = [p.strip() for p in additional.split("|")]
    if len(parts) == 2:
        return None, parts[1], None
    if len(parts) != 3:
        return None, None, "part_count"
    m = re.search(r"Original Score: +(.+)", parts[1], re.S)
    if not m:
        return None, None, "no_score_label"
    return m.group(1), parts[2], None


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def test_flatten_and_slug(spark):
    pages = scan_scraped_pages(_lines(spark))
    flat = cleaning.flatten_reviews(pages).collect()
    want = [(i, url, pos, {k: _text(v) for k, v in obj.items()})
            for i, page in enumerate(PAGES + [PAGES[0]])
            for url, objs in page.items() for pos, obj in enumerate(objs)]
    got = [(r["line_id"], r["url"], r["pos"], dict(r["fields"])) for r in flat]
    assert sorted(got, key=str) == sorted(want, key=str)
    slugs = {(r["line_id"], r["url"]): r["movie"]
             for r in cleaning.extract_movie_slug(pages, PREFIX).collect()}
    assert slugs == {(i, url): brute_slug(url)
                     for i, page in enumerate(PAGES + [PAGES[0]]) for url in page}


def test_split_metadata(spark):
    flat = cleaning.flatten_reviews(scan_scraped_pages(_lines(spark)))
    for r in cleaning.split_review_metadata(flat).collect():
        fields = dict(r["fields"])
        assert (r["grade_raw"], r["date"], r["error"]) == brute_split(fields.get("additional")), r


def test_clean_and_rejects_partition_the_reviews(spark):
    lines = _lines(spark)
    cleaned = cleaning.clean_reviews(lines, PREFIX).collect()
    rejects = cleaning.clean_rejects(lines, PREFIX).collect()
    total = sum(len(objs) for page in PAGES + [PAGES[0]] for objs in page.values())
    assert len(cleaned) + len(rejects) == total
    keys = [(r["line_id"], r["url"], r["pos"]) for r in cleaned + rejects]
    assert len(set(keys)) == total
    ann = [r for r in cleaned if r["critic"] == "Ann"]
    assert len(ann) == 2 and all(r["movie"] == "alpha_2020" and r["grade_score"] == 0.75
                                 and r["date"] == "Jan 1, 2020" for r in ann)


def test_unparsed_grades_are_counted_by_text(spark):
    raw = ["splendid!", "splendid!", "4/5", "B+", None, "", "two thumbs"]
    graded = cleaning.normalize_grades(spark.createDataFrame([(g,) for g in raw], "grade_raw string"))
    got = {r.grade: r.n_reviews for r in cleaning.unparsed_grades(graded).collect()}
    assert got == {"splendid!": 2, "twothumbs": 1, "": 1}  # spaces are left out of grades
