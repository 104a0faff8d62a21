"""Mixing, quality, toxicity and page texts."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm.html_text import extract_text, visible_text
from reelsift.llm.mixing import capped_targets, mix_sources, settle, settle_largest
from reelsift.llm.quality import logistic_weights, rate_quality
from reelsift.llm.toxicity import score_toxicity, train_toxicity


def test_targets_are_capped_and_reshared():
    got = capped_targets({"a": 10, "b": 100, None: 100, "d": 0}, {"a": 3, "b": 1, None: 2, "d": 3}, 210, 2)
    assert got == {"a": 20, "b": pytest.approx(190 / 3), None: pytest.approx(380 / 3), "d": 0}


@pytest.mark.parametrize("p", [0.5, 0.03, 0.9])
def test_what_stays_open_is_small(p):
    size = np.array([1000.0, 700, 30] + [10] * 5000)
    taken, runs = np.zeros(len(size)), 300
    for seed in range(runs):
        part, rng = np.full(len(size), p), np.random.default_rng(seed)
        settle_largest(part, size, rng)
        settle(part, size, rng)
        left = (part > 0) & (part < 1)
        assert left.sum() <= 1 and size[left].sum() <= 10
        assert part @ size == pytest.approx(p * size.sum())
        taken += part
    assert abs(taken[:3] / runs - p).max() < 0.1 and abs(taken[3:].mean() / runs - p) < 0.01


def test_sources_come_near_their_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("source"),
        F.when(F.col("id") % 50 > 0, F.col("id") % 97).alias("size"), F.lit(1).alias("p"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = sizes.withColumn("target", F.col("source_size") * F.when(F.col("source") == "hot", 0.37).otherwise(1.61))
    mix = [mix_sources(rows, plan, group_rows=100).orderBy("doc_id").collect() for _ in range(2)]
    assert mix[0] == mix[1] and len(mix[0]) == 6000
    for source in (r.source for r in sizes.collect()):
        own = [r for r in mix[0] if (r.doc_id % 3 > 0) == (source == "hot")]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, abs=10)
        assert {r.copies for r in own if r["size"]} == ({0, 1} if source else {1, 2})
    assert mix_sources(rows.limit(0), plan).count() == 0


def test_quality_tells_junk_from_prose(spark, docs, no_docs):
    rows = [(i, f"The film number {i} was slow, but its end of {i * 7} minutes moved many people." if i % 3 else
             "BUY!! NOW!! $$$ ### " * 5 + str(i), "site", "en") for i in range(120)]
    made = spark.createDataFrame([*rows, (500, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(61, None)], "doc_id long, quality int")
    rated = {r.doc_id: r for r in rate_quality(made, labels).collect()}
    assert all(rated[i].keep == (i % 3 > 0) for i in range(120)) and rated[500].quality == 0
    assert rate_quality(docs, labels.limit(0)).where("keep").count() == docs.where("trim(text) != ''").count()
    assert rate_quality(no_docs, labels).count() == 0


def test_regression_finds_planted_weights():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40_000, 3)) * [1, 5, 0.1] + [0, 3, -1]
    true = np.array([0.5, 1.0, -0.2, 4.0])
    y = rng.random(len(x)) < 1 / (1 + np.exp(-(true[0] + x @ true[1:])))
    assert logistic_weights(x, y.astype(float)) == pytest.approx(true, abs=0.5)
    apart = logistic_weights(x, (x[:, 0] > 0).astype(float))  # no finite best weights without the ridge
    assert np.isfinite(apart).all() and apart[1] > 5


def test_toxicity_on_held_out_texts(spark, docs, no_docs):
    rows = [(i, f"a review of film {i * 31} " + ("by that stupid clown" if i % 2 else "by a calm critic"))
            for i in range(200)]  # insults made up for the test
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(101, None)], "doc_id long, toxic int")
    model = train_toxicity(made, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(made, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(100, 200))
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(no_docs, train_toxicity(made, labels.limit(0))).count() == 0


@pytest.mark.parametrize(("source", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("1 < 2", "1 < 2"),
    ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>d", "- a\n- b\n  3. c\n\nd"),
    ("<table><tr><th>Name<th>No<tr><td>long name<td>1</table>", "Name       No\nlong name  1"),
    ("<head><title>t</title></head><body>x<script>1<2</script><b hidden>y</b><i style='display:none'>z</i>", "x"),
    ("<!-- <p> --><pre>a\n  b</pre>", "a\n  b"), ("<div>" * 5000 + "deep</i></b>", "deep"),
    ('<body style="overflow: hidden !important"><p class="hidden md:block">a<p title="the hidden valley">b', "a\n\nb"),
    ("<p title='display:none'>a<p data-hidden=1>b<p class=x HIDDEN=''>c<p style='color:red;Display : none'>d", "a\n\nb"),
    ("<i style='display:none;display:inline'>a</i><i style='visibility:hidden!important;visibility:visible'>b</i>", "a"),
    ("<head><title>T</title><p>text", "text"), ("<head><meta charset=utf-8>\n<title>T</title>\ntext<b>s", "texts"),
    ("<head><noscript><img src=x>n</noscript><template><p>t</template><style>s</style></head>x", "x"),
    ("a <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>TeX</annotation></math> b", "a x=1 b"),
    ("<p>a<svg><title>T</title><defs/><path d='M0'/><text>b</text><text>c</text><desc>d</desc></svg> e", "a b c e"),
    ("a<xmp>\n<b>1</b>\n  &amp;</xmp>c", "a\n\n<b>1</b>\n  &amp;\n\nc"),
    ("<p style='visibility:hidden'>a<b style='visibility:visible'>b</b>c<p>d", "b\n\nd"),
    ("<ul style='visibility:hidden'><li>a<li style='visibility:visible'>b</ul>", "- b"),
    ("<div hidden>a<b style='visibility:visible'>b</b></div>c", "c"), ("a <b c", "a <b c"),
    ("a<b>b</b> <!-- c", "ab"), ("a<!-- <b> c", "a"), ("<b>a</b><?x", "a"), ("1 > 0 <!x> b", "1 > 0 b"),
    ("<ol data-start=7 title='start=5'><li>a</ol><ol start='3'><li>b</ol>", "1. a\n\n3. b"),
])
def test_visible_text(source, text):
    assert visible_text(source) == text


@pytest.mark.parametrize("part", ["<a ", "<a>", "<!-- ", "<p title='", '<b "\'>', "<td>", "a&amp;<", "<title>"])
def test_large_broken_pages_take_linear_time(part):
    start = time.process_time()
    visible_text(part * (3_000_000 // len(part)))
    assert time.process_time() - start < 30


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a", "u"), (1, "<p>a", "u"), (None, None, None)],
                                  "page_id long, html string, text string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "a", "a"]
