"""Document quality from a text classifier and the record of the site that a document is from.

A linear classifier over hashed character n-grams judges the wording of a text. Its margin and a few
shares (signs, capitals, repeated words) go into a logistic regression, which gives the evidence of
the document itself. Sites and their sections have a rate of good documents, learnt from labelled
documents by empirical Bayes: the rate of a site with few labels is drawn towards the rate of all
documents, that of a section towards its site's. A labelled document's own label is left out of the
record it is judged by. The two combine by Bayes' rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import portions, staged
from reelsift.llm.toxicity import Ngrams, ToxicityModel, train_toxicity

#: What is counted in a text, and then taken as a share of its words.
COUNTED = {
    "signs": r"[^\p{L}\p{N}\s.,;:'\"()\-]",
    "capitals": r"(?<!\p{L})\p{Lu}{2,}",
    "repeats": r"(?<!\S)(\S++)(?= \1(?!\S))",
}
FEATURES = [*COUNTED, "distinct", "log_words", "wording"]


def _features(text: Column) -> dict[str, Column]:
    """Shares are on a log scale, so that a junk passage in a long text still shows."""
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    shares = {name: F.log1p(100 * F.regexp_count(text, F.lit(pattern)) / words)
              for name, pattern in COUNTED.items()}
    distinct = F.log(F.size(F.array_distinct(F.split(text, r"\s+")))) / F.log(words + 1)
    return shares | {"distinct": distinct, "log_words": F.log(words)}


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _prior_weight(groups: DataFrame, rate: Column, parent: Column) -> float:
    """How many labels a group's parent rate is worth, by the method of moments.

    ``groups`` has a row for each group with its number of labels ``n``. The less the groups'
    rates differ beyond chance, the more weight their parents' have.
    """
    spread = parent * (1 - parent)
    row = groups.agg(F.sum("n").alias("n"), F.sum(F.pow("n", F.lit(2))).alias("squares"),
                     F.sum(F.col("n") * F.pow(rate - parent, F.lit(2))).alias("between"),
                     F.sum(spread).alias("chance"), F.avg(spread).alias("spread")).first()
    if not row.n:
        return 1.0
    excess = (row.between - row.chance) / max(row.n - row.squares / row.n, 1.0)
    return min(max(row.spread / max(excess, 1e-9) - 1, 1.0), 1e6)


def _with_wording(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by the margin ``wording`` that the classifier of n-grams gives it."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in rows.columns if c != "text"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ngrams = shared.value, Ngrams()
        for batch in portions(batches, column=len(rest)):
            margins = []
            for text in batch.column("text").to_pylist():
                found = ngrams.of(text)
                margins.append(float(model.weights[found].sum() / max(1, len(found)) ** 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(margins, pa.float64())],
                                             names=[*rest, "wording"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in rest]
    return rows.select(*rest, "text").mapInArrow(judge, ", ".join([*kinds, "wording double"]))


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method with halved steps."""
    centre, spread = features.mean(0), np.maximum(features.std(0), 1e-9)
    x = np.column_stack([np.ones(len(features)), (features - centre) / spread])
    penalty = np.r_[0, np.full(features.shape[1], ridge)]

    def loss(w: np.ndarray) -> float:
        return float(np.mean(np.logaddexp(0, x @ w) - labels * (x @ w)) + penalty @ w ** 2 / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + penalty * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + np.diag(penalty + 1e-9), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    slopes = weights[1:] / spread
    return np.r_[weights[0] - slopes @ centre, slopes]


def rate_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", site_col: str = "source", section_col: str = "lang",
                 label_col: str = "quality",
                 threshold: float = 0.3, sample_rows: int = 12_000) -> DataFrame:
    """Probability that each document is good, from its text and its site's record.

    Returns ``id_col, text_quality, site_rate, section_rate, quality double, keep boolean``, one
    row per input row; ``keep`` is ``quality >= threshold``, which is below one
    half because a good document lost costs more than a bad one kept. ``labels`` has ``id_col`` and ``label_col``
    (1 good, 0 bad); rows with nulls in either are ignored, and an id labelled twice counts by its
    mean, rounded. Null and empty texts are without evidence for good and get quality 0. Null
    sites and sections form groups of their own. With labels of one kind only, or none, the text
    gives no evidence and every document keeps its site's rate.

    The classifier of n-grams learns from at most ``sample_rows`` labelled documents, the regression from
    as many others, both picked by hash. Records of sites count all labels.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = staged(labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
                   .groupBy(F.col(id_col).alias("id"))
                   .agg(F.round(F.avg(label_col)).cast("int").alias("label")), "quality-labels")
    for_wording = F.pmod(F.xxhash64("id", F.lit("wording")), F.lit(2)) == 0
    named = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    model = train_toxicity(named, known.where(for_wording), "id", "text", "label", sample_rows)
    rows = _with_wording(docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(section_col).alias("section"),
        (F.trim(text) == "").alias("blank"), *[c.alias(n) for n, c in _features(text).items()],
        text.alias("text")), model)
    rows = staged(rows.join(known, "id", "left"), "quality-features")
    train = rows.where("label IS NOT NULL AND NOT blank")

    # Rates of good documents: all, by site, by section of a site.
    by_section = staged(train.groupBy("site", "section").agg(
        F.count("*").alias("n"), F.sum("label").alias("good")), "quality-sections")
    total = by_section.agg(F.sum("n"), F.sum("good")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    sites = by_section.groupBy(F.col("site").alias("of")).agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    site_weight = _prior_weight(sites.withColumn("n", F.col("site_n")), F.col("site_good") / F.col("site_n"),
                                F.lit(overall))

    def drawn(good: Column, n: Column, weight: float, parent: Column) -> Column:
        return (good + weight * parent) / (n + weight)

    sections = by_section.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    section_weight = _prior_weight(sections, F.col("good") / F.col("n"), drawn(
        F.col("site_good"), F.col("site_n"), site_weight, F.lit(overall)))

    evidence = F.lit(0.0)
    if total[0] and 0 < total[1] < total[0]:
        sample = (train.where(~for_wording).select(*FEATURES, "label", F.xxhash64("id").alias("order"))
                  .orderBy("order").limit(sample_rows).toPandas())
        if sample["label"].nunique() == 2:
            constant, *slopes = logistic_weights(sample[FEATURES].to_numpy(float), sample["label"].to_numpy(float))
            share = sample["label"].mean()
            evidence = sum((F.col(name) * float(slope) for name, slope in zip(FEATURES, slopes, strict=True)),
                           F.lit(float(constant - np.log(share / (1 - share)))))

    # The document's own label doesn't count in the record of its site.
    counted = F.when(F.col("blank") | F.col("label").isNull(), 0).otherwise(1)
    own = F.when(counted == 1, F.col("label")).otherwise(0)
    rated = (rows.withColumn("evidence", evidence)
             .join(sites, F.col("site").eqNullSafe(F.col("of")), "left")
             .join(by_section.select(F.col("site").alias("within"), F.col("section").alias("part"), "n", "good"),
                   F.col("site").eqNullSafe(F.col("within")) & F.col("section").eqNullSafe(F.col("part")), "left"))
    known_n, known_good = (F.coalesce(F.col(c), F.lit(0)) for c in ("site_n", "site_good"))
    site_rate = drawn(known_good - own, known_n - counted, site_weight, F.lit(overall))
    known_n, known_good = (F.coalesce(F.col(c), F.lit(0)) for c in ("n", "good"))
    section_rate = drawn(known_good - own, known_n - counted, section_weight, site_rate)
    rated = rated.select("id", "blank", "evidence", site_rate.alias("site_rate"), section_rate.alias("section_rate"))
    sigmoid = lambda x: 1 / (1 + F.exp(-x))
    quality = F.when(F.col("blank"), 0.0).otherwise(sigmoid(_logit(F.col("section_rate")) + F.col("evidence")))
    return rated.select(F.col("id").alias(id_col),
                        F.when(F.col("blank"), 0.0).otherwise(
                            sigmoid(_logit(F.lit(overall)) + F.col("evidence"))).alias("text_quality"),
                        "site_rate", "section_rate",
                        quality.alias("quality"), (quality >= threshold).alias("keep"))
