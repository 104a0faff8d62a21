"""Toxicity scores from a linear classifier over character n-grams.

Which n-grams of 4 and 5 bytes a text holds is scaled by each n-gram's naive Bayes log-count ratio
(how much more often toxic texts hold it) and by the text's number of n-grams, and a logistic
regression is fitted on the result. N-grams are hashed, so a model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import staged
from reelsift.session import prepare

SIZES = (4, 5)
BITS = 18
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


class Ngrams:
    """Distinct hashed n-grams of texts, with A-Z in lower case."""

    def __init__(self):
        self.seen = np.zeros(1 << BITS, bool)

    def of(self, text: str | None) -> np.ndarray:
        data = _LOWER[np.frombuffer(f" {text or ''} ".encode(), np.uint8)] + np.uint64(1)
        for n in SIZES:
            codes = np.zeros(max(0, len(data) - n + 1), np.uint64)
            for k in range(n):
                codes *= np.uint64(0x100000001B3)  # the FNV prime
                codes += data[k:k + len(codes)]
            self.seen[(codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by n-gram, with its log-count ratio multiplied in
    offset: float

    def score(self, ngrams: np.ndarray) -> float:
        margin = self.weights[ngrams].sum() / max(1, len(ngrams)) ** 0.5 + self.offset
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _fit(labels: list[int], found: list[np.ndarray], ratios: np.ndarray, weights: np.ndarray,
         offset: float, rounds: int, seed: int) -> tuple[np.ndarray, float]:
    """Logistic regression by AdaGrad, one text at a time."""
    weights, rng = weights.copy(), np.random.default_rng(seed)
    squares, offset_squares = np.full(len(weights), 1e-6), 1e-6
    for _ in range(rounds):
        for i in rng.permutation(len(found)):
            at = found[i]
            x = ratios[at] / max(1, len(at)) ** 0.5
            error = 1 / (1 + np.exp(-np.clip(x @ weights[at] + offset, -30, 30))) - labels[i]
            step = error * x
            squares[at] += step * step
            weights[at] -= 0.5 * step / np.sqrt(squares[at])
            offset_squares += error * error
            offset -= 0.5 * error / offset_squares ** 0.5
    return weights, offset


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample_rows: int = 12_000,
                   tasks: int = 4, rounds: int = 4, seed: int = 0) -> ToxicityModel:
    """Train on labelled documents (1 toxic, 0 not).

    Uses at most ``sample_rows`` labelled ids, picked by hash: enough for a model of fixed size,
    and what bounds its cost. Each of ``tasks`` fits its share and the weights are averaged, twice.
    Rows with a null id or label are ignored. With labels of one kind only, or none, every text
    gets the (smoothed) share of toxic labels as its score.
    """
    spark = docs.sparkSession
    prepare(spark)
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), "id"), "label")
              .limit(sample_rows))
    texts = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), "id").select("label", "text").repartition(tasks),
                   "toxicity-sample")

    def read(batches: Iterator[pa.RecordBatch]) -> tuple[list[int], list[np.ndarray]]:
        ngrams, kinds, found = Ngrams(), [], []
        for batch in batches:
            kinds += batch.column(0).to_pylist()
            found += [ngrams.of(t).astype(np.int32) for t in batch.column(1).to_pylist()]
        return kinds, found

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros((2, 1 << BITS), np.int32), [0, 0]
        for kind, at in zip(*read(batches), strict=True):
            counts[kind][at] += 1
            n[kind] += 1
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.list_(pa.int64())),
                                          "counts": pa.array([counts.tobytes()], pa.binary())})

    tallies = texts.mapInArrow(tally, "n array<long>, counts binary").collect()
    n = np.sum([t.n for t in tallies] or [[0, 0]], axis=0)
    weights, offset = np.zeros(1 << BITS), float(np.log((n[1] + 1) / (n[0] + 1)))
    if not n.all():
        return ToxicityModel(weights, offset)
    counts = sum(np.frombuffer(t.counts, np.int32).reshape(2, -1) for t in tallies) + 1
    ratios = np.log(counts[1] / (n[1] + 2)) - np.log(counts[0] / (n[0] + 2))
    for turn in range(2):
        known = spark.sparkContext.broadcast((ratios, weights, offset))

        def fit(batches: Iterator[pa.RecordBatch], known=known,
                turn=turn) -> Iterator[pa.RecordBatch]:
            kinds, found = read(batches)
            if kinds:
                w, b = _fit(kinds, found, *known.value, rounds, seed + turn)
                yield pa.RecordBatch.from_pydict({
                    "n": pa.array([len(kinds)]), "offset": pa.array([b], pa.float64()),
                    "weights": pa.array([w.tobytes()], pa.binary())})

        fits = texts.mapInArrow(fit, "n long, offset double, weights binary").collect()
        share = np.array([f.n for f in fits]) / sum(f.n for f in fits)
        weights = sum(s * np.frombuffer(f.weights) for s, f in zip(share, fits, strict=True))
        offset = float(sum(s * f.offset for s, f in zip(share, fits, strict=True)))
    return ToxicityModel(weights * ratios, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score each whole text: ``id_col, score double`` from 0 to 1, one row per input row.

    Null and empty texts hold no n-grams and get the score that the classifier starts from.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ngrams = shared.value, Ngrams()
        for batch in batches:
            scores = [model.score(ngrams.of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
