"""Mine hard negatives: rows of other labels that score just below an anchor's best positives.

Vectors are laid out once along a Hilbert curve, label by label, and packed into blocks of a few hundred
rows. Each block has a zone map, the least and greatest value of every dimension. Interval arithmetic
turns a zone map and an anchor into bounds for all scores between them, so an anchor's windows read only
the blocks that can hold one of their best rows: sections of the table without such a block are not
scanned, and the vectors of other blocks are not looked at. The bounds are safe, so results are exact.

Anchors are taken in rounds of bounded size, which are sent to every task. A task keeps the best few rows
of each window, and only those are shuffled. A label or vector that many rows share is spread over
sections like any other rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.common import staged
from reelsift.llm.hilbert import hilbert_places
from reelsift.session import new_run_dir, prepare

BLOCK_ROWS = 256          # rows that share a zone map
SECTION_ROWS = 1 << 18    # rows, about, of a folder of blocks
ANCHORS = 1 << 14         # anchors, about, of a round
SCORES = 1 << 20          # scores that a task holds at once
CURVE_BITS = 3            # bits of each dimension that set a row's place on the curve
NONE = -np.iinfo(np.int64).max  # score of a place that is still free
ZONE = "section int, first bigint, last bigint, low binary, high binary"
BLOCK = ZONE + ", ids binary, labels binary, marked binary, vectors binary"


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``width`` values; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    filled = np.zeros((len(vectors), width), np.int32)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def usable_rows(rows: DataFrame, anchor: Column, id_col: str, vector_col: str, label_col: str,
                scale: float) -> DataFrame:
    """``id, label, marked, vector`` of the rows that take part, with components as whole numbers."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    fits = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double") * F.lit(float(scale))) < float(1 << 31)))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
            .where(fits)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.coalesce(anchor, F.lit(False)).alias("marked"), scaled.cast("array<int>").alias("vector")))


def lay_out_blocks(rows: DataFrame, path: str, least: int, span: int, width: int, sections: int) -> DataFrame:
    """Write usable rows as blocks along the curve, each with its zone map, in folders by section."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column("vector"), width).astype(np.int64) - least) << CURVE_BITS) // (span + 1)
            places = [p.tobytes() for p in hilbert_places(cells, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())],
                                             names=[*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section = TaskContext.get().partitionId()
        for batch in batches:
            blocks = []
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                marked = part.column("marked").to_numpy(zero_copy_only=False)
                vectors = _matrix(part.column("vector"), width)
                blocks.append((section, labels[0], labels[-1], vectors.min(0).tobytes(), vectors.max(0).tobytes(),
                               ids.tobytes(), labels.tobytes(), marked.tobytes(), vectors.tobytes()))
            if blocks:
                kinds = [pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*blocks), kinds)],
                                                 names=[c.split()[0] for c in BLOCK.split(", ")])

    order = ["label", "place", "id"]
    placed = rows.mapInArrow(place, "id long, label long, marked boolean, vector array<int>, place binary")
    (placed.repartitionByRange(sections, *order).sortWithinPartitions(*order).drop("place")
     .mapInArrow(pack, BLOCK).write.partitionBy("section").parquet(path))
    return rows.sparkSession.read.schema(BLOCK).parquet(path)


def _anchors(blocks: DataFrame, width: int) -> DataFrame:
    """``section, id, label, vector`` of the marked rows; of rows with equal ids the first."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                chosen = np.flatnonzero(np.frombuffer(b["marked"], bool))
                vectors = np.frombuffer(b["vectors"], np.int32).reshape(-1, width)[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), b["section"], np.int32)),
                     pa.array(np.frombuffer(b["ids"], np.int64)[chosen]),
                     pa.array(np.frombuffer(b["labels"], np.int64)[chosen]),
                     pa.array(list(vectors), pa.list_(pa.int32()))], names=["section", "id", "label", "vector"])

    rows = blocks.select("section", "ids", "labels", "marked", "vectors").mapInArrow(
        unpack, "section int, id long, label long, vector array<int>")
    first = F.min(F.struct("label", "vector", "section")).alias("row")
    return rows.groupBy("id").agg(first).select("row.section", "id", "row.label", "row.vector")


class Windows:
    """The score windows of a round of anchors, and the best rows found for each so far."""

    def __init__(self, anchors: pa.Table, width: int, kind: type, same_label: bool, k: int):
        anchors = anchors.combine_chunks()
        column = {name: anchors[name].combine_chunks() for name in anchors.column_names}
        self.ids, self.labels = column["id"].to_numpy(), column["label"].to_numpy()
        self.vectors = _matrix(column["vector"], width).astype(kind)
        self.above, self.below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        counts = np.diff(column["windows"].offsets.to_numpy())
        of_all = column["windows"].flatten()
        self.anchor = np.repeat(np.arange(len(counts)), counts)
        self.first = np.append(0, np.cumsum(counts))
        self.name, self.low, self.high = (of_all.field(i).to_numpy() for i in range(3))
        self.kind, self.same_label, self.k = kind, same_label, k
        self.start()

    def start(self) -> None:
        """Forget what was found."""
        self.score = np.full((len(self.low), self.k), NONE)
        self.found = np.zeros((len(self.low), self.k), np.int64)
        self.least = self.low.copy()  # a row below it can't be among the best of the window

    def needs(self, block: dict) -> np.ndarray:
        """The windows that a block may hold one of the best rows for, by its zone map."""
        low, high = (np.frombuffer(block[side], np.int32).astype(self.kind) for side in ("low", "high"))
        if self.same_label:
            labels = (block["first"] <= self.labels) & (self.labels <= block["last"])
        else:
            labels = (block["first"] != self.labels) | (block["last"] != self.labels)
        greatest = self.above @ high + self.below @ low
        smallest = self.above @ low + self.below @ high
        return np.flatnonzero(labels[self.anchor] & (greatest[self.anchor] >= self.least)
                              & (smallest[self.anchor] <= self.high))

    def read(self, block: dict) -> None:
        """Score the block's rows against the anchors that need it and keep the best of each window."""
        wanted = self.needs(block)
        ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
        vectors = np.frombuffer(block["vectors"], np.int32).reshape(len(ids), -1).astype(self.kind).T
        step = max(1, SCORES // len(ids))
        for start in range(0, len(wanted), step):
            windows = wanted[start:start + step]
            anchors, row = np.unique(self.anchor[windows], return_inverse=True)
            scores = (self.vectors[anchors] @ vectors).astype(np.int64)
            same = labels == self.labels[anchors][:, None]
            usable = same & (ids != self.ids[anchors][:, None]) if self.same_label else ~same
            scores = np.where(usable, scores, NONE)[row]
            which, at = np.nonzero((scores >= self.least[windows][:, None]) & (scores <= self.high[windows][:, None]))
            self._keep(windows[which], scores[which, at], ids[at])

    def _keep(self, window: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        touched = np.unique(window)
        window = np.concatenate([np.repeat(touched, self.k), window])
        score = np.concatenate([self.score[touched].ravel(), score])
        found = np.concatenate([self.found[touched].ravel(), found])
        order = np.lexsort((found, -score, window))
        rank = np.arange(len(order)) - np.searchsorted(window[order], window[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.score[window[order], rank], self.found[window[order], rank] = score[order], found[order]
        self.least[touched] = np.maximum(self.low[touched], self.score[touched, -1])

    def best(self) -> pa.RecordBatch:
        window, rank = np.nonzero(self.score != NONE)
        columns = [self.ids[self.anchor[window]], self.name[window], self.found[window, rank],
                   self.score[window, rank]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "window", "id", "score"])


def best_in_windows(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool, width: int,
                    kind: type, round_anchors: int = ANCHORS) -> DataFrame:
    """``anchor, window, id, score, rank``: the ``k`` best rows of each window of scores.

    ``anchors`` is a written table of ``section, id, label, vector, windows``, with windows of ``name, low,
    high``. Rows have the anchor's label, itself left out, or another label. What the driver gets is a
    number for each section, and a round of anchors at a time.
    """
    spark = blocks.sparkSession
    sizes = anchors.groupBy("section").count().orderBy("section").collect()
    rounds, held = [], 0
    for row in sizes:
        if not rounds or held + row["count"] > round_anchors:
            rounds.append([row.section, row.section])
            held = 0
        rounds[-1][1], held = row.section, held + row["count"]
    path = new_run_dir(spark, "window-rows")
    schema = "anchor long, window long, id long, score long"
    for number, (first, last) in enumerate(rounds):
        table = anchors.where(F.col("section").between(first, last)).drop("section").toArrow()
        shared = spark.sparkContext.broadcast(Windows(table, width, kind, same_label, k))

        def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            needed = {b["section"] for batch in batches for b in batch.to_pylist() if len(shared.value.needs(b))}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(needed), pa.int32())], names=["section"])

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = shared.value
            windows.start()
            for batch in batches:
                for start in range(batch.num_rows):
                    windows.read(batch.slice(start, 1).to_pylist()[0])
            yield windows.best()

        zones = blocks.select(*(c.split()[0] for c in ZONE.split(", ")))
        needed = [r.section for r in zones.mapInArrow(sections, "section int").distinct().collect()]
        (blocks.where(F.col("section").isin(needed)).mapInArrow(read, schema)
         .write.parquet(f"{path}/round={number}"))
        shared.destroy()
    if not rounds:
        return spark.createDataFrame([], schema + ", rank int")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    found = spark.read.schema(schema).parquet(*(f"{path}/round={n}" for n in range(len(rounds))))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: float = 256, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90,
                   round_anchors: int = ANCHORS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as ``floor(scale * x)`` and a score is an inner product of whole numbers; vectors of
    different lengths are compared as far as the shorter one goes. For each row that the condition
    ``anchor`` holds for, its ``positives`` are the best-scored other rows of its label, and each of these
    gets the ``negatives`` best-scored rows of other labels whose score lies between the two percentages of
    the positive's. Equal scores go by id. Rows with a null id, label or vector, or with a component that is
    null, not finite or beyond 32 bits after scaling, take no part. Rows that share an id each take part,
    but not as positives of their own id, and the first of them by label and vector is the anchor. Ids and
    labels are whole numbers. Scores whose hundredfold is
    beyond 64 bits fail.
    """
    spark = rows.sparkSession
    prepare(spark)
    used = usable_rows(rows, anchor, id_col, vector_col, label_col, scale)
    count, least, most, width = used.agg(
        F.count("*"), F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width:
        least = most = 0
        width = 1
    largest = width * max(abs(least), abs(most)) ** 2
    if largest * max(100, most_percent) >= 1 << 63:
        raise ValueError("scores of these vectors don't fit 64 bits")
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    if not count:
        return spark.createDataFrame([], schema)
    sections = max(spark.sparkContext.defaultParallelism, math.ceil(count / SECTION_ROWS))
    path = f"{new_run_dir(spark, 'vector-blocks')}/blocks"
    blocks = lay_out_blocks(used, path, min(least, 0), max(most, 0) - min(least, 0), width, sections)
    anchors = staged(_anchors(blocks, width), "anchors")

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    search = {"width": width, "kind": kind, "round_anchors": round_anchors}
    whole = F.array(window(F.lit(0), F.lit(NONE + 1), F.lit(-NONE)))
    near = staged(best_in_windows(blocks, anchors.withColumn("windows", whole), positives, True, **search)
                  .select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("window")), "positives")
    between = window(F.col("window"), F.expr(f"(window * {least_percent} + 99) div 100"),
                     F.expr(f"window * {most_percent} div 100"))
    windows = (near.where("window >= 0").groupBy(F.col("anchor").alias("id"))
               .agg(F.collect_set(between).alias("windows")))
    far = best_in_windows(blocks, staged(anchors.join(windows, "id"), "anchor-windows"), negatives, False, **search)
    return near.join(far, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("window").alias("positive_score"), F.col("score").alias("negative_score"))
