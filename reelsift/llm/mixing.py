"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / size of the source`` times. The whole part
of that rate is settled at once; the fractional part is a copy probability. Two sides of one source
are paired and words are moved at random from one to the other until a probability is 0 or 1; what
stays open goes into the next pair. The words of a pair never change in sum and neither does any
document's expected number of copies, so each source meets its target but for the one document that
is left over at the end.

Documents come by falling size. A large one is paired with all smaller ones together, each of which
takes up a little of the difference. Only the last few are paired one by one, so a small one is left.

Groups of documents are settled in parallel and leave one open document for each source; these
meet again in larger groups, as a reduction tree. No group holds more than a bounded number of
documents or one open document per source and child group, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsift.llm.common import staged
from reelsift.session import prepare

FAN_IN = 64


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                   total: float, cap: float) -> dict[str | None, float]:
    """Share ``total`` among sources by weight, none above ``cap`` times its size.

    What a capped source can't take is shared among the others by weight, until none is above.
    """
    targets = {s: 0.0 for s in sizes}
    open_sources = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    left = total
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * share >= cap * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(cap * sizes[s]) if full else weights[s] * share
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def settle(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> None:
    """Round the probabilities ``p`` of one source's documents in place, all but one at most.

    Keeps ``sum(p * size)`` and the expectation of every ``p``. The one left open can be any, large
    ones most likely.
    """
    draws = rng.random(len(p))
    held = -1
    for i in range(len(p)):
        if not 0 < p[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = size[held], size[i]
        up = min(a * (1 - p[held]), b * p[i])      # words that can move to the held document
        down = min(a * p[held], b * (1 - p[i]))    # ... and from it
        moved = up if draws[i] * (up + down) < down else -down
        held_full = moved == a * (1 - p[held]) or moved == -a * p[held]
        other_full = moved == b * p[i] or moved == -b * (1 - p[i])
        p[held] = float(moved > 0) if held_full else p[held] + moved / a
        p[i] = float(moved < 0) if other_full else p[i] - moved / b
        if held_full:
            held = i if not other_full else -1


def settle_largest(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> None:
    """Settle documents against all smaller ones together, as long as these can take up the words.

    Documents come by falling size, and all that are open have one probability. That stays so for those
    still open, and the expectation of every ``p`` and ``sum(p * size)`` are kept.
    """
    waiting = np.flatnonzero((p > 0) & (p < 1))
    if not len(waiting):
        return
    own = size[waiting]
    behind = own.sum() - np.cumsum(own)
    common, settled = p[waiting[0]], np.zeros(len(waiting))
    draws = rng.random(len(waiting))
    for i, (words, smaller) in enumerate(zip(own.tolist(), behind.tolist())):
        if words * (1 - common) > common * smaller or words * common > (1 - common) * smaller:
            settled[i:] = common
            break
        taken = draws[i] < common
        settled[i] = taken
        common += words * (common - taken) / smaller
        common = min(max(common, 0.0), 1.0)
    p[waiting] = settled


def _group_settler(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: _settle_group(rows, seed, last)


def _settle_group(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Settle each source's documents of one group; on the last level nothing stays open."""
    rows = rows.sort_values(["source_no", "size", "order"], ascending=[True, False, True],
                            kind="stable", ignore_index=True)
    p, size = rows["p"].to_numpy(copy=True), rows["size"].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, int(rows["level"].iloc[0]), int(rows["bucket"].iloc[0])])
    ends = np.flatnonzero(np.diff(rows["source_no"].to_numpy())) + 1
    for at in np.split(np.arange(len(rows)), ends):
        part = p[at]
        if rows["level"].iloc[0] == 0:
            settle_largest(part, size[at], rng)
        settle(part, size[at], rng)
        if last:
            part = np.where((part > 0) & (part < 1), rng.random(len(part)) < part, part)
        p[at] = part
    return rows.assign(p=p)


def mix_sources(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id",
                source_col: str = "source", size_col: str = "size", seed: int = 0,
                group_rows: int = 8192) -> DataFrame:
    """How often a mix takes each document so that every source comes near its target.

    ``targets`` has one row for each source: ``source_col``, ``source_size`` (the sum of its
    sizes) and ``target``; it is held in memory and broadcast, as a mixing plan is. A null source
    is a source like any other. Returns ``id_col, size_col, source_size, target, copies long``,
    one row per input row of a source that ``targets`` names. A document is taken at most
    ``ceil(target / source_size)`` times; documents without words are not taken. The choice
    depends on ids, sizes and ``seed`` alone; rows equal in both are interchangeable.
    """
    spark = docs.sparkSession
    prepare(spark)
    plan = targets.select(F.col(source_col).alias("__source"), "source_size", "target",
                          F.xxhash64(F.lit(seed), source_col).alias("source_no"))
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    rate = F.when((F.col("source_size") > 0) & (F.col("size") > 0),
                  F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        size.alias("size"))
            .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("__source")))
            .select("id", "size", "source_size", "target", "source_no", rate.alias("rate"),
                    F.xxhash64(F.lit(seed), "id", "size").alias("order"))
            .withColumn("whole", F.floor("rate"))
            .withColumn("p", F.col("rate") - F.col("whole")).drop("rate"))
    rows = staged(rows, "mix-rates")
    buckets = 1
    while buckets * group_rows < rows.count():
        buckets *= 2
    rows = rows.withColumns({"level": F.lit(0), "bucket": F.pmod("order", F.lit(buckets))})
    schema: StructType = rows.schema
    settled = []
    while True:
        last = buckets == 1
        rows = staged(rows.groupBy("level", "bucket").applyInPandas(
            _group_settler(seed, last), schema), "mix-level")
        is_open = (F.col("p") > 0) & (F.col("p") < 1)
        settled.append(rows.where(~is_open))
        if last:
            break
        buckets = -(-buckets // FAN_IN)
        rows = rows.where(is_open).withColumns(
            {"level": F.col("level") + 1, "bucket": F.pmod("bucket", F.lit(buckets))})
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(F.col("id").alias(id_col), F.col("size").alias(size_col), "source_size",
                      "target", (F.col("whole") + F.col("p")).cast("long").alias("copies"))
