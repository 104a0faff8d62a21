"""Near-duplicate documents by an n-gram Jaccard join with adaptive multi-match prefixes.

The shingles of all documents have one order, the very common ones last. Two documents can only be
similar enough if their first few shingles, the prefixes, overlap. A prefix that is longer by one
must overlap in one shingle more, so each document lengthens its prefix as far as that is expected
to save comparisons, and a pair must share what the shorter of its two prefixes asks for.

Only groups are wanted, not all pairs in them. So each document first joins the family of the one it
shares most with. Families are searched outward from each member found, in parts of bounded size;
then only candidate pairs that no part held together and that are still unlinked are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import staged
from reelsift.llm.components import smallest_reachable
from reelsift.llm.shingles import Shingles
from reelsift.session import prepare

CELLS, SLICES = 1 << 20, 64
MOST_MATCHES = 8
COMPARE_COST = 8.0       # of a comparison, in look-ups of a shingle
GROUP_ROWS = 4096        # documents that are searched together
GUESTS = 32              # documents of a family that are in all its groups and so connect them
BROADCAST_ROWS = 500_000


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """For each of a fixed number of cells, a class from 0 (no common shingle in it) upwards.

    Counts the distinct shingles of all documents by cell. Cells beyond what chance explains hold
    a common shingle; their class is the number of bits of the excess.
    """
    width = CELLS // SLICES

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = Shingles(size), np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts[(shingles.of(text) >> np.uint64(44)).astype(np.int64)] += 1
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(SLICES), pa.int32()),
            "counts": pa.array([c.astype("<u4").tobytes() for c in counts.reshape(SLICES, width)])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int32()),
            "counts": pa.array([c.astype("<i8").tobytes() for c in sums.values()], pa.binary())})

    kind = "part int, counts binary"
    rows = (docs.select("text").mapInArrow(tally, kind).repartition("part")
            .mapInArrow(add, kind).collect())  # SLICES rows, 8 MB in all
    counts = np.zeros((SLICES, width), np.int64)
    for row in rows:
        counts[row.part] = np.frombuffer(row.counts, "<i8")
    usual = np.median(counts)
    excess = np.maximum(counts.ravel() - usual - 6 * np.sqrt(usual) - 8, 0)
    return np.ceil(np.log2(excess + 1)).astype(np.uint8).clip(0, 31)


def needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    return -(-n * percent // 100)


def _prefix(codes: np.ndarray, classes: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many matches a document asks for, and its prefix as ordered 63-bit tokens."""
    kind = classes[(codes >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
    tokens = np.sort((kind << np.uint64(58)) | (codes >> np.uint64(6))).astype(np.int64)
    least = needed(len(tokens), percent)
    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
    lengths = len(tokens) - least + matches
    rows = np.cumsum(2.0 ** (tokens[:lengths[-1]] >> 58))[lengths - 1]  # expected to be looked up
    best = int(np.argmin(rows * (1 + COMPARE_COST / matches)))
    return int(matches[best]), tokens[:lengths[best]]


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a digest of the set, and its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, classes = Shingles(size), shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                codes = shingles.of(text)
                odd = codes * (codes | np.uint64(1))
                matches, tokens = _prefix(codes, classes, percent) if len(codes) else (0, [])
                rows.append((len(codes), int(codes.sum().astype(np.int64)),
                             int(odd.sum().astype(np.int64)), matches, tokens))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                names=["id", "n", "sum", "check", "matches", "prefix"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        describe, f"id {id_type}, n long, sum long, check long, matches long, prefix array<long>")


def _with_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Add the whole shingle sets, as packed 64-bit codes, to the rows of ``wanted`` by ``id``."""
    few = wanted.count() <= BROADCAST_ROWS
    rows = docs.select("id", "text").join(F.broadcast(wanted) if few else wanted, "id")
    rest = [c for c in rows.columns if c != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)
        for batch in batches:
            codes = [shingles.of(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest),
                                              pa.array(codes, pa.binary())], names=[*rest, "codes"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in rest)
    return rows.select(*rest, "text").mapInArrow(pack, f"{kinds}, codes binary")


def _search_group(percent: int):
    """Links that connect the similar documents of one group, found outward from each member."""
    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(c, np.uint64) for c in group["codes"]]
        n = np.array([len(s) for s in sets])
        codes, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
        order = np.argsort(codes, kind="stable")
        codes, rows = codes[order], rows[order]
        waiting, links, held = np.ones(len(sets), bool), [], len(sets)
        for first in range(len(sets)):
            queue = [first] if waiting[first] else []
            waiting[first] = False
            while queue and waiting.any():
                if 2 * waiting.sum() < held:  # forget the rows of documents that are settled
                    held = waiting.sum()
                    codes, rows = codes[waiting[rows]], rows[waiting[rows]]
                at = queue.pop()
                start = np.searchsorted(codes, sets[at])
                length = np.searchsorted(codes, sets[at], "right") - start
                found = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
                both = np.bincount(rows[found], minlength=len(sets))
                near = np.flatnonzero(waiting & (100 * both >= percent * (n + n[at] - both)))
                waiting[near] = False
                queue += near.tolist()
                links += [(ids[at], ids[i]) for i in near]
        return pd.DataFrame(links, columns=["a", "b"]).astype({"a": ids.dtype, "b": ids.dtype})
    return search


def _enough(shared: Column, percent: int) -> Column:
    """Whether documents x and y may still be similar after sharing that much of their prefixes."""
    overlap = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / F.lit(100.0 + percent) - 1e-6)
    rest = F.when(F.col("x.last") <= F.col("y.last"), F.col("x.n") - F.col("x.length")).otherwise(
        F.col("y.n") - F.col("y.length"))
    return ((shared >= overlap - rest)
            & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose whole shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(*(batch.column(c).to_pylist() for c in ("x", "y")), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("codes").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("codes").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Two documents are linked when their sets have ``percent`` of their union in common. Returns
    ``id_col, n_shingles long, component_id``, one row per input row; ``component_id`` is the
    smallest id reachable by links, the document's own included. Words are separated by ASCII white
    space and compared with A-Z in lower case. A text of fewer words is one shingle; empty and null
    texts have none and are linked with nothing. Rows with equal ids count as one document that is
    linked with whatever any of them is; a null id keeps its row and a null component.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = staged(_describe(docs, size, percent), "near-prefixes")
    known = rows.where("n > 0 AND id IS NOT NULL")

    # Documents with equal sets are linked with the first of them, which stands for all.
    first = known.groupBy("n", "sum", "check").agg(
        F.min("id").alias("id"), F.min_by(F.struct("matches", "prefix"), "id").alias("own"))
    first = staged(first.select("n", "sum", "check", "id", "own.*"), "near-classes")
    copies = (known.select("n", "sum", "check", F.col("id").alias("a"))
              .join(first.select("n", "sum", "check", F.col("id").alias("b")), ["n", "sum", "check"])
              .where("a != b").select("a", "b"))
    about = staged(first.select("id", "n", "matches", F.size("prefix").alias("length"),
                                F.element_at("prefix", -1).alias("last")), "near-about")

    # Shingles that several documents have in their prefixes, with the smallest of these.
    tokens = first.select("id", F.explode("prefix").alias("token"))
    hubs = tokens.groupBy("token").agg(F.min("id").alias("hub"), F.max("id").alias("top"))
    tokens = staged(tokens.join(hubs.where("hub != top").drop("top"), "token"), "near-tokens")

    def matching(pairs: DataFrame) -> DataFrame:
        """Pairs that share as much as the shorter prefix asks for."""
        return (pairs.groupBy("a", "b").count()
                .join(about.alias("x"), F.col("a") == F.col("x.id"))
                .join(about.alias("y"), F.col("b") == F.col("y.id"))
                .where(F.col("count") >= F.least("x.matches", "y.matches")))

    best = matching(tokens.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    best = staged(best.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("hub")),
                  "near-hubs")
    families = smallest_reachable(best.select("a", F.col("hub").alias("b")))
    parts = families.groupBy("smallest").agg(F.count("*").alias("rows"))
    parts = parts.withColumn("parts", F.ceil(F.col("rows") / GROUP_ROWS))
    home = F.pmod(F.xxhash64("id"), F.col("parts"))
    guest = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rows")) < GUESTS
    members = staged(families.join(parts, "smallest").select(
        "id", F.col("smallest").alias("family"), home.alias("home"), F.explode(
            F.when(guest, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
            .otherwise(F.array(home))).alias("part")), "near-members")
    id_type = docs.schema["id"].dataType.simpleString()
    links = staged(_with_sets(docs, members, size).groupBy("family", "part").applyInPandas(
        _search_group(percent), f"a {id_type}, b {id_type}"), "near-links")

    # Candidates that the groups have left apart.
    groups = smallest_reachable(links)
    homes = members.where("part = home").select("id", "family", "home")
    tokens = (tokens.join(groups, "id", "left").join(homes, "id", "left")
              .select("token", "id", F.coalesce("smallest", "id").alias("group"),
                      F.struct("family", "home").alias("home")))
    mixed = tokens.groupBy("token").agg(F.min("group").alias("main"), F.max("group").alias("other"))
    tokens = staged(tokens.join(mixed.where("main != other").drop("other"), "token"), "near-apart")
    x, y = tokens.where("group != main").alias("x"), tokens.alias("y")
    apart = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.group") != F.col("y.group"))
                   & ((F.col("x.home") != F.col("y.home")) | F.col("x.home.home").isNull())
                   & ((F.col("y.group") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))))
    apart = matching(apart.select(F.greatest("x.id", "y.id").alias("a"),
                                  F.least("x.id", "y.id").alias("b")))
    apart = apart.where(_enough(F.col("count"), percent)).select("a", "b")
    apart = staged(apart, "near-candidates")
    ids = apart.select(F.col("a").alias("id")).union(apart.select("b")).distinct()
    sets = staged(_with_sets(docs, ids, size), "near-sets")

    groups = smallest_reachable(copies.union(links).union(_similar(apart, sets, percent)))
    return (rows.select("id", "n").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("smallest", "id").alias("component_id")))
