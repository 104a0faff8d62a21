"""Removing passages that an earlier document has too, byte for byte, from whole texts.

Every string of ``length`` bytes is filed under its anchor, the 16 bytes in it with the smallest
hash, so equal strings meet wherever they stand. Anchors that one document alone has can't be in a
repeated string and go no further. What is left, short stretches around shared anchors, is dealt by
anchor into groups of a few megabytes. Each group is indexed as a run-compressed Burrows-Wheeler
transform, through which its stretches are streamed to find, for each string in them, the first
document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import portions, staged
from reelsift.llm.run_index import RunIndex
from reelsift.llm.shingles import mixed
from reelsift.session import prepare

ANCHOR = 16
SEEN_BITS, FILTER_BITS, SLICES = 32, 27, 1024
CHUNK_BYTES = 48 << 10  # an index below 64 KB is sorted fastest
PART_ANCHORS, CHUNKS = 1 << 18, 256  # anchors dealt to a part, and the groups that a part is cut into
_BYTES = np.random.default_rng(3).integers(1, 2**63, 256).astype(np.uint64)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each string of ``length`` bytes, where its anchor stands and the anchor's hash."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes, step = _BYTES[data], 1
    while step < ANCHOR:
        codes = codes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + codes[step:]
        step *= 2
    codes = mixed(codes)
    least = (codes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(codes), dtype=np.uint64)
    span, held = length - ANCHOR + 1, 1
    while held < span:
        by = min(held, span - held)
        least = np.minimum(least[:-by], least[by:])
        held += by
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at, codes[at]


def _pack(numbers: np.ndarray) -> bytes:
    """Integers, compressed with their first bytes together, then their second bytes, and so on."""
    return zstandard.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").reshape(columns, -1)


def _anchors_of(text: str | None, length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A text's bytes and its runs of strings with one anchor: first and last string, and 32 bits of the hash.

    Anchors have small hashes by choice, so these are the bits that the choice leaves even.
    """
    data = (text or "").encode()
    at, codes = anchors(np.frombuffer(data, np.uint8), length)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return data, first, np.append(first[1:], len(at))[:len(first)], (codes[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _shared_anchors(docs: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """A fixed-size bit table of the anchors that two documents or more have, and how many anchors there are.

    The table only spares work: whatever it lets through is compared byte for byte later.
    """
    width = 1 << SEEN_BITS - 10  # hashes in each of the slices
    fold = 1 << SEEN_BITS - FILTER_BITS

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [np.unique(_anchors_of(text, length)[3]) for text in batch.column(1).to_pylist()]
            slots = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
            cuts = np.searchsorted(slots, np.arange(SLICES + 1) * width)
            parts = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "slots": pa.array(
                [np.diff(slots[cuts[i]:cuts[i + 1]], prepend=i * width).astype("<u4").view(np.uint8)
                 .reshape(-1, 4).T.tobytes() for i in parts.tolist()], pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part, group in groupby(rows, key=itemgetter(0)):
            once, twice, n = np.zeros(width, bool), np.zeros(width, bool), 0
            for _, packed in group:
                steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                slots = np.cumsum(steps, dtype=np.int64)
                twice[slots[once[slots]]] = True
                twice[slots[1:][steps[1:] == 0]] = True
                once[slots] = True
                n += len(slots)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "n": pa.array([n], pa.int64()),
                "shared": pa.array([np.packbits(twice.reshape(-1, fold).any(1)).tobytes()], pa.binary())})

    rows = (docs.mapInArrow(find, "part int, slots binary").repartition("part").sortWithinPartitions("part")
            .mapInArrow(gather, "part int, n long, shared binary").collect())  # SLICES rows, 16 MB in all
    table = np.zeros((SLICES, width // fold // 8), np.uint8)
    for row in rows:
        table[row.part] = np.frombuffer(row.shared, np.uint8)
    return table.ravel(), sum(row.n for row in rows)


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """Runs of strings with one shared anchor and where they stand, packed by the part they are dealt to.

    Equal stretches of documents that a task holds together are sent once. ``stretches`` has the chunk,
    size and number of places of each, ``places`` the document and first byte of each place.
    """
    table, n = _shared_anchors(docs, length)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    parts = n // PART_ANCHORS + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in portions(batches):
            found: dict[bytes, list] = {}
            chunks = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, first, last, slots = _anchors_of(text, length)
                bits = slots >> SEEN_BITS - FILTER_BITS
                keep = (table[bits >> 3] >> (7 - (bits & 7))) & 1 > 0
                for a, b, chunk in zip(first[keep].tolist(), (last[keep] + length - 1).tolist(),
                                       (slots[keep] * (parts * CHUNKS) >> SEEN_BITS).tolist(), strict=True):
                    places = found.setdefault(data[a:b], [])
                    if not places:
                        chunks.append(chunk)
                    places += doc, a
            order = np.argsort(chunks, kind="stable")
            strings, places = list(found), list(found.values())
            chunks = np.array(chunks, np.int64)[order]
            cuts = np.flatnonzero(np.diff(chunks // CHUNKS, prepend=-1, append=-1)).tolist()
            rows: tuple[list, ...] = ([], [], [], [])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own = order[a:b].tolist()
                letters, where = [strings[i] for i in own], [places[i] for i in own]
                stretches = np.array([chunks[a:b] % CHUNKS, [*map(len, letters)], [len(w) // 2 for w in where]])
                for column, value in zip(rows, (
                        chunks[a] // CHUNKS, zstandard.compress(b"".join(letters), 1), _pack(stretches),
                        _pack(np.array([*chain.from_iterable(where)], np.int64).reshape(-1, 2).T.copy())), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int64()), *(pa.array(r, pa.binary()) for r in rows[1:])],
                names=["part", "letters", "stretches", "places"])

    return docs.mapInArrow(find, "part long, letters binary, stretches binary, places binary")


def _unpacked(letters: bytes, stretches: bytes, places: bytes) -> Iterator[tuple]:
    """Chunk, bytes, documents and places of each stretch."""
    chunks, sizes, counts = _unpack(stretches, 3)
    data, (docs, starts) = zstandard.decompress(letters), _unpack(places, 2).tolist()
    ends, lasts = np.cumsum(sizes), np.cumsum(counts)
    for chunk, a, b, i, j in zip(*(c.tolist() for c in (chunks, ends - sizes, ends, lasts - counts, lasts)), strict=True):
        yield chunk, data[a:b], docs[i:j], starts[i:j]


def _repeats(length: int):
    """Reads packed stretches in order of their parts and yields what earlier documents have too."""
    def spans(rows: list[tuple], first: dict[bytes, int]) -> pa.RecordBatch:
        index = RunIndex(list(first), np.array(list(first.values())), length)
        owners = dict(zip(first, index.first_owners(), strict=True))
        out: tuple[list, list, list] = [], [], []
        for _, data, docs, places in rows:
            known = owners[data]
            least, most = int(known.min()), int(known.max())
            for doc, place in zip(docs, places, strict=True):
                if doc > most:
                    cuts = [(0, len(data))]
                elif doc <= least:
                    continue
                else:
                    edges = np.flatnonzero(np.diff(known < doc, prepend=False, append=False))
                    cuts = [(a, b + length - 1) for a, b in edges.reshape(-1, 2).tolist()]
                for a, b in cuts:
                    for column, value in zip(out, (doc, place + a, place + b), strict=True):
                        column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["id", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(packed, key=itemgetter(0)):
            stretches = sorted((s for row in group for s in _unpacked(*row[1:])), key=itemgetter(0))
            rows, first, size = [], {}, 0
            for _, chunk in groupby(stretches, key=itemgetter(0)):
                for row in chunk:
                    rows.append(row)
                    if row[1] not in first:
                        size += len(row[1]) + 1
                    first[row[1]] = min(first.get(row[1], row[2][0]), *row[2])
                if size > CHUNK_BYTES:
                    yield spans(rows, first)
                    rows, first, size = [], {}, 0
            if rows:
                yield spans(rows, first)
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 50) -> DataFrame:
    """Cut every byte out of a text that lies in a string of ``length`` bytes an earlier one has.

    Texts are UTF-8 bytes and ``earlier`` is by ``id_col``, an integer. Strings are judged on the
    texts as given and never run over the end of one. Returns ``id_col, n_bytes long, removed
    array<(from, to)>`` (bytes, joined where they touch) and ``kept binary``, which may cut letters of
    several bytes; one row per input row. A null text is empty. Rows with equal ids don't count as
    earlier than each other, and what is removed from one is removed from all at the same places;
    rows with a null id are kept whole.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    stretches = _stretches(docs.where(F.col("id").isNotNull()), length)
    spans = (stretches.repartition("part").sortWithinPartitions("part")
             .mapInArrow(_repeats(length), "id long, from long, to long"))
    spans = staged(spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans")),
                   "repeat-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(*(batch.column(c).to_pylist() for c in ("text", "spans")), strict=True):
                data, joined, parts, at = (text or "").encode(), [], [], 0
                for span in found or []:
                    a, b = span["from"], min(span["to"], len(data))
                    if joined and a <= joined[-1]["to"]:
                        joined[-1]["to"] = max(b, joined[-1]["to"])
                    elif a < b:
                        joined.append({"from": a, "to": b})
                for span in joined:
                    parts.append(data[at:span["from"]])
                    at = span["to"]
                sizes.append(len(data))
                removed.append(joined)
                kept.append(b"".join(parts) + data[at:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct(
                    {"from": pa.int64(), "to": pa.int64()}))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "removed", "kept"])

    return (docs.join(spans, "id", "left")
            .mapInArrow(cut, "id long, n_bytes long, removed array<struct<from:long,to:long>>, kept binary")
            .withColumnRenamed("id", id_col))
