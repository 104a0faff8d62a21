"""Find the places of a text where a few words repeat over and over, and cut the repeats out.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that is at
least four periods long and that no neighbouring word can extend. Periods below ``SCAN`` are looked
for directly, which also maps the highly periodic regions. Longer ones are found at scales ``t`` of 8,
16, 32, ... words, each for periods from ``t`` to ``2 t - 1``:

* Every stretch of ``t`` words has a hash. A place is selected if its own stretch or the one ``t``
  words on has the least hash of all that start between them, highly periodic stretches left out.
  The choice depends only on the next ``2 t`` words, so equal surroundings are selected alike, and any
  ``t`` places in a row hold a selected one unless their words have a period of at most ``t / 4``.
* A selected place inside a run therefore has its next equal surroundings exactly one period later.
  Such pairs propose the periods; pairs that touch are joined and extended to the ends of the run.

All texts of a portion are searched at once, a word that occurs nowhere else standing between them.
Hashes have 64 bits. A task needs some 200 bytes for each word of its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import portions
from reelsift.session import prepare

SCAN = 8       # periods below this are found without selected places
PERIODS = 4    # least length of a run in periods
SHORTEST = 6   # least length of a run in words
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _joined(first: np.ndarray, apart: int) -> np.ndarray:
    """Hash of the stretch at each place and the one ``apart`` words on."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed[:len(first) - apart] += first[apart:]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    to_end = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(padded, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(to_end[:count], from_start[width - 1:width - 1 + count])


def _short_periods(words: np.ndarray) -> np.ndarray:
    found = []
    for period in range(1, min(SCAN, len(words))):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        runs = np.stack([edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)], axis=1)
        found.append(runs[runs[:, 1] - runs[:, 0] >= max(SHORTEST, PERIODS * period)])
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A run with period 2 has period 4 too, over the same words.
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def _selected(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The places selected at a scale; ``runs`` holds those with shorter periods."""
    periodic = runs[(PERIODS * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    depth = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(depth, periodic[:, 0], 1)
    np.add.at(depth, periodic[:, 1] - scale + 1, -1)
    nothing = np.iinfo(np.uint64).max
    usable = np.where(np.cumsum(depth)[:-1] > 0, nothing, hashes)
    least = _least(usable, scale + 1)
    return np.flatnonzero((least < nothing)
                          & ((least == usable[:len(least)]) | (least == usable[scale:])))


def _long_periods(levels: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """Runs with periods from ``scale`` to ``2 * scale - 1``; level ``j`` hashes ``2 ** j`` words."""
    places = _selected(levels[-2], scale, runs)
    around = levels[-1][places]
    order = np.argsort(around, kind="stable")
    first, second = places[order[:-1]], places[order[1:]]
    period = second - first
    pairs = (around[order[:-1]] == around[order[1:]]) & (period >= scale) & (period < 2 * scale)
    first, period = first[pairs], period[pairs]
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    apart = (np.diff(period, prepend=0) != 0) | (np.diff(first, prepend=0) > 2 * scale)
    heads = np.flatnonzero(apart)
    start, last, period = first[heads], first[np.append(heads[1:], len(first))[:len(heads)] - 1], period[heads]
    for level in range(len(levels) - 1, -1, -1):
        hashes, step = levels[level], 1 << level
        last = last + step * (hashes[last] == hashes[last + period])
        before = np.maximum(start - step, 0)
        start = np.where((start >= step) & (hashes[before] == hashes[before + period]), before, start)
    found = np.stack([start, last + period, period], axis=1)
    return found[found[:, 1] - found[:, 0] >= PERIODS * period]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``(start, end, period)`` of every run, by start, then period.

    ``words`` are numbers, equal for equal words, with one that occurs only once behind each text;
    ``longest`` is the number of words of the longest text.
    """
    runs = _short_periods(words)
    levels = [_joined(words.astype(np.uint64) + np.uint64(1), len(words))]
    while PERIODS * SCAN <= longest and 1 << len(levels) <= 2 * longest // PERIODS:
        levels.append(_joined(levels[-1], 1 << (len(levels) - 1)))
        if len(levels) > SCAN.bit_length():
            runs = np.concatenate([runs, _long_periods(levels, 1 << (len(levels) - 2), runs)])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array) -> list[pa.Array]:
    """Per text its number of words, its runs, and its words without the repeats."""
    split = [text.split() if text else [] for text in texts.cast(pa.binary()).to_pylist()]
    counts = np.array([len(words) for words in split])
    ends = np.cumsum(counts)
    flat = pa.array([word for words in split for word in words], pa.binary())
    del split
    text_of = np.repeat(np.arange(len(counts)), counts)
    codes = np.empty(len(flat) + len(counts), np.int64)
    codes[np.arange(len(flat)) + text_of] = flat.dictionary_encode().indices.to_numpy()
    codes[ends + np.arange(len(counts))] = len(flat) + np.arange(len(counts))
    runs = find_runs(codes, int(counts.max(initial=0)))

    owner = np.searchsorted(ends + np.arange(len(counts)), runs[:, 0])
    repeated = np.zeros(len(codes) + 1, np.int32)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    kept = np.cumsum(repeated)[np.arange(len(flat)) + text_of] == 0
    starts = (ends - counts) + np.arange(len(counts))
    items = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        names=["start", "length", "period"])
    run_ends = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    word_ends = np.append(0, np.cumsum(np.bincount(text_of[kept], minlength=len(counts)))).astype(np.int32)
    words = pa.ListArray.from_arrays(pa.array(word_ends), flat.filter(pa.array(kept)))
    return [pa.array(counts), pa.ListArray.from_arrays(pa.array(run_ends), items),
            pc.binary_join(words, b" ").cast(pa.string())]


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every whole text: ``id_col, n_words, runs, collapsed``.

    Words are what white space of ASCII separates. ``runs`` lists the ``start`` (word number from 0),
    ``length`` and ``period`` of each run, by start, then period. ``collapsed`` has the words, with one
    space between, that no run contains behind its first period. A null or empty text has no words, no
    runs and an empty collapsed text. Null and repeated ids are passed through, a row for each input row.
    """
    prepare(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *_search(batch.column(1))],
                                             names=["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {id_type}, n_words bigint, runs array<{RUN}>, collapsed string"
                           ).withColumnRenamed("id", id_col)
