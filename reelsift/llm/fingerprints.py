"""Fingerprints of whole texts by locally consistent parsing.

Deterministic coin tossing cuts a text into phrases of a few characters, and the string of phrase
names into phrases again, level by level. Where a cut falls depends on a few neighbours only, so
equal passages get the same names inside, wherever they stand in a text. A fingerprint keeps the
smallest name in each of a fixed number of ranges: the share of places in which two fingerprints
agree estimates the share of phrases that the texts have in common. The shortest phrases, which
unrelated texts share too, come last in each range, so they count where longer ones leave gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import portions
from reelsift.llm.shingles import mixed
from reelsift.session import prepare

BITS, DIGITS = 6, 3
PLACES = 1 << BITS
LEVELS = 3               # phrases of about 3, 10 and 30 characters
_LAST = np.uint64(1 << (63 - BITS))  # the bit that puts names last in their range
_PLACES = np.arange(PLACES, dtype=np.uint64) << np.uint64(64 - BITS)
_WEIGHTS = np.random.default_rng(6).integers(0, 2**63, 256).astype(np.uint64) | np.uint64(1)


def _tossed(x: np.ndarray) -> np.ndarray:
    """Labels from the lowest bit in which each value differs from the one before it.

    Neighbours that differ keep different labels, and a round leaves about log2 as many labels.
    """
    differ = x[1:] ^ x[:-1]
    lowest = (differ & -differ).astype(np.float64)  # a power of 2, so its exponent is the place
    place = ((lowest.view(np.int64) >> 52) & 1023) + 1 & 63
    labels = np.zeros(len(x), np.uint8)
    labels[1:] = 2 * place + ((x[1:] >> place) & 1)
    return labels


def _toss_table() -> np.ndarray:
    """Three more rounds act on labels below 128 only, so a round is a look-up of two of them."""
    before, now = np.divmod(np.arange(128 * 128), 128)
    differ = before ^ now
    place = np.log2(np.maximum(differ & -differ, 1)).astype(int)
    return (2 * place + ((now >> place) & 1)).astype(np.uint8)


_TOSS = _toss_table()


def phrases(names: np.ndarray) -> np.ndarray:
    """Names of the phrases that a string of names is cut into, at the peaks of its labels.

    A run of one name, or of a few that keep recurring, has no peak or many alike: it stays whole
    or becomes a run of equal phrases.
    """
    if len(names) < 2:
        return names
    labels = _tossed(names.view(np.int64))
    for _ in range(3):
        labels[1:] = _TOSS.take(labels[:-1] * np.int16(128) + labels[1:])
    peak = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cuts = np.concatenate([[0], np.flatnonzero(peak) + 1])
    inside = np.arange(len(names)) - np.repeat(cuts, np.diff(np.append(cuts, len(names))))
    return mixed(np.add.reduceat(names * _WEIGHTS.take(inside & 255), cuts))


def _smallest(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest name of each range, and how many ranges ahead it was found if that one is empty."""
    names = np.sort(names)
    value = names[np.searchsorted(names, _PLACES) % len(names)]
    return value, (value >> np.uint64(64 - BITS)) - np.arange(PLACES, dtype=np.uint64)


def fingerprint(text: str | None) -> str:
    """``PLACES`` numbers of ``DIGITS`` hexadecimal digits; all 0 for a null or empty text."""
    if not text:
        return "0" * (PLACES * DIGITS)
    names, levels = mixed(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)), []
    for _ in range(LEVELS):
        names = phrases(names)
        levels.append(names)
    longer = np.concatenate(levels[1:]) & ~_LAST
    value, ahead = _smallest(longer)
    if ahead.any():  # with a longer phrase in every range, the shortest ones change nothing
        value, ahead = _smallest(np.concatenate([longer, levels[0] | _LAST]))
    value = mixed(value + ahead) >> np.uint64(64 - 4 * DIGITS)
    return "".join([f"{v:03x}" for v in value.tolist()])


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to a new name.

    All other columns are kept. Equal texts have equal fingerprints; null counts as empty.
    """
    prepare(docs.sparkSession)
    rest = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, column=len(rest)):
            found = [pa.array([fingerprint(t) for t in batch.column(c).to_pylist()], pa.string())
                     for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *found],
                                             names=[*rest, *columns.values()])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest]
    kinds += [f"`{c}` string" for c in columns.values()]
    return docs.select(*rest, *columns).mapInArrow(run, ", ".join(kinds))


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two fingerprints agree, from 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: F.substring(
        a, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(PLACES))
