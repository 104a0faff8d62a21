"""Range coder for blocks of token ids, driven by a mix of three predictions.

A block is cut into lanes, which are coded side by side: each step codes one id of every lane with
whole-array operations. All lanes share one model, which is brought up to date between rounds of
steps and starts afresh with each block:

* order 0: how often each id has come so far;
* order 1: the id that last followed the previous id;
* order 2: the id that last followed the previous two ids (hashed).

The two predicted ids get extra room in the order-0 distribution, as much as predictions of equal
confidence have earned so far. Everything is integer arithmetic, so a block decodes alike anywhere.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

HEADER = struct.Struct("<4sIIII")  # magic, ids, size of the vocabulary, lanes, CRC-32 of the ids
MAGIC = b"RIC1"
LANES, LANE_STEPS, ROUND = 4096, 256, 32
BASE = 1 << 20          # room of the order-0 distribution
MOST_EXTRA = 1 << 23    # ... and at most, of each prediction
SURE = 7                # highest confidence of a prediction
CONTEXTS = 1 << 18
FULL = np.uint64(1 << 32)
LOW = np.uint64((1 << 32) - 1)
HALF = np.uint64(32)


def _rounds(steps: int) -> Iterator[tuple[int, int]]:
    """Short rounds first, while the model knows little."""
    start, length = 0, 1
    while start < steps:
        yield start, min(start + length, steps)
        start, length = start + length, min(2 * length, ROUND)


class Model:
    """What both directions know before a round of steps."""

    def __init__(self, vocabulary: int):
        self.counts = np.zeros(vocabulary, np.int64)
        self.after_one = np.zeros(vocabulary, np.int64)    # predicted id * 8 + confidence
        self.after_two = np.zeros(CONTEXTS, np.int64)
        self.seen = np.ones((2, 64), np.int64)             # right answers by confidence
        self.missed = np.full(64, 4, np.int64)
        self.refresh()

    def refresh(self) -> None:
        total = max(1, int(self.counts.sum()))
        room = 1 + self.counts * (BASE - len(self.counts)) // total
        self.starts = np.concatenate([[0], np.cumsum(room)])
        self.size = int(self.starts[-1])
        self.extra = np.minimum(self.size * self.seen // self.missed, MOST_EXTRA)

    def predict(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
        """Predicted ids after contexts, their extra room, and where all of it was looked up."""
        context = (one * 40503 + two * 30011) & (CONTEXTS - 1)
        first, second = self.after_one[one], self.after_two[context]
        sure = (second & 7) * 8 + (first & 7)
        first, second = first >> 3, second >> 3
        extra_first = self.extra[0][sure] * (first != second)
        return first, second, extra_first, self.extra[1][sure], context, sure

    def place(self, ids: np.ndarray, first: np.ndarray, second: np.ndarray,
              extra_first: np.ndarray, extra_second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in the mixed distribution."""
        start = self.starts[ids]
        width = self.starts[ids + 1] - start
        start = start + extra_first * (first < ids) + extra_second * (second < ids)
        return start, width + extra_first * (first == ids) + extra_second * (second == ids)

    def learn(self, ids: np.ndarray, one: np.ndarray, first: np.ndarray, second: np.ndarray,
              context: np.ndarray, sure: np.ndarray) -> None:
        """Take in a round. Where a context came more than once, its last id counts."""
        self.counts += np.bincount(ids, minlength=len(self.counts))
        right_two = ids == second
        right_one = (ids == first) & ~right_two
        self.seen[0] += np.bincount(sure[right_one], minlength=64)
        self.seen[1] += np.bincount(sure[right_two], minlength=64)
        self.missed += np.bincount(sure[~(right_one | right_two)], minlength=64)
        self.after_one[one] = ids * 8 + np.minimum((sure & 7) + 1, SURE) * (ids == first)
        self.after_two[context] = ids * 8 + np.minimum((sure >> 3) + 1, SURE) * right_two
        self.refresh()


def _narrow(low: np.ndarray, width: np.ndarray, at: np.ndarray) -> None:
    """Shift the settled upper half out of the lanes ``at``, whose width fell below 32 bits.

    A lane whose interval still crosses a 32-bit boundary gives up the part beyond it.
    """
    l, w = low[at], width[at]
    crosses = (l >> HALF) != ((l + w - np.uint64(1)) >> HALF)
    w = np.where(crosses, FULL - (l & LOW), w)
    low[at], width[at] = l << HALF, w << HALF


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids below ``vocabulary``; the result is self-contained and checksummed."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n = len(ids)
    lanes = max(1, min(LANES, -(-n // LANE_STEPS)))
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    before = np.vstack([np.zeros((2, lanes), np.int64), grid])
    model = Model(vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out_lanes, out_words = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in _rounds(steps):
        now, one, two = grid[a:b].ravel(), before[a + 1:b + 1].ravel(), before[a:b].ravel()
        first, second, extra_first, extra_second, context, sure = model.predict(one, two)
        start, room = model.place(now, first, second, extra_first, extra_second)
        total = (model.size + extra_first + extra_second).astype(np.uint64).reshape(b - a, lanes)
        start = start.astype(np.uint64).reshape(b - a, lanes)
        room = room.astype(np.uint64).reshape(b - a, lanes)
        for t in range(b - a):
            unit = width // total[t]
            low += unit * start[t]
            width = unit * room[t]
            at = np.flatnonzero(width < FULL)
            out_lanes.append(at)
            out_words.append(low[at] >> HALF)
            _narrow(low, width, at)
        model.learn(now, one, first, second, context, sure)
    # A decoder is two words ahead of the encoder: put each lane's words where it will read them.
    lane = np.concatenate([*out_lanes, np.repeat(np.arange(lanes), 2)])
    words = np.concatenate([*out_words, np.stack([low >> HALF, low & LOW], 1).ravel()])
    order = np.argsort(lane.astype(np.uint16), kind="stable")
    ends = np.cumsum(np.bincount(lane, minlength=lanes))
    heads = np.concatenate([[0], ends[:-1]])
    is_head = np.zeros(len(lane), bool)
    is_head[heads], is_head[heads + 1] = True, True
    is_tail = np.zeros(len(lane), bool)
    is_tail[ends - 1], is_tail[ends - 2] = True, True
    read = np.empty(len(lane), np.uint64)
    read[order[~is_tail]] = words[order[~is_head]]
    body = np.concatenate([words[order[is_head]], read[:len(lane) - 2 * lanes]]).astype("<u4")
    return HEADER.pack(MAGIC, n, vocabulary, lanes, zlib.crc32(ids)) + body.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block, as little-endian unsigned 32-bit integers; fails if they are damaged."""
    magic, n, vocabulary, lanes, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    words = np.frombuffer(block, "<u4", offset=HEADER.size).astype(np.uint64)
    code = (words[0:2 * lanes:2] << HALF) | words[1:2 * lanes:2]
    words = np.concatenate([words[2 * lanes:], np.zeros(lanes, np.uint64)])
    steps, at_word = -(-n // lanes), 0
    before = np.zeros((steps + 2, lanes), np.int64)
    model = Model(vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    for a, b in _rounds(steps):
        by_place = np.repeat(np.arange(vocabulary), np.diff(model.starts))
        known = []
        for t in range(a, b):
            guess = model.predict(before[t + 1], before[t])
            first, second, extra_first, extra_second = guess[:4]
            total = model.size + extra_first + extra_second
            unit = width // total.astype(np.uint64)
            place = np.minimum(((code - low) // unit).astype(np.int64), total - 1)
            # Take out the extra room, which lies behind each predicted id's own.
            end = model.starts[second + 1] + extra_first * (first < second)
            place -= np.minimum(np.maximum(place - end + 1, 0), extra_second)
            end = model.starts[first + 1]
            place -= np.minimum(np.maximum(place - end + 1, 0), extra_first)
            ids = by_place[place]
            start, room = model.place(ids, first, second, extra_first, extra_second)
            low += unit * start.astype(np.uint64)
            width = unit * room.astype(np.uint64)
            at = np.flatnonzero(width < FULL)
            _narrow(low, width, at)
            code[at] = (code[at] << HALF) | words[at_word:at_word + len(at)]
            at_word += len(at)
            before[t + 2] = ids
            known.append((first, second, guess[4], guess[5]))
        first, second, context, sure = (np.concatenate(x) for x in zip(*known, strict=True))
        model.learn(before[a + 2:b + 2].ravel(), before[a + 1:b + 1].ravel(), first, second,
                    context, sure)
    ids = before[2:].T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids is damaged: its checksum differs")
    return ids
