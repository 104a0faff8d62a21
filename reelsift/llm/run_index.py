"""A run-compressed Burrows-Wheeler index of short strings that share much of their text."""

from __future__ import annotations

import numpy as np


class RunIndex:
    """Index of ``strings`` with, for each, the ``owner`` it first came from.

    Suffixes are in order up to the end of their string. The transform is kept as runs of equal
    letters: a run's first row and where the step to the letter before leads from there. Rows whose
    suffixes agree in ``length`` letters share the smallest owner among them; it is sampled where it
    changes from one row to the next. Nothing is kept for each letter, so repeated text takes no room:
    a row's run and owner are found by search among these ends.
    """

    def __init__(self, strings: list[bytes], owners: np.ndarray, length: int):
        self.length, self.sizes = length, np.array([len(s) for s in strings])
        text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64)
        ends = np.cumsum(self.sizes + 1) - 1  # where each string ends
        text[ends] = -1  # unlike every letter, 0 included
        at = np.arange(len(text))
        end = np.repeat(ends, self.sizes + 1)

        def later(ranks: np.ndarray, by: int) -> np.ndarray:
            return np.where(at + by < end, ranks[np.minimum(at + by, len(text) - 1)], 0)

        bits = len(text).bit_length()  # of a place or a rank
        packed = 3 * bits <= 64  # then a key and its place are sorted as one number, which is much faster
        room = 64 - bits if packed else 64

        def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The places in order of their keys, equal ones as they stand, and dense ranks from 1."""
            if packed:
                keys = np.sort((keys << np.uint64(bits)) | at.astype(np.uint64))
                order, keys = (keys & np.uint64((1 << bits) - 1)).astype(np.int64), keys >> np.uint64(bits)
            else:
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
            ranks = np.empty(len(keys), np.uint64)
            ranks[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return order, ranks

        def joined(ranks: np.ndarray, count: int, by: int, width: int) -> np.ndarray:
            keys = ranks
            for i in range(1, count):
                keys = (keys << np.uint64(width)) | later(ranks, i * by)
            return keys

        letters = np.where(at < end, text + 1, 0).astype(np.uint64)  # text has no byte 255
        known = min(room // 8, length)
        order, ranks = ranked(joined(letters, known, 1, 8))
        while known <= self.sizes.max(initial=0):  # as many ranks at a time as fit into one number
            if known <= length:
                part, held = ranks, known
            order, ranks = ranked(joined(ranks, room // bits, known, bits))
            known *= room // bits
        row = np.empty_like(order)
        row[order] = at
        before = text[order - 1]
        is_start = np.concatenate([[True], before[1:] != before[:-1]])
        self.starts = np.flatnonzero(is_start)
        self.leads = row[order[self.starts] - 1]
        self.last_rows = row[ends]
        same = np.ones(len(text) - 1, bool)
        for by in {*range(0, length - held, held), length - held}:
            piece = later(part, by)[order]
            same &= piece[1:] == piece[:-1]
        is_first = np.concatenate([[True], ~same])
        classes = np.flatnonzero(is_first)
        least = np.minimum.reduceat(np.repeat(owners, self.sizes + 1)[order], classes)
        whole = (end - at)[order[classes]] >= length  # shorter suffixes are never looked up
        classes, least = classes[whole], least[whole]
        changes = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        self.owner_starts, self.owners = classes[changes], least[changes]

    def first_owners(self) -> list[np.ndarray]:
        """For each string and each of its substrings of ``length``, the smallest owner of any equal.

        Reads all strings from their ends at once, one letter a step. The row of a suffix tells the
        owner of its first ``length`` letters, so the match is known without going back to a text.
        """
        found = np.zeros((len(self.sizes), int(self.sizes.max(initial=0))), self.owners.dtype)
        live, rows = np.arange(len(self.sizes)), self.last_rows
        for step in range(1, found.shape[1] + 1):
            keep = self.sizes[live] >= step
            live, rows = live[keep], rows[keep]
            run = np.searchsorted(self.starts, rows, "right") - 1
            rows = self.leads[run] + rows - self.starts[run]
            if step >= self.length:
                found[live, self.sizes[live] - step] = self.owners[np.searchsorted(self.owner_starts, rows, "right") - 1]
        return [f[:n - self.length + 1] for f, n in zip(found, self.sizes.tolist(), strict=True)]
