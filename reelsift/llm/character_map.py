"""Normalisation by a SentencePiece model's compiled character map, with the source of every byte.

The map is a double-array trie over UTF-8 bytes followed by the replacements, each ended by a NUL.
At every place in a text the longest entry that starts there is replaced; a character without an
entry stays. Besides the new text the result names the byte of the source that each byte came from,
so that anything found in the new text can be shown in the old one.
"""

from __future__ import annotations

import numpy as np

BOUNDARY = "▁"  # how SentencePiece writes a space


class CharacterMap:
    """The map and space rules of a model's ``NormalizerSpec``."""

    def __init__(self, spec):
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little")
        self.trie = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]
        self.prefix, self.trims = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.plain = not self.trie and not self.trims

    def _child(self, node: int, letter: int) -> int:
        """The trie node that ``letter`` leads to, or 0."""
        unit = self.trie[node]
        child = node ^ ((unit >> 10) << ((unit >> 6) & 8)) ^ letter
        return child if child < len(self.trie) and self.trie[child] & 0x800000FF == letter else 0

    def longest(self, data: bytes) -> tuple[int, bytes]:
        """Length of the longest entry that ``data`` starts with, and its replacement."""
        node, found = 0, (0, b"")
        for n, letter in enumerate(data if self.trie else b"", 1):
            node = self._child(node, letter)
            if not node:
                break
            if self.trie[node] >> 8 & 1:
                unit = self.trie[node]
                at = self.trie[node ^ ((unit >> 10) << ((unit >> 6) & 8))] & 0x7FFFFFFF
                found = n, self.replacements[at:self.replacements.index(b"\0", at)]
        return found

    def _pieces(self, data: bytes):
        """``(place, length, new bytes)`` of each replaced entry or kept character, in order."""
        at = 0
        while at < len(data):
            length, new = self.longest(data[at:at + 64])
            if not length:
                length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at:at + length]
            yield at, length, new
            at += length

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model reads it, with plain spaces for boundaries, and its alignment.

        The alignment has the source byte of each new byte and one more entry for the end.
        """
        data = text.encode()
        if self.plain and BOUNDARY not in text:
            origin = np.arange(len(data) + 1)
            if not data or not self.prefix:
                return text, origin
            return " " + text, np.append(0, origin)
        new, origin, used = bytearray(), [], 0
        mark = BOUNDARY.encode()
        started, after_space = False, self.trims
        for at, length, part in self._pieces(data):
            if not started and not (self.trims and part == b" "):
                started = True
                if self.prefix:
                    new += b" "
                    origin.append(at)
            if after_space:
                part = part.lstrip(b" ")
            if self.trims and part:
                after_space = part.endswith(b" ")
            part = part.replace(mark, b" ")
            new += part
            origin += [at] * len(part)
            used = at + length
        while self.trims and new.endswith(b" "):
            new.pop()
            used = origin.pop()
        return new.decode(), np.array([*origin, used])
