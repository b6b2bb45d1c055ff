"""Text normalisation by a compiled character map, keeping where each byte came from.

A compiled map is a little-endian length, a double-array trie of that many
bytes over the source sequences, and the replacement strings, each ended by a
zero byte; a trie value is the position of its replacement.
"""

import re
import struct

import numpy as np


class CharacterMap:
    """Replaces, from left to right, the longest source sequence that starts at each place."""

    def __init__(self, compiled: bytes):
        self.units: tuple[int, ...] = ()
        if compiled:
            (size,) = struct.unpack_from("<I", compiled)
            self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4)
            self.replacements = compiled[4 + size :]
        mapped = bytes(b for b in range(256) if self.units and self._child(self._below(0), b) is not None)
        self.first = re.compile(b"[" + re.escape(mapped) + b"]") if mapped else None

    def _below(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10 << ((unit & 512) >> 6))

    def _child(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest mapped sequence at ``start``."""
        found, base = None, self._below(0)
        for end in range(start, len(text)):
            node = self._child(base, text[end])
            if node is None:
                break
            base = self._below(node)
            if self.units[node] & 256:
                found = end + 1 - start, self.units[base] & 0x7FFFFFFF
        if found is None:
            return None
        length, at = found
        return length, self.replacements[at : self.replacements.index(b"\0", at)]

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray | None]:
        """The normalised text and, for each of its byte positions and its end, the source position.

        The positions are None where nothing was replaced. All bytes of a
        replacement stand for the start of the sequence they replace.
        """
        if self.first is None or not self.first.search(text):
            return text, None
        out, sources, done, at = [], [], 0, 0
        while match := self.first.search(text, at):
            at = match.start()
            found = self.longest(text, at)
            if found is None:
                at += 1
                continue
            length, replacement = found
            out += [text[done:at], replacement]
            sources += [np.arange(done, at), np.full(len(replacement), at)]
            at = done = at + length
        out.append(text[done:])
        sources.append(np.arange(done, len(text) + 1))
        return b"".join(out), np.concatenate(sources)
