"""Text normalisation through a SentencePiece model's compiled character map, with alignment.

The map is a double-array trie over UTF-8 followed by the replacements it points to.  At each
position the longest matching prefix is replaced; a character without a match stays.
"""

from __future__ import annotations

import struct

import numpy as np

SPACE = "▁"


class CharMap:
    """Normaliser of one model; ``spec`` is its normaliser specification."""

    def __init__(self, spec):
        self.spec = spec
        blob = spec.precompiled_charsmap
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size :]

    def longest(self, raw: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``raw[at:]`` and what replaces it.

        A unit holds its own label in the low byte, a leaf flag in bit 8 and, from bit 10 on,
        the offset to its children, scaled by 256 if bit 9 is set; a leaf's unit is its value.
        """
        if not self.units:
            return None

        def children(unit: int) -> int:
            return (unit >> 10) << (8 if unit & 0x200 else 0)

        found, node = None, children(self.units[0])
        for i in range(at, len(raw)):
            node ^= raw[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != raw[i]:
                break
            unit = self.units[node]
            node ^= children(unit)
            if unit & 0x100:
                value = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[value : self.replacements.index(0, value)]
        return found

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the byte of ``text`` it comes from."""
        raw, at = text.encode(), 0
        out: list[tuple[bytes, list[int]]] = []
        while at < len(raw):
            hit = self.longest(raw, at)
            if hit:
                size, new = hit
                out.append((new, [at] * len(new)))
            else:
                size = 1 if raw[at] < 0x80 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
                out.append((raw[at : at + size], list(range(at, at + size))))
            at += size
        chars = b"".join(c for c, _ in out)
        source = [s for _, from_ in out for s in from_]
        mark = SPACE.encode() if self.spec.escape_whitespaces else b" "
        trim = self.spec.remove_extra_whitespaces
        made, origin = bytearray(), []
        if trim:
            lead = len(chars) - len(chars.lstrip(b" "))
            chars, source = chars[lead:], source[lead:]
            kept = len(chars.rstrip(b" "))
            at = source[kept] if kept < len(chars) else at
            chars, source = chars[:kept], source[:kept]
        if self.spec.add_dummy_prefix and chars:
            made += mark
            origin += [source[0]] * len(mark)
        for i, c in enumerate(chars):
            if c != 0x20:
                made.append(c)
                origin.append(source[i])
            elif not (trim and chars[i - 1] == 0x20):
                made += mark
                origin += [source[i]] * len(mark)
        return made.decode("utf-8", "replace"), np.array([*origin, at], dtype=np.int64)
