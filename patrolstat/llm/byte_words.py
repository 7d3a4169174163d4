"""Find and hash the words of many texts at once, as arrays over their UTF-8 bytes.

Words end at single-byte characters, which no other UTF-8 character contains,
so bytes give the same words as characters do. Two different words get the
same 64-bit hash with a chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 17
GROUP_BYTES = 4 << 20
WHOLE = 1 << 64
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, WHOLE)
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)
WHITE_SPACE = b" \t\n\v\f\r"


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> SHIFT)) * ODD
    return (values ^ (values >> SHIFT)) * ODD


def powers(base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(PIECE - 1, base, np.uint64)))


UP, DOWN = powers(BASE), powers(INVERSE)


@dataclass
class Words:
    """The words of some texts; text i has those from ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class WordFinder:
    """Splits texts at the given bytes, a line feed among them."""

    def __init__(self, breaks: bytes = WHITE_SPACE, fold_case: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(breaks)] = False
        self.codes = mixed(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self.codes[ord("A") : ord("Z") + 1] = self.codes[ord("a") : ord("z") + 1]

    def find(self, texts: list[bytes]) -> Words:
        """All words, hashed as a polynomial of their bytes: a difference of running sums."""
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        marks, sums, scales = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
        carry, within = np.zeros(1, np.uint64), False
        for at in range(0, len(data), PIECE):
            part = data[at : at + PIECE]
            inside = self.inside[part]
            running = np.empty(len(part) + 1, np.uint64)
            running[0] = 0
            np.cumsum(self.codes[part] * UP[: len(part)], out=running[1:])
            running = running * np.uint64(pow(BASE, at, WHOLE)) + carry
            change = np.flatnonzero(inside != np.append(within, inside[:-1]))
            marks.append(change + at)
            sums.append(running[change])
            scales.append(pow(INVERSE, at, WHOLE))
            carry, within = running[-1:], inside[-1]
        edges, totals = np.concatenate(marks), np.concatenate(sums)
        starts, ends = edges[::2], edges[1::2]
        values = (totals[1::2] - totals[::2]) * DOWN[starts % PIECE] * np.array(scales, np.uint64)[starts // PIECE]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        return Words(mixed(values + (ends - starts).astype(np.uint64)), np.searchsorted(starts, begins))


def text_groups(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Texts as bytes, a few megabytes at a time, and which they are; null counts as empty.

    A longer text is a group of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1, dtype=np.int64)
    begin, before = 0, 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
        yield slice(begin, end), [t or b"" for t in texts[begin:end].cast(pa.binary()).to_pylist()]
        begin, before = end, int(ends[end - 1])


def sequence_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values from each position on, by doubling."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    out, taken, block, size, factor = values, 0, values, 1, BASE
    while size <= n:
        if n & size:
            out = block[taken:] + (out[: len(block) - taken] * np.uint64(factor) if taken else np.uint64(0))
            taken += size
        if 2 * size <= n:
            block = block[:-size] * np.uint64(factor) + block[size:]
        size, factor = 2 * size, factor * factor % WHOLE
    return mixed(out)
