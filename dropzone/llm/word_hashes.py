"""64-bit numbers for the words of many texts at once.

A word is a run of bytes from a chosen set. Its number is a polynomial in its
bytes, taken from running sums over a whole block of texts, so no word becomes a
Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# Digits, letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def scrambled(values: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly, by a fixed reversible mix."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, modulo 2**64, from a table that grows with the longest block."""
    if len(POWERS.get(base, ())) < size:
        table = np.full(-(-size // BLOCK_BYTES) * BLOCK_BYTES, base, np.uint64)
        table[0] = 1
        POWERS[base] = np.cumprod(table, out=table)
    return POWERS[base][:size]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each run of bytes from a start up to an end; equal runs have equal numbers."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(STEP, len(data)), out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * powers(BACK, len(data))[starts] + (ends - starts).astype(np.uint64))


class HashedTexts:
    """The words of a block of texts: their numbers, places in the joined bytes, and the first word of each text."""

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray = NOT_SPACE):
        # A space after each text keeps words from crossing into the next.
        self.data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        inside = np.zeros(len(self.data) + 1, bool)
        inside[1:] = word_bytes[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.numbers = hash_runs(self.data, self.starts, self.ends)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.firsts) - 1


def text_blocks(texts: Iterable[str | None], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Texts as UTF-8 bytes, in lists of about ``size`` bytes; null counts as empty."""
    block, held = [], 0
    for text in texts:
        block.append((text or "").encode())
        held += len(block[-1]) + 1
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block
