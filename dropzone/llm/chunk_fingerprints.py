"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 32 bytes decides where a text is split, so an
edit moves only the boundaries near it. Up to the wanted chunk length a boundary
needs more zero bits than beyond it, which keeps chunk lengths close together.
A fingerprint is the sorted set of chunk digests with their lengths, ten
characters for each chunk. The bytes that two sets share, as a part of the
smaller set, measure how far one text contains the other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dropzone.llm.word_hashes import hash_runs, text_blocks

SHORTEST, WANTED, LONGEST = 16, 48, 1024  # bytes in a chunk
STRICT_BITS, LOOSE_BITS = 7, 4  # zero bits that a boundary needs before and after WANTED bytes
WINDOW = 32  # bytes that the rolling hash sees
SIGNS = np.frombuffer(b"-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", np.uint8)
SIGN_VALUES = np.zeros(256, np.int64)
SIGN_VALUES[SIGNS] = np.arange(64)
WIDTH = 10  # characters for each chunk: 48 bits of digest, then 12 bits of length

GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)
GEAR[0] = 0  # so that the gap between two texts leaves no trace


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each position, the gear hash of the bytes up to it."""
    hashes = GEAR[data]
    width = 1
    while width < WINDOW:
        moved = hashes[:-width] << np.uint32(width)
        hashes = hashes.copy()
        hashes[width:] += moved
        width *= 2
    return hashes


def chunk_ends(strict: list[int], loose: list[int], start: int, end: int) -> list[int]:
    """The ends of the chunks of the text between two positions."""
    ends = []
    while end - start > SHORTEST:
        normal = min(start + WANTED, end)
        at = bisect_left(strict, start + SHORTEST)
        if at < len(strict) and strict[at] < normal:
            start = strict[at]
        else:
            at = bisect_left(loose, normal)
            start = min(loose[at] if at < len(loose) else end, start + LONGEST, end)
        ends.append(start)
    if start < end:
        ends.append(end)
    return ends


def fingerprint_texts(texts: list[bytes]) -> list[str]:
    """The fingerprint of each text."""
    data = np.frombuffer((b"\0" * WINDOW).join(texts), np.uint8)
    if not len(data):
        return [""] * len(texts)
    hashes = gear_hashes(data)
    loose = np.flatnonzero(hashes >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = loose[hashes[loose] >> np.uint32(32 - STRICT_BITS) == 0]
    loose_ends, strict_ends = (loose + 1).tolist(), (strict + 1).tolist()
    starts, ends, owners = [], [], []
    begin = 0
    for i, text in enumerate(texts):
        found = chunk_ends(strict_ends, loose_ends, begin, begin + len(text))
        if found:
            starts += [begin, *found[:-1]]
            ends += found
            owners += [i] * len(found)
        begin += len(text) + WINDOW
    start, end, owner = np.array(starts, np.int64), np.array(ends, np.int64), np.array(owners, np.int64)
    digest = hash_runs(data, start, end)
    value = ((digest >> np.uint64(16)) << np.uint64(12)) | (end - start).astype(np.uint64)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    shifts = np.arange(6 * (WIDTH - 1), -1, -6).astype(np.uint64)
    signs = SIGNS[((value[:, None] >> shifts) & np.uint64(63)).astype(np.int64)].tobytes().decode("ascii")
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)) * WIDTH
    return [signs[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text; null and empty texts have an empty one. Equal texts have equal ones."""

    @F.arrow_udf("string")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bodies = (body.as_py() for body in texts)
            yield pa.array([x for block in text_blocks(bodies) for x in fingerprint_texts(block)], pa.string())

    return prints(text)


def chunk_values(signs: str) -> np.ndarray:
    """The chunks of a fingerprint as numbers, in increasing order; the low 12 bits are a length."""
    values = SIGN_VALUES[np.frombuffer(signs.encode("ascii"), np.uint8)].reshape(-1, WIDTH)
    return values @ (1 << np.arange(6 * (WIDTH - 1), -1, -6, np.int64))


def contained_share(first: str, second: str) -> float:
    """Shared bytes as a part of the smaller fingerprint's; 1 for two empty ones, 0 for one."""
    a, b = chunk_values(first), chunk_values(second)
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = np.intersect1d(a, b, assume_unique=True)
    return float((shared & 4095).sum() / min((a & 4095).sum(), (b & 4095).sum()))


def containment(first: Column, second: Column) -> Column:
    """How far one text contains the other, from 0 to 1, by their fingerprints; null counts as empty."""

    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for firsts, seconds in batches:
            pairs = zip(firsts.to_pylist(), seconds.to_pylist(), strict=True)
            yield pa.array([contained_share(a or "", b or "") for a, b in pairs], pa.float64())

    return compare(first, second)
