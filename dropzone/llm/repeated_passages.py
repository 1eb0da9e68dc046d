"""Removes passages that occur more than once in a collection, byte for byte.

A byte goes if a string of ``WINDOW`` bytes that covers it starts anywhere else
in the collection too. All these strings are judged, in two steps.

Each string is led by its anchor, the piece of ``ANCHOR`` bytes inside it with the
smallest hash. Neighbouring strings mostly share an anchor and form a run; equal
strings always have equal anchors. A run whose anchor is nowhere else holds no
repeated string, and a run that occurs elsewhere as a whole holds only repeated
ones. What remains are runs that agree with others in part, at the edges of
repeated passages. Only their strings are hashed and counted one by one.

Anchors, runs and strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, saved, unused_name
from dropzone.llm.word_hashes import hash_runs, text_blocks

WINDOW = 200
ANCHOR = 100
PIECE_BYTES = 2 << 20  # longer texts are read in overlapping pieces
RESULTS = ("n_bytes", "n_removed", "n_spans", "kept")
RUN = "array<struct<anchor:bigint,whole:bigint,start:int,count:int>>"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], bytes]]:
    """Joined texts with the number of each text in them and where it starts in its whole text."""
    numbers, offsets, bodies, size = [], [], [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - WINDOW + 1), PIECE_BYTES):
            body = text[offset : offset + PIECE_BYTES + WINDOW - 1]
            numbers.append(number)
            offsets.append(offset)
            bodies.append(body)
            size += len(body)
            if size >= PIECE_BYTES:
                yield numbers, offsets, bodies
                numbers, offsets, bodies, size = [], [], [], 0
    if bodies:
        yield numbers, offsets, bodies


def find_runs(bodies: list[bytes]) -> tuple[np.ndarray, ...]:
    """The runs of a few texts: text, anchor hash, hash of the whole run, first string, number of strings."""
    lengths = np.fromiter(map(len, bodies), np.int64, len(bodies))
    begins = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(bodies), np.uint8)
    if len(data) < WINDOW:
        return (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = hash_runs(data, places, places + ANCHOR)
    # The low bits tell equal hashes apart by place, so the first of them leads.
    led = sliding_minimum(hashes >> np.uint64(24) << np.uint64(24) | places.astype(np.uint64), WINDOW - ANCHOR + 1)
    anchors = (led & np.uint64((1 << 24) - 1)).astype(np.int64)
    inside = np.zeros(len(anchors) + 1, np.int64)
    long_enough = lengths >= WINDOW
    np.add.at(inside, begins[long_enough], 1)
    np.add.at(inside, (begins + lengths - WINDOW + 1)[long_enough], -1)
    inside = np.cumsum(inside)[:-1] > 0
    first = inside.copy()
    first[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    first[begins[long_enough]] = True
    starts = np.flatnonzero(first)
    stops = np.r_[starts[1:], len(anchors)]
    owner = np.searchsorted(begins, starts, side="right") - 1
    stops = np.minimum(stops, (begins + lengths - WINDOW + 1)[owner])
    return owner, hashes[anchors[starts]], hash_runs(data, starts, stops + WINDOW - 1), starts - begins[owner], stops - starts


def listed(owner: np.ndarray, texts: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """Rows of columns, sorted by owner, as one list of structs for each text."""
    ends = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns)))


def text_runs(text: Column) -> Column:
    """The runs of each text."""

    @F.arrow_udf(RUN)
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = []
            for block in text_blocks(body.as_py() for body in texts):
                found = []
                for numbers, offsets, bodies in pieces(block):
                    owner, anchor, whole, start, count = find_runs(bodies)
                    found.append((np.array(numbers)[owner], anchor, whole, start + np.array(offsets)[owner], count))
                owner, anchor, whole, start, count = map(np.concatenate, zip(*found, strict=True))
                columns = {"anchor": anchor.view(np.int64), "whole": whole.view(np.int64)}
                columns |= {"start": start.astype(np.int32), "count": count.astype(np.int32)}
                done.append(listed(owner, len(block), columns))
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.struct([])))

    return runs(text)


def run_windows(text: Column, starts: Column, counts: Column) -> Column:
    """The place and hash of every string in the runs of a text."""

    @F.arrow_udf("array<struct<place:int,window:bigint>>")
    def windows(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, firsts, lengths in batches:
            done = []
            for body, first, length in zip(texts, firsts, lengths, strict=True):
                data = np.frombuffer(body.as_py().encode(), np.uint8)
                first, length = np.array(first.as_py(), np.int64), np.array(length.as_py(), np.int64)
                places = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
                hashes = hash_runs(data, places, places + WINDOW).view(np.int64)
                done.append(listed(np.zeros(len(places)), 1, {"place": places.astype(np.int32), "window": hashes}))
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.struct([])))

    return windows(text, starts, counts)


def cut(text: Column, starts: Column, counts: Column) -> Column:
    """Each text without the bytes that its repeated strings cover."""

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, firsts, lengths in batches:
            rows = []
            for body, first, length in zip(texts, firsts, lengths, strict=True):
                data = (body.as_py() or "").encode()
                spans = sorted(zip(first.as_py() or (), length.as_py() or (), strict=True))
                kept, end, removed, n_spans = [], 0, 0, 0
                for start, count in spans:
                    stop = start + count + WINDOW - 1
                    if start > end or not n_spans:
                        kept.append(data[end:start])
                        n_spans += 1
                        end = start
                    if stop > end:
                        removed += stop - end
                        end = stop
                rows.append((len(data), removed, n_spans, b"".join(kept) + data[end:]))
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(RESULTS))

    return keep(text, starts, counts)


def whole_characters(kept: Column) -> Column:
    """Remaining bytes as text, without characters of which only a part remains."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            yield pa.array([(body.as_py() or b"").decode("utf-8", "ignore") for body in bodies], pa.string())

    return decode(kept)


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Where repeated strings start: ``key``, ``start``, ``count`` for texts in columns ``key`` and ``text``."""
    runs = texts.where(F.octet_length("text") >= WINDOW).select("key", F.explode(text_runs(F.col("text"))).alias("run"))
    runs = runs.select("key", "run.*")
    anchors = saved(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = saved(runs.join(anchors, "anchor"), "runs")

    wholes = shared.groupBy("anchor", "whole")
    wholes = saved(wholes.agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "count")).alias("one")), "wholes")
    # Runs that differ around one anchor may share some strings. One of each different run is enough to find
    # them, and only runs that occur once still need the answer.
    mixed = saved(wholes.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor"), "mixed")
    parts = wholes.join(mixed, "anchor").select("one.*", (F.col("n") == 1).alias("open"))
    parts = parts.groupBy("key", "open").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    bodies = texts.join(parts, "key").dropDuplicates(["key", "open"])
    found = F.explode(run_windows(F.col("text"), F.col("runs.start"), F.col("runs.count")))
    windows = saved(bodies.select("key", "open", found.alias("w")).select("key", "open", "w.*"), "windows")
    twice = saved(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "repeated")
    single = windows.where("open").join(twice, "window").select("key", F.col("place").alias("start"), F.lit(1).alias("count"))

    repeated = wholes.where("n > 1").select("anchor", "whole")
    return shared.join(repeated, ["anchor", "whole"]).select("key", "start", "count").unionAll(single)


def remove_repeated_passages(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Texts are judged as UTF-8; a null text counts as empty. Strings never cross
    from one text into the next, and all copies of a repeated string go, so
    equal texts of at least ``WINDOW`` bytes leave nothing. Input columns named
    like a result are replaced.
    """
    key = F.xxhash64(F.coalesce(quoted(text), F.lit("")))
    spans = repeated_strings(documents.select(key.alias("key"), quoted(text).alias("text")))
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "count")).alias("spans"))
    kept = [name for name in documents.columns if name.lower() not in RESULTS]
    held, body = unused_name(documents, "key"), unused_name(documents, "body")
    joined = documents.select(*map(quoted, kept), quoted(text).alias(body), key.alias(held))
    joined = joined.join(spans.withColumnRenamed("key", held), held, "left")
    result = cut(F.col(body), F.col("spans.start"), F.col("spans.count"))
    done = joined.select(*map(quoted, kept), result.alias(held))
    return done.select(*map(quoted, kept), *[F.col(held)[name].alias(name) for name in RESULTS])
