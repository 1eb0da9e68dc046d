"""Hard negatives for training embeddings: rows of another label that score nearly as well as a true match.

Scores are exact integer inner products. Most pairs of rows are settled without
one: every vector is rotated at random and kept as one sign bit for each
component, with its alignment, the length of the part that lies along its
signs. The product of a row's signs with an anchor comes from counting bits, and
the Cauchy-Schwarz inequality bounds what the other part of the vector can add.
Only pairs whose interval may matter are scored.

Anchors come in blocks of a fixed size, which every task holds. Each block meets
all rows twice: once for the positives, and once for the negatives, whose wanted
scores follow from those of the positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, saved

BLOCK_ANCHORS = 1024
TILE_ROWS = 512  # rows that meet a block of anchors at a time
SCORED_PAIRS = 1 << 15  # pairs that are scored at a time
ANCHOR_BITS = 6  # bits for each rotated component of an anchor
FOUND = "anchor int, slot int, vec_id long, score long"
TRIPLES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Anchors:
    """A block of anchors: ids, labels, integer vectors, and for each some slots with limits of wanted scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(5).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit numbers."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


@dataclass(frozen=True)
class Signs:
    """Sign bits of rotated vectors, with the length along the signs and the length of the rest."""

    bits: np.ndarray
    along: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, turn: np.ndarray) -> Signs:
        turned = vectors @ turn
        along = np.abs(turned).sum(1) / np.sqrt(max(1, vectors.shape[1]))
        whole = (vectors.astype(float) ** 2).sum(1)
        return cls(packed_bits(turned > 0), along, np.sqrt(np.maximum(0, whole - along**2)))


class Estimator:
    """Intervals that hold the inner products of a block of anchors with rows."""

    def __init__(self, anchors: np.ndarray, turn: np.ndarray):
        self.turn = turn
        self.width = max(1, anchors.shape[1])
        turned = anchors @ turn
        top = (1 << (ANCHOR_BITS - 1)) - 1
        self.step = np.maximum(np.abs(turned).max(1, initial=0), 1e-9) / top
        rounded = np.rint(turned / self.step[:, None]).astype(np.int64)
        self.error = np.abs(turned - rounded * self.step[:, None]).sum(1) / np.sqrt(self.width)
        self.total = rounded.sum(1)
        shifted = rounded + top
        self.shift = top
        self.planes = [packed_bits((shifted >> k) & 1 == 1) for k in range(ANCHOR_BITS)]
        self.length2 = (anchors.astype(float) ** 2).sum(1)

    def bounds(self, rows: Signs) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest possible product of each anchor (down) with each row (across)."""
        positive = -self.shift * np.bitwise_count(rows.bits).sum(1, dtype=np.int64)[None, :]
        for k, plane in enumerate(self.planes):
            for word in range(plane.shape[1]):
                common = np.bitwise_count(plane[:, word, None] & rows.bits[None, :, word])
                positive = positive + (common.astype(np.int64) << k)
        # The anchor's component along the row's signs.
        part = (2 * positive - self.total[:, None]) * (self.step / np.sqrt(self.width))[:, None]
        error = self.error[:, None]
        smallest = np.maximum(0, np.abs(part) - error)
        across = np.sqrt(np.maximum(0, self.length2[:, None] - smallest**2))
        reach = rows.along * error + rows.rest * across
        reach += 1e-9 * (1 + np.sqrt(self.length2)[:, None] * (rows.along + rows.rest))  # for rounding
        middle = rows.along * part
        return middle - reach, middle + reach


def nth_largest(values: np.ndarray, n: int) -> np.ndarray:
    """For each line, its n-th largest value, or minus infinity where there are fewer."""
    if values.shape[1] < n:
        return np.full(len(values), -np.inf)
    return np.partition(values, -n, axis=1)[:, -n]


class BestScores:
    """The ``count`` best rows for each anchor and slot so far."""

    def __init__(self, anchors: int, slots: int, count: int):
        self.shape, self.count = (anchors, slots), count
        self.rows = np.empty((0, 3), np.int64)  # place of anchor and slot, score, id
        self.least = np.full(anchors * slots, -np.inf)

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - first
        self.rows = rows[rank < self.count]
        last = rows[rank == self.count - 1]
        self.least[last[:, 0]] = last[:, 1]


def search(anchors: Anchors, same_label: bool, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best ``count`` rows of a partition for each anchor and slot, within the slot's limits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = anchors.vectors.shape[1]
        turn = rotation(width)
        estimator = Estimator(anchors.vectors, turn)
        slots = anchors.lowest.shape[1]
        best = BestScores(len(anchors.ids), slots, count)

        def tile(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
            fits = (labels[None, :] == anchors.labels[:, None]) == same_label
            fits &= ids[None, :] != anchors.ids[:, None]
            low, high = estimator.bounds(Signs.of(vectors, turn))
            wanted = np.zeros((slots, *fits.shape), bool)
            for slot in range(slots):
                lowest, highest = anchors.lowest[:, slot, None], anchors.highest[:, slot, None]
                sure = fits & (low >= lowest) & (high <= highest)
                enough = np.maximum(nth_largest(np.where(sure, low, -np.inf), count), best.least.reshape(best.shape)[:, slot])
                wanted[slot] = fits & (high >= np.maximum(lowest, enough[:, None])) & (low <= highest)
            one, other = np.nonzero(wanted.any(0))
            for start in range(0, len(one), SCORED_PAIRS):
                a, b = one[start : start + SCORED_PAIRS], other[start : start + SCORED_PAIRS]
                score = np.einsum("ij,ij->i", anchors.vectors[a], vectors[b])
                within = wanted[:, a, b] & (score >= anchors.lowest[a].T) & (score <= anchors.highest[a].T)
                within &= score >= best.least.reshape(best.shape)[a].T
                slot, pair = np.nonzero(within)
                best.add(np.column_stack([a[pair] * slots + slot, score[pair], ids[b[pair]]]))

        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                vectors = part["vector"].flatten().to_numpy().reshape(len(part), width)
                tile(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors)
        anchor, slot = np.divmod(best.rows[:, 0], max(1, slots))
        columns = [pa.array(anchor, pa.int32()), pa.array(slot, pa.int32()), pa.array(best.rows[:, 2]), pa.array(best.rows[:, 1])]
        yield pa.record_batch(columns, ["anchor", "slot", "vec_id", "score"])

    return run


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows for each anchor and slot over all partitions, with their ``rank``."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def integer_vectors(vectors: DataFrame, vector: str, label: str, vec_id: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components times ``scale`` rounded down, all of one width.

    Rows with a null id, label, vector or component, or one that is not finite,
    are left out. Shorter vectors end in zeros.
    """
    numbers = F.transform(quoted(vector), lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(quoted(vec_id).cast("long").alias("vec_id"), quoted(label).cast("long").alias("label"), numbers.alias("vector"))
    rows = rows.dropna().where(F.coalesce(usable, F.lit(False)))
    rows = saved(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))), "vectors")
    widths = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if widths[0] == widths[1]:
        return rows
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(widths[1]) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", zeros))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    vector: str = "embedding",
    label: str = "label",
    vec_id: str = "vec_id",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """Training triples: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``vec_id`` that picks the anchors. Scores are
    inner products of the components times ``scale``, rounded down; greater ones
    come first, then smaller ids. An anchor's positives are the first rows of its
    label. The negatives of each positive are the first rows of other labels that
    score between two percentages of it. A row with the anchor's id is neither.
    """
    rows = integer_vectors(vectors, vector, label, vec_id, scale)
    spark = rows.sparkSession
    picked = rows.where(anchors)
    blocks = -(-picked.count() // BLOCK_ANCHORS)
    out = [spark.createDataFrame([], TRIPLES)]
    for number in range(blocks):
        # About BLOCK_ANCHORS rows, however many anchors there are.
        table = picked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().sort_by("vec_id")
        if not len(table):
            continue
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        no_limit = np.full((len(ids), 1), np.inf)
        block = Anchors(ids, labels, values, -no_limit, no_limit)
        best = saved(ranked(rows.mapInArrow(search(block, True, positives), FOUND), positives), "positives")

        # At most BLOCK_ANCHORS times ``positives`` rows.
        anchor, rank, score = (column.to_numpy() for column in best.select("anchor", "rank", "score").toArrow().columns)
        lowest, highest = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        lowest[anchor, rank - 1], highest[anchor, rank - 1] = -(-least_percent * score // 100), most_percent * score // 100
        block = Anchors(ids, labels, values, lowest, highest)
        found = ranked(rows.mapInArrow(search(block, False, negatives), FOUND), negatives)
        matches = best.select(
            "anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        names = F.broadcast(spark.createDataFrame(list(enumerate(ids.tolist())), "anchor int, anchor_id long"))
        triples = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(matches, ["anchor", "slot"])
        columns = [name.split()[0] for name in TRIPLES.split(", ")]
        out.append(saved(triples.join(names, "anchor").select(*columns), "triples"))
    return reduce(DataFrame.unionAll, out)
