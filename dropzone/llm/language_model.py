"""Scores texts by a log-bilinear neural language model.

The model predicts a vector for the next word as a sum of linear maps of the
vectors of the two words before it. The product with each word's own vector, plus
a constant for the word, gives its score. Every word that is not too rare has a
vector. The rare ones share one, and among them a word's chance follows its count.

Training passes over every word of the corpus, without a shuffle of texts. It tells true next
words from words drawn by frequency (noise-contrastive estimation). Each task
trains its own copy of the model, and after each round Spark averages the copies
row by row. Scoring normalises the chances by matrix products in two steps, first
over classes of words and then over the words of one class, which costs the square
root of the vocabulary. A plain count-based score is reported too.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, saved, unused_name
from dropzone.llm.word_hashes import HashedTexts, text_blocks

LEAST = 5  # a word that comes up more rarely has no vector of its own
SHARE_BITS = 20  # nor has one that makes up less than this power of a half of all words, so there are at most 2**20 vectors
SIZE = 24  # numbers in a vector
NOISE = 64  # noise words for each batch
BATCH = 2048
ROUNDS = 2  # each trains on its share of the texts, so that together they pass over the whole corpus
RATE = 0.1
SLICE = 2048  # rows whose products are worked out at once
BLOCK_ROWS = 4096  # rows of the model that are sent together
CHANGED = np.dtype([("row", np.uint16), ("times", np.float32), ("change", np.float16, SIZE + 1)])
HELD_COUNTS = 4_000_000  # counts that a task holds before it merges them
END = np.uint64(0)  # the number of the end of a text
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
PARTS = "key bigint,n_tokens bigint,n_rare bigint,n_known bigint,chance double,frequent_log double,rare_log double"
SCARCE = "array<struct<word:bigint,times:bigint>>"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, each text closed by ``END``, and the text of each."""
    block = HashedTexts([text.lower() for text in texts])
    owner = np.repeat(np.arange(len(block)), np.diff(block.firsts))
    return np.insert(block.numbers, block.firsts[1:], END), np.insert(owner, block.firsts[1:], np.arange(len(block)))


def counted(texts: DataFrame, values_of: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``value`` and ``n``: how often each 64-bit number comes up in column ``text``.

    A task adds up its own counts first, a bounded number at a time.
    """

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        values, times = map(np.concatenate, zip(*parts, strict=True))
        values, place = np.unique(values, return_inverse=True)
        return values, np.bincount(place, times, len(values)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for batch in batches:
            for block in text_blocks(body.as_py() for body in batch["text"]):
                parts.append(np.unique(values_of(block).view(np.int64), return_counts=True))
                if sum(len(values) for values, _ in parts) > HELD_COUNTS:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > HELD_COUNTS // 2:
                        yield pa.record_batch([pa.array(column) for column in parts.pop()], ["value", "n"])
        if sum(len(values) for values, _ in parts):
            yield pa.record_batch([pa.array(column) for column in merged(parts)], ["value", "n"])

    return texts.select("text").mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every different token of column ``text``."""
    return counted(texts, lambda block: tokens(block)[0]).withColumnRenamed("value", "word")


@dataclass
class Vocabulary:
    """The words with vectors, in order of their numbers, and totals of all words.

    A word's place is its rank by count, from 1; place 0 stands for all rare
    words. Neighbours in rank form classes of ``width`` words.
    """

    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts_of: DataFrame) -> Vocabulary:
        total, distinct = counts_of.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # The end of a text always has a vector.
        held = counts_of.where((F.col("n") >= max(LEAST, total >> SHARE_BITS)) | (F.col("word") == 0)).toArrow()
        words, counts = held["word"].to_numpy().view(np.uint64), held["n"].to_numpy()
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        places = np.empty(len(words), np.int64)
        places[np.lexsort([words, -counts])] = np.arange(1, len(words) + 1)
        return cls(words, counts, places, total, distinct)

    @property
    def width(self) -> int:
        return max(1, math.isqrt(len(self.words)))

    @property
    def rare_total(self) -> int:
        return self.total - int(self.counts.sum())

    @property
    def rare_distinct(self) -> int:
        return self.distinct - len(self.words)

    def shares(self) -> np.ndarray:
        """The share of each place in all words, none of them zero."""
        times = np.ones(len(self.words) + 1)
        times[self.places] += self.counts
        times[0] += self.rare_total
        return times / times.sum()

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place and count of each word; both 0 for a rare one."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return np.where(found, self.places[at], 0), np.where(found, self.counts[at], 0)


def contexts(places: np.ndarray, owner: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the word two before and of the word just before each token; ``start`` where the text has none."""
    before = np.full((2, len(places)), start)
    for back in (1, 2):
        same = owner[back:] == owner[:-back]
        before[back - 1, back:][same] = places[:-back][same]
    return before[1], before[0]


def summed(places: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """A table of ``count`` rows, each the sum of those ``rows`` that have its place."""
    width = rows.shape[1]
    cells = (places[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), count * width).reshape(count, width).astype(np.float32)


def log_normalised(scores: np.ndarray) -> np.ndarray:
    """The log of the sum of exponents of each row; the scores are overwritten."""
    top = scores.max(1)
    scores -= top[:, None]
    return top + np.log(np.exp(scores, out=scores).sum(1))


def chance_of(scores: np.ndarray) -> np.ndarray:
    """The logistic function of each score."""
    scores = np.exp(-np.clip(scores, -30, 30, out=scores), out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


class LogBilinear:
    """The model as one table of rows, so that copies can be averaged row by row.

    In turn: vectors of the words as context (and of the start of a text), the
    two maps, vectors of the words as outcome, and vectors of the classes as
    outcome. The last number in an outcome's row is its constant.
    """

    def __init__(self, shares: np.ndarray, width: int):
        self.shares = shares
        count = len(shares)
        self.classes = np.concatenate([[0], 1 + np.arange(count - 1) // width])
        self.class_shares = np.bincount(self.classes, shares)
        self.width, self.start = width, count
        self.maps = count + 1
        self.words = self.maps + 2 * SIZE
        self.groups = self.words + count
        random = np.random.default_rng(5)
        self.table = random.normal(0, 0.1, (self.groups + len(self.class_shares), SIZE + 1)).astype(np.float32)
        self.table[self.words :, SIZE] = np.log(np.concatenate([shares, self.class_shares]))

    def predicted(self, far: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors before each token side by side, and the expected vector after them, with a one for the constant."""
        before = np.concatenate([self.table[far, :SIZE], self.table[near, :SIZE]], axis=1)
        expected = np.ones((len(far), SIZE + 1), np.float32)
        expected[:, :SIZE] = before @ self.table[self.maps : self.words, :SIZE]
        return before, expected

    def train(self, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float, seed: int) -> np.ndarray:
        """One pass over blocks of contexts and targets; returns how often each row was changed.

        Each step compares a batch with noise words, and its size depends on past slopes.
        """
        random = np.random.default_rng(seed)
        edges = np.cumsum(self.shares)
        past, changes = np.full(self.table.shape, 1.0, np.float32), np.zeros(len(self.table), np.int64)
        log_noise = np.log(NOISE * np.concatenate([self.shares, self.class_shares])).astype(np.float32)
        maps = np.arange(self.maps, self.words)
        for block in blocks:
            order = random.permutation(len(block[0]))
            for first in range(0, len(order), BATCH):
                far, near, target = (column[order[first : first + BATCH]] for column in block)
                noise = np.minimum(np.searchsorted(edges, random.random(NOISE)), len(edges) - 1)
                before, expected = self.predicted(far, near)
                slope, places, slopes = 0, [far, near, maps], []
                for true, false in (
                    (self.words + target, self.words + noise),
                    (self.groups + self.classes[target], self.groups + self.classes[noise]),
                ):
                    own, others = self.table[true], self.table[false]
                    right = (expected * own).sum(1) - log_noise[true - self.words]
                    wrong = expected @ others.T - log_noise[false - self.words]
                    pull, push = chance_of(right) - 1, chance_of(wrong)
                    slope = slope + pull[:, None] * own + push @ others
                    places += [true, false]
                    slopes += [pull[:, None] * expected, push.T @ expected]
                inner = np.zeros((2 * len(far) + 2 * SIZE, SIZE + 1), np.float32)
                back = slope[:, :SIZE] @ self.table[self.maps : self.words, :SIZE].T
                inner[: len(far), :SIZE], inner[len(far) : 2 * len(far), :SIZE] = back[:, :SIZE], back[:, SIZE:]
                inner[2 * len(far) :, :SIZE] = before.T @ slope[:, :SIZE]
                rows, which, times = np.unique(np.concatenate(places), return_inverse=True, return_counts=True)
                change = summed(which, np.concatenate([inner, *slopes]), len(rows))
                past[rows] += change**2
                self.table[rows] -= rate * change / np.sqrt(past[rows])
                changes[rows] += times
        return changes

    def log_chances(self, far: np.ndarray, near: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 of the normalised chance of each target after its context; place 0 stands for all rare words."""
        count = self.start + 1
        triples, which = np.unique((far * count + near) * count + target, return_inverse=True)
        pairs, target = triples // count, triples % count
        pairs, pair = np.unique(pairs, return_inverse=True)
        _, expected = self.predicted(pairs // count, pairs % count)
        totals, group = np.empty(len(pairs), np.float32), self.classes[target]
        for first in range(0, len(pairs), SLICE):
            totals[first : first + SLICE] = log_normalised(expected[first : first + SLICE] @ self.table[self.groups :].T)
        chances = (expected[pair] * self.table[self.groups + group]).sum(1) - totals[pair]
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.class_shares) + 1))
        for number in np.unique(group[group > 0]):
            first = 1 + (number - 1) * self.width
            members = self.table[self.words + first : self.words + min(first + self.width, self.start)]
            for begin in range(ends[number], ends[number + 1], SLICE):
                rows = order[begin : min(begin + SLICE, ends[number + 1])]
                scores = expected[pair[rows]] @ members.T
                chances[rows] += scores[np.arange(len(rows)), target[rows] - first]
                chances[rows] -= log_normalised(scores)
        return chances[which].astype(np.float64) / np.log(10)


def mean_changes(copies: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the model that any copy changed, and their mean change, weighted by how often each copy changed them.

    Copies come as packed ``rows`` of one ``block`` of the table each. A task
    adds them up as they arrive, so it holds its blocks once, however many
    copies there are.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
                rows = np.frombuffer(packed.as_buffer(), CHANGED)
                total = sums.setdefault(block, np.zeros((BLOCK_ROWS, SIZE + 2)))
                total[rows["row"], 0] += rows["times"]
                total[rows["row"], 1:] += rows["times"][:, None] * rows["change"].astype(np.float64)
        for block, total in sums.items():
            rows = np.flatnonzero(total[:, 0])
            means = (total[rows, 1:] / total[rows, :1]).astype(np.float32)
            yield pa.record_batch([pa.array([block]), pa.array([rows]), pa.array([means.tobytes()])], ["block", "places", "means"])

    merged = copies.repartition("block").mapInArrow(add_up, "block long, places array<long>, means binary").toArrow().to_pylist()
    if not merged:
        return np.empty(0, np.int64), np.empty((0, SIZE + 1), np.float32)
    places = [row["block"] * BLOCK_ROWS + np.array(row["places"]) for row in merged]
    means = np.frombuffer(b"".join(row["means"] for row in merged), np.float32)
    return np.concatenate(places), means.reshape(-1, SIZE + 1)


def fit(texts: DataFrame, vocabulary: Broadcast[Vocabulary]) -> LogBilinear:
    """A model trained on all of column ``text``."""
    model = LogBilinear(vocabulary.value.shares(), vocabulary.value.width)
    for turn in range(ROUNDS):
        current = texts.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], current=current, turn=turn) -> Iterator[pa.RecordBatch]:
            def examples() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
                for block in text_blocks(body.as_py() for batch in batches for body in batch["text"]):
                    words, owner = tokens(block)
                    places = vocabulary.value.look_up(words)[0]
                    yield *contexts(places, owner, own.start), places

            own = copy.copy(current.value)
            own.table = own.table.copy()
            times = own.train(examples(), RATE / (turn + 1), TaskContext.get().partitionId())
            for first in range(0, len(times), BLOCK_ROWS):
                changed = first + np.flatnonzero(times[first : first + BLOCK_ROWS])
                if len(changed):
                    rows = np.empty(len(changed), CHANGED)
                    rows["row"], rows["times"] = changed - first, times[changed]
                    rows["change"] = own.table[changed] - current.value.table[changed]
                    yield pa.record_batch([pa.array([first // BLOCK_ROWS]), pa.array([rows.tobytes()])], ["block", "rows"])

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        places, changes = mean_changes(share.select("text").mapInArrow(learn, "block long, rows binary"))
        model.table[places] += changes
    return model


def score_parts(text: Column, vocabulary: Broadcast[Vocabulary], model: Broadcast[LogBilinear]) -> Column:
    """What a task can tell of each text alone, and its words whose counts are still to be joined."""
    names = [field.split()[0] for field in PARTS.split(",")[1:]]
    kind = ",".join(field.replace(" ", ":") for field in PARTS.split(",")[1:])

    @F.arrow_udf(f"struct<{kind},scarce:{SCARCE}>")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, chances = vocabulary.value, model.value.log_chances
        for texts in batches:
            done = []
            for block in text_blocks(body.as_py() for body in texts):
                words, owner = tokens(block)
                places, counts = known.look_up(words)
                logs = np.log10(counts + 1.0)
                chance = chances(*contexts(places, owner, len(known.words) + 1), places)
                rare = places == 0
                values = [None, rare, counts > 0, chance, np.where(rare, 0, logs), np.where(rare, logs, 0)]
                sums = [np.bincount(owner, value, len(block)) for value in values]
                columns = [pa.array(s.astype(np.int64) if i < 3 else s) for i, s in enumerate(sums)]
                missing = counts == 0
                pairs = np.empty(missing.sum(), [("owner", np.int64), ("word", np.uint64)])
                pairs["owner"], pairs["word"] = owner[missing], words[missing]
                pairs, times = np.unique(pairs, return_counts=True)
                ends = np.searchsorted(pairs["owner"], np.arange(len(block) + 1)).astype(np.int32)
                rows = pa.StructArray.from_arrays([pa.array(pairs["word"].copy().view(np.int64)), pa.array(times)], ["word", "times"])
                done.append(pa.StructArray.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), rows)], [*names, "scarce"]))
            yield from [pa.concat_arrays(done)] if done else []

    return parts(text)


def score_texts(documents: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from column ``text`` of ``training``. Tokens are the runs of
    bytes other than white space, with A-Z lower-cased, and one end of text; a
    null text has only the end. ``score`` is the log10 chance of the text by the
    model, ``base_score`` that by counts plus one. Equal texts get equal scores,
    but for the last digits.
    The texts themselves are not returned. Input columns named like a result are
    replaced.
    """
    context = documents.sparkSession.sparkContext
    examples = training.select(quoted(text).alias("text"))
    counts_of = saved(word_counts(examples), "words")
    words = Vocabulary.of(counts_of)
    vocabulary = context.broadcast(words)
    model = context.broadcast(fit(examples, vocabulary))

    kept = [name for name in documents.columns if name.lower() not in RESULTS and name != text]
    held, key = unused_name(documents, "parts"), unused_name(documents, "text_key")
    own_key = F.xxhash64(F.coalesce(quoted(text), F.lit("")))
    parts = documents.select(*map(quoted, kept), own_key.alias(key), score_parts(quoted(text), vocabulary, model).alias(held))
    parts = saved(parts, "scores")
    scarce = parts.select(F.col(key), F.explode(F.col(held)["scarce"]).alias("s")).select(key, "s.*")
    times, n = F.col("times"), F.coalesce("n", F.lit(0))
    looked_up = scarce.join(counts_of, "word", "left").groupBy(key)
    looked_up = looked_up.agg(
        F.sum("times").alias("all_times"), F.sum(F.when(n > 0, times)).alias("found"), F.sum(times * F.log10(n + 1)).alias("logs")
    )
    looked_up = looked_up.select(key, F.struct("all_times", "found", "logs").alias(held + "_rest"))
    part, rest = F.col(held), F.col(held + "_rest")
    # Equal texts were summed together, so each takes its own part of the sum.
    own = F.aggregate(part["scarce"], F.lit(0).cast("long"), lambda total, s: total + s["times"]) / rest["all_times"]
    known = part["n_known"] + F.coalesce(F.round(rest["found"] * own).cast("long"), F.lit(0))
    rare_log = part["rare_log"] + F.coalesce(rest["logs"] * own, F.lit(0.0))
    base = part["frequent_log"] + rare_log - part["n_tokens"] * float(np.log10(words.total + words.distinct + 1))
    score = part["chance"] + rare_log - part["n_rare"] * float(np.log10(words.rare_total + words.rare_distinct + 1))
    return parts.join(looked_up, key, "left").select(
        *map(quoted, kept),
        part["n_tokens"].alias("n_tokens"),
        known.alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
    )
