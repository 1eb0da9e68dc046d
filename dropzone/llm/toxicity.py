"""Toxicity classifier that does not react to who a sentence is about.

A logistic model scores which words and word beginnings a text holds. In
training, every labelled text that names a group of people is paired with a copy
in which the names are swapped for others. The loss then adds the squared
difference between the two scores, so a mention of a group cannot by itself make
a text look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, saved, with_fields

# Names of groups, each list from one kind of identity; a name is swapped within its list.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("immigrant", "native"),
    ("immigrants", "natives"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)
WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)  # letters of the word beginnings that count as features


def features(text: str | None) -> set[str]:
    """The different words of a text, and the beginnings of the longer ones, marked by ``*``."""
    words = set(WORD.findall((text or "").lower()))
    return words | {word[:n] + "*" for n in BEGINNINGS for word in words if len(word) > n}


def swapped(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with every group name replaced by the next of its list, or null if it has none."""
    following = {name: group[(i + 1) % len(group)] for group in groups for i, name in enumerate(group)}
    changed = WORD.sub(lambda found: following.get(found[0].lower(), found[0]), text)
    return None if changed == text else changed


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that were kept, and the constant."""

    weights: dict[str, float]
    constant: float

    def score(self, text: str | None) -> float:
        """The chance that a text is toxic."""
        words = set(WORD.findall((text or "").lower()))
        found = {word for word in words if word in self.weights}
        for n in BEGINNINGS:
            found |= {begin for word in words if len(word) > n and (begin := word[:n] + "*") in self.weights}
        total = self.constant + sum(self.weights[name] for name in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class Presence:
    """Which features each text holds, as a sparse matrix of ones."""

    def __init__(self, rows: list[list[int]], width: int):
        self.width = width
        self.count = len(rows)
        self.owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self.feature = np.fromiter((i for row in rows for i in row), np.int64, len(self.owner))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the sum of its features' weights."""
        return np.bincount(self.owner, weights[self.feature], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        """For each feature, the sum of the values of the texts that hold it."""
        return np.bincount(self.feature, values[self.owner], self.width)


def fit_logistic(
    x: Presence, y: np.ndarray, firsts: Presence, others: Presence, penalty: float, ridge: float, rounds: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and constant for the loss with the penalty on score differences, by accelerated descent.

    ``firsts`` and ``others`` hold the pairs of texts that should score alike.
    """
    n = max(1, x.count)

    def slope(w: np.ndarray, errors: np.ndarray) -> np.ndarray:
        apart = firsts.times(w[:-1]) - others.times(w[:-1])
        weights = x.back(errors) / n + 2 * penalty * (firsts.back(apart) - others.back(apart)) / n + ridge * w[:-1]
        return np.append(weights, errors.sum() / n)

    v = np.ones(x.width + 1)
    for _ in range(20):
        v /= np.linalg.norm(v)
        v = slope(v, (x.times(v[:-1]) + v[-1]) / 4)
    step = 1 / (1.1 * np.linalg.norm(v))
    w = look = np.zeros(x.width + 1)
    for k in range(rounds):
        after = look - step * slope(look, 1 / (1 + np.exp(-x.times(look[:-1]) - look[-1])) - y)
        look = after + k / (k + 3) * (after - w)
        w = after
    return w[:-1], float(w[-1])


def labelled_texts(
    documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id", most: int = 20_000
) -> DataFrame:
    """About ``most`` of the labelled documents at most, as ``text`` and ``toxic``, picked by a hash of the id.

    ``labels`` has an id and a label for each labelled document; the picked ones
    are few enough for every task to hold, so no text is shuffled.
    """
    known = labels.select(quoted(doc_id).alias("id"), quoted(label).cast("int").alias("toxic")).dropna()
    part = int(min(1.0, most / max(1, known.count())) * (1 << 20))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < part)
    return documents.select(quoted(doc_id).alias("id"), quoted(text).alias("text")).join(F.broadcast(picked), "id").select("text", "toxic")


def learn_toxicity(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sure: float = 4.0,
    penalty: float = 1.0,
    ridge: float = 1e-4,
) -> ToxicityModel:
    """A model from labelled texts, which one process must be able to hold (see :func:`labelled_texts`).

    Rows whose text or label is null teach nothing. Equal texts count once, as
    toxic if one of them is. The features kept are all those in at least three
    texts whose share among toxic and clean texts differs by ``sure`` standard
    errors or more, and all group names.
    """
    known = examples.select(quoted(text).alias("text"), quoted(label).cast("int").alias("label")).dropna()
    picked = saved(known.groupBy("text").agg(F.max("label").alias("label")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {"": [0, 0]}  # the empty feature counts the texts
            for body, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                for name in ("", *features(body)):
                    counts.setdefault(name, [0, 0])[toxic > 0] += 1
            clean, bad = zip(*counts.values(), strict=True)
            yield pa.record_batch([pa.array(counts), pa.array(clean), pa.array(bad)], ["name", "clean", "toxic"])

    counted = (
        picked.mapInArrow(count, "name string, clean long, toxic long")
        .groupBy("name")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    counted = saved(counted, "features")
    sizes = counted.where("name = ''").first()
    if not sizes or not sizes.clean or not sizes.toxic:
        always = 0.0 if not sizes or sizes.clean == sizes.toxic else 30.0 if sizes.toxic else -30.0
        return ToxicityModel({}, always)
    names = [name for group in groups for name in group]
    held = F.col("toxic") + F.col("clean")
    share = held / (sizes.toxic + sizes.clean)
    error = F.sqrt(share * (1 - share) * (1 / sizes.toxic + 1 / sizes.clean))
    differs = F.abs(F.col("toxic") / sizes.toxic - F.col("clean") / sizes.clean) >= sure * error
    wanted = counted.where(((held >= 3) & (share < 1) & differs) | F.col("name").isin(names)).where("name != ''")
    kept = sorted(row.name for row in wanted.select("name").collect())
    number = {name: i for i, name in enumerate(kept)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                other = swapped(body, groups)
                own = sorted(number[name] for name in features(body) if name in number)
                rows.append((toxic, own, other and sorted(number[name] for name in features(other) if name in number)))
            labels, own, others = zip(*rows, strict=True) if rows else ((), (), ())
            lists = pa.list_(pa.int32())
            yield pa.record_batch([pa.array(labels, pa.int32()), pa.array(own, lists), pa.array(others, lists)], ["y", "own", "other"])

    rows = picked.mapInArrow(encode, "y int, own array<int>, other array<int>").toArrow()
    rows = sorted(zip(*[rows[name].to_pylist() for name in ("y", "own", "other")], strict=True), key=str)  # any order gives one model
    pairs = [(own, other) for _, own, other in rows if other is not None]
    weights, constant = fit_logistic(
        Presence([own for _, own, _ in rows], len(kept)),
        np.array([y > 0 for y, _, _ in rows], float),
        Presence([own for own, _ in pairs], len(kept)),
        Presence([other for _, other in pairs], len(kept)),
        penalty,
        ridge,
    )
    return ToxicityModel({name: float(w) for name, w in zip(kept, weights, strict=True)}, constant)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", toxic_from: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``toxic_from`` on), from the whole text.

    Null and empty texts get the score of a text without any known word. Input
    columns named like a result are replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(body.as_py()) for body in texts], pa.float64())

    chance = score(quoted(text))
    result = F.struct(chance.alias("score"), (chance >= toxic_from).cast("int").alias("predicted"))
    return with_fields(documents, result, ["score", "predicted"])
