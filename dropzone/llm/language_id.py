"""Language identification by ranked n-gram profiles.

A profile lists the most frequent letter n-grams of a language, most frequent
first. A document's own list is compared with each profile: every n-gram costs
the difference between its two ranks, or the profile's length where the profile
lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, with_fields

PROFILE_LENGTH = 400
LONGEST = 3  # letters in an n-gram: three code points of 21 bits fit a 64-bit number


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three signs of a text as numbers, and their counts.

    The text is lower-cased, and each run of other characters counts as one
    word break. N-grams may start or end with a break, but not hold one inside.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[points]
    signs = np.zeros(len(points) + 2, np.int64)
    signs[1:-1] = np.where(letters, points, 0)
    signs = signs[np.r_[True, (signs[1:] != 0) | (signs[:-1] != 0)]]
    found = [signs[signs != 0]]
    if len(signs) > 1:
        found.append(((signs[:-1] << 21) | signs[1:]))
    if len(signs) > 2:
        found.append(((signs[:-2] << 42) | (signs[1:-1] << 21) | signs[2:])[signs[1:-1] != 0])
    return np.unique(np.concatenate(found), return_counts=True)


def top_ngrams(text: str, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first; equal counts by number."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:length]]


class Profiles:
    """Ranked n-grams of each language, ready for look-up."""

    def __init__(self, ranked: dict[str, list[int]], length: int):
        self.languages = sorted(ranked)
        self.length = length
        self.sorted: list[tuple[np.ndarray, np.ndarray]] = []
        for language in self.languages:
            grams = np.array(ranked[language], np.int64)
            order = np.argsort(grams)
            self.sorted.append((grams[order], order))

    def distances(self, grams: np.ndarray) -> np.ndarray:
        """For each language, the mean cost of the n-grams as a part of the highest cost."""
        ranks = np.arange(len(grams))
        out = np.ones(len(self.languages))
        for i, (known, rank) in enumerate(self.sorted):
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            cost = np.where(known[at] == grams, np.minimum(np.abs(rank[at] - ranks), self.length), self.length)
            out[i] = cost.mean() / self.length
        return out

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance; ``und`` and 0 for a text without letters."""
        grams = top_ngrams(text, self.length) if text else np.empty(0, np.int64)
        if not len(grams) or not self.languages:
            return "und", 0.0
        costs = self.distances(grams)
        best = int(np.argmin(costs))
        return self.languages[best], float(1 - costs[best])


def learn_profiles(
    examples: DataFrame,
    text: str = "text",
    language: str = "lang",
    length: int = PROFILE_LENGTH,
    per_language: int = 4000,
) -> Profiles:
    """Profiles from texts with known languages.

    About ``per_language`` rows of each language are read, picked by a hash of
    the text; a language with fewer rows is read whole. Rows whose text or
    language is null teach nothing.
    """
    known = examples.select(quoted(text).alias("text"), quoted(language).alias("lang")).dropna()
    sizes = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).toLocalIterator()}
    if not sizes:
        return Profiles({}, length)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for body, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                texts.setdefault(lang, []).append(body)
            for lang, bodies in texts.items():
                grams, counts = ngram_counts("\n".join(bodies))
                langs = pa.array([lang]).take(pa.array(np.zeros(len(grams), np.int32)))
                yield pa.record_batch([langs, pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counted = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    ranked: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").toLocalIterator():
        ranked.setdefault(row.lang, []).append(row.gram)
    return Profiles(ranked, length)


def identify_languages(documents: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text.

    A null text, or one without a letter, gets ``und`` and 0. Between equally
    near languages the first by name wins. Input columns named like a result
    are replaced.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [profiles.predict(body.as_py()) for body in texts]
            names, scores = zip(*rows, strict=True) if rows else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    return with_fields(documents, predict(quoted(text)), ["lang_pred", "score"])


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter."""
    return text.rlike(r"\p{L}")
