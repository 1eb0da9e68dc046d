"""Finds benchmark text inside training documents.

Every run of thirteen benchmark words is a phrase to find; a shorter item is one
phrase. The documents of a shard that arrive together get one FM-index, which is
searched backwards for all phrases at once. Words covered by a phrase are merged
into spans for removal.

Only stretches of a document in which every neighbouring pair of words also
occurs in a phrase can hold one, so the index keeps those stretches and leaves
out the rest. That loses no occurrence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone import filesystem
from dropzone.llm.columns import quoted, saved, unused_name
from dropzone.llm.fm_index import FmIndex
from dropzone.llm.word_hashes import ALPHANUMERIC, HashedTexts, scrambled, text_blocks

WINDOW_WORDS = 13
BLOCK_CHARS = 4 << 20  # benchmark text whose phrases are searched for at once
BLOCKS_HELD = 16  # blocks of phrases that a worker keeps; of a larger benchmark, it reads them again for each shard
RESULTS = ("n_words", "n_hit", "items", "spans", "contaminated")
HITS = "n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,length:int>>"
SHARD_BYTES = 2 << 20  # documents that share an index


def pair_code(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for two neighbouring words."""
    return scrambled(left * np.uint64(3) + right)


def among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, its place in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


@dataclass(frozen=True)
class Phrases:
    """The different phrases of benchmark items by length, and which items hold each.

    ``words`` are the words of all items in order, as places in ``vocabulary`` plus 1.
    A phrase is given by its first word there.
    """

    vocabulary: np.ndarray
    pairs: np.ndarray
    words: np.ndarray
    items: list[str]
    starts: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]  # the owners of phrase i are those from first[i] to first[i + 1]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str | None]]) -> Phrases:
        """Phrases from pairs of an item's id and text; items without words or id have none."""
        rows = [row for row in rows if row[0] is not None]
        texts = HashedTexts([(text or "").encode().lower() for _, text in rows], ALPHANUMERIC)
        vocabulary, words = np.unique(texts.numbers, return_inverse=True)
        words = words.astype(np.int32) + 1
        sizes = np.diff(texts.firsts)
        item = np.repeat(np.arange(len(sizes)), sizes)
        lengths = np.minimum(sizes, WINDOW_WORDS)[item]
        whole = np.arange(len(item)) + lengths <= texts.firsts[1:][item]
        pairs = pair_code(texts.numbers[:-1], texts.numbers[1:])[item[1:] == item[:-1]]
        starts, owners = {}, {}
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(whole & (lengths == length))
            windows = sliding_window_view(words, length)[at]
            _, first, phrase = np.unique(windows, axis=0, return_index=True, return_inverse=True)
            links = np.unique(np.column_stack([phrase.ravel(), item[at]]), axis=0)
            starts[length] = at[first]
            owners[length] = np.searchsorted(links[:, 0], np.arange(len(first) + 1)), links[:, 1]
        return cls(vocabulary, np.unique(pairs), words, [name for name, _ in rows], starts, owners)

    def phrases(self, length: int) -> np.ndarray:
        """The phrases of one length, one in each line."""
        return sliding_window_view(self.words, length)[self.starts[length]]

    def holders(self, length: int, phrase: int) -> list[str]:
        """The ids of the items with a phrase."""
        first, items = self.owners[length]
        return [self.items[i] for i in items[first[phrase] : first[phrase + 1]]]

    def occurrences(self, texts: HashedTexts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each phrase length, the first words of all occurrences in a block, and the phrases' numbers."""
        if not len(texts.numbers) or not self.starts:
            return
        place, known = among(texts.numbers, self.vocabulary)
        linked = among(pair_code(texts.numbers[:-1], texts.numbers[1:]), self.pairs)[1]
        linked[texts.firsts[(texts.firsts > 0) & (texts.firsts < len(place))] - 1] = False
        stretch = np.concatenate([[0], np.cumsum(~linked)])
        sizes = np.bincount(stretch)[stretch]
        kept = known & (sizes >= min((n for n in self.starts if n > 1), default=2))
        if 1 in self.starts:
            kept |= known & np.isin(place + 1, self.phrases(1))
        words = np.flatnonzero(kept)
        if not len(words):
            return
        gaps = np.r_[0, stretch[words[1:]] != stretch[words[:-1]]]  # a separator before each new stretch
        at = np.arange(len(words)) + np.cumsum(gaps)
        symbols, back = np.zeros(at[-1] + 1, np.int64), np.zeros(at[-1] + 1, np.int64)
        symbols[at], back[at] = place[words] + 1, words
        index = FmIndex(symbols)
        for length in self.starts:
            low, high = index.search(self.phrases(length))
            count = high - low
            phrase = np.repeat(np.arange(len(count)), count)
            rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
            yield length, back[index.locate(rows)], phrase


@dataclass
class Hits:
    """What phrases cover in one document."""

    n_words: int
    n_hit: int
    items: list[str]
    spans: list[tuple[int, int]]


def find_hits(texts: list[bytes], benchmark: Iterable[Phrases]) -> list[Hits]:
    """For each text: its words, those covered by phrases, the items hit, and the bytes covered."""
    block = HashedTexts([text.lower() for text in texts], ALPHANUMERIC)
    firsts = block.firsts
    covered = np.zeros(len(block.numbers) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for phrases in benchmark:
        for length, starts, numbers in phrases.occurrences(block):
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + length, -1)
            text_of = np.searchsorted(firsts, starts, side="right") - 1
            for text, number in np.unique(np.column_stack([text_of, numbers]), axis=0).tolist():
                items[text].update(phrases.holders(length, number))
    hit = np.cumsum(covered)[:-1] > 0
    hits_before = np.concatenate([[0], np.cumsum(hit)])
    found = []
    for i, (start, end) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
        spans = []
        if items[i]:
            edges = np.flatnonzero(np.diff(np.r_[False, hit[start:end], False]))
            first, last = block.starts[start + edges[::2]], block.ends[start + edges[1::2] - 1]
            spans = list(zip((first - block.text_starts[i]).tolist(), (last - first).tolist(), strict=True))
        found.append(Hits(end - start, int(hits_before[end] - hits_before[start]), sorted(items[i]), spans))
    return found


def gather_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of items with an id and a text, in rows of about ``BLOCK_CHARS`` of text each."""

    def row(items: list[tuple[str | None, str | None]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"phrases": pa.array([pickle.dumps(Phrases.of(items))], pa.binary())})

    block, size = [], 0
    for batch in batches:
        for item, text in zip(*batch.columns, strict=True):
            block.append((item.as_py(), text.as_py()))
            size += len(block[-1][1] or "")
            if size >= BLOCK_CHARS:
                yield row(block)
                block, size = [], 0
    if block:
        yield row(block)


def phrase_files(benchmark: DataFrame, text: str, item_id: str) -> list[str]:
    """Files in the session's shared folder with the phrases of all items.

    Tasks make and read them, so the driver knows only their names, one for each
    ``BLOCK_CHARS`` of text.
    """
    items = benchmark.select(quoted(item_id).cast("string").alias("item"), quoted(text).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = items.repartition(size // BLOCK_CHARS + 1).mapInArrow(gather_phrases, "phrases binary")
    return [unquote(file) for file in saved(blocks, "phrases").inputFiles()]


@lru_cache(maxsize=BLOCKS_HELD)
def read_phrases(file: str) -> list[Phrases]:
    """The phrases in a file that :func:`phrase_files` named."""
    folder, path = filesystem.resolve(file)
    with folder.open_input_file(path) as source:
        return [pickle.loads(phrases.as_py()) for phrases in pq.read_table(source)["phrases"]]


def search_phrases(text: Column, files: list[str]) -> Column:
    """What the phrases in ``files`` cover in each text."""

    @F.arrow_udf(f"struct<{HITS}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hits: list[Hits] = []
            for block in text_blocks((body.as_py() for body in texts), SHARD_BYTES):
                hits += find_hits(block, (phrases for file in files for phrases in read_phrases(file)))
            spans = [[{"start": a, "length": b} for a, b in hit.spans] for hit in hits]
            rows = [
                pa.array([hit.n_words for hit in hits], pa.int64()),
                pa.array([hit.n_hit for hit in hits], pa.int64()),
                pa.array([hit.items for hit in hits], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
            ]
            yield pa.StructArray.from_arrays(rows, list(RESULTS[:-1]))

    return search(text)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated``.

    Words are runs of digits, letters and signs outside ASCII, with A-Z
    lower-cased. ``n_hit`` counts the words inside any phrase, ``items`` lists the
    ids of the items with a phrase in the document, and ``spans`` gives the
    covered parts as first byte and length in UTF-8. A document with a hit is
    contaminated if at least a twentieth of its words are hit. A null text has
    no words. Items that share an id count as one; those with a null id or no
    words are left out. Input columns named like a result are replaced.
    """
    kept = [name for name in documents.columns if name.lower() not in RESULTS]
    held = unused_name(documents, "hits")
    found = search_phrases(quoted(text), phrase_files(benchmark, item_text, item_id))
    hits = F.col(held)
    return documents.select(*map(quoted, kept), found.alias(held)).select(
        *map(quoted, kept),
        *[hits[name].alias(name) for name in RESULTS[:-1]],
        ((hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])).alias("contaminated"),
    )
