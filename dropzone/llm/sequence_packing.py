"""Packs tokenised documents into as few training sequences as possible.

Documents are dealt over partitions, and each partition packs its own by best-fit
decreasing: the longest first, each into the fullest sequence that still has room.
Dual feasible functions give a lower bound for the number of sequences that the
partition's lengths need. Where the bound is met, only the emptiest sequence is
opened again. Where there is a gap, more of the emptiest ones are. The documents
of all opened sequences are then dealt anew over fewer partitions and packed in
the same way, until one partition holds what is left. No round needs more
sequences than it was given.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from dropzone.llm.columns import quoted, saved

CAPACITY = 4096  # tokens in a sequence
END = 1  # the token id after each document
TABLE_WORDS = 400_000  # a task starts its table of words anew beyond this size, to bound its memory
TEXT_BYTES = 1 << 20  # text that a task encodes at a time
PARTITION_PIECES = 50_000  # pieces that one task packs


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, once per process; tasks run side by side, so it starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class PlainWords:
    """Token ids of Latin words with or without ASCII punctuation after them, straight from the tokenizer's merges.

    This leaves out normalising and splitting, which take most of the time. It
    holds for byte-level tokenizers that lower-case words and keep letters apart
    from punctuation; ``suits`` tells whether a tokenizer is one of them.
    """

    WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@[-`{-~]*)")
    # Byte-level tokenizers write bytes as Latin-1 characters, those without a visible one as characters from 256 on.
    HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    SIGNS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}
    PROBES = ["Word", "ÄRGER", "señor,", "ǅ?!", "l...", "naïveté;", "ß", "Ŀa"]

    def __init__(self, tokenizer: Tokenizer):
        self.merges = tokenizer.model

    def ids(self, word: str) -> list[int] | None:
        """The ids of a plain word, or none for any other."""
        parts = self.WORD.fullmatch(word)
        if not parts:
            return None
        letters = parts[1].lower()
        if not letters.isascii():
            if len(letters) != len(parts[1]):
                return None
            letters = letters.encode().decode("latin-1").translate(self.SIGNS)
        found = [token.id for token in self.merges.tokenize(letters)]
        return found + [token.id for token in self.merges.tokenize(parts[2])] if parts[2] else found

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        known = cls(tokenizer)
        return all(known.ids(word) == tokenizer.encode(word, add_special_tokens=False).ids for word in cls.PROBES)


class WordIds(dict):
    """Number of each word seen, with its token ids.

    Works for tokenizers that drop white space and let no token cross it, so that
    a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        apart, together = (tokenizer.encode(text, add_special_tokens=False).ids for text in ("one", " one \n one"))
        if together != apart * 2:
            raise ValueError("the tokenizer does not drop white space")
        self.tokenizer = tokenizer
        self.plain = PlainWords(tokenizer) if PlainWords.suits(tokenizer) else None
        self.waiting: list[str] = []
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self.waiting.append(word)
        self[word] = len(self)
        return len(self) - 1

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text, in the order of the texts."""
        numbers = [np.fromiter(map(self.__getitem__, text.replace("\n", " ").split(" ")), np.int64) for text in texts]
        if self.waiting:
            new = [self.plain.ids(word) if self.plain else None for word in self.waiting]
            others = [i for i, ids in enumerate(new) if ids is None]
            encoded = self.tokenizer.encode_batch([self.waiting[i] for i in others], add_special_tokens=False)
            for i, found in zip(others, encoded, strict=True):
                new[i] = found.ids
            lengths = np.fromiter(map(len, new), np.int64, len(new))
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in new for i in ids), np.uint32, lengths.sum())])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.waiting = []
        out = []
        for words in numbers:
            starts, lengths = self.ends[words], self.ends[words + 1] - self.ends[words]
            before = np.cumsum(lengths) - lengths
            out.append(self.ids[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)])
        return out


def cut_documents(
    documents: DataFrame, tokenizer_path: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY
) -> DataFrame:
    """Each document's tokens and an end token, in pieces of up to ``capacity``: ``doc_id, piece, start, length, ids_crc32``.

    Only documents longer than ``capacity`` have more than one piece. A null or
    empty text is an end token alone. ``ids_crc32`` is taken from the ids as
    unsigned 32-bit numbers, lowest byte first, so that whoever writes the
    sequences can check their pieces.
    """
    result = T.StructType([T.StructField("doc_id", documents.schema[doc_id].dataType)])
    for name, kind in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())):
        result.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordIds(load_tokenizer(tokenizer_path))

        def pieces(rows: list[int], texts: list[str], ids: pa.Array) -> pa.RecordBatch:
            found = []
            for row, tokens in zip(rows, table.encode(texts), strict=True):
                tokens = np.append(tokens, np.uint32(END)).astype("<u4")
                for piece, start in enumerate(range(0, len(tokens), capacity)):
                    part = tokens[start : start + capacity]
                    found.append((row, piece, start, len(part), zlib.crc32(part)))
            row, piece, start, length, crc = map(np.array, zip(*found, strict=True))
            columns = [ids.take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            return pa.record_batch(columns, result.names)

        for batch in batches:
            rows, texts, size = [], [], 0
            for row, body in enumerate(batch["text"]):
                rows.append(row)
                texts.append(body.as_py() or "")
                size += len(texts[-1])
                if size >= TEXT_BYTES:
                    yield pieces(rows, texts, batch["doc_id"])
                    rows, texts, size = [], [], 0
                    if len(table) > TABLE_WORDS:
                        table = WordIds(table.tokenizer)
            if rows:
                yield pieces(rows, texts, batch["doc_id"])

    return documents.select(quoted(doc_id).alias("doc_id"), quoted(text).alias("text")).mapInArrow(cut, result)


def least_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound for the number of sequences, by two families of dual feasible functions.

    Such a function gives each length a share, so that lengths that fit together
    never add up to more than one. The shares of all pieces thus count sequences.
    """
    size = np.arange(capacity + 1)
    held = np.bincount(lengths, minlength=capacity + 1)
    tokens = held * size
    # Shares of one for pieces over capacity - a, and none for those below a.
    a = np.arange(capacity // 2 + 1)
    above = len(lengths) - np.cumsum(held)[capacity - a]
    between = np.cumsum(tokens)[capacity - a] - np.where(a > 0, np.cumsum(tokens)[a - 1], 0)
    best = int((above - (-between // capacity)).max())
    # Shares rounded down to parts of k, but for multiples of 1 / (k + 1).
    for k in range(1, 21):
        whole, rest = np.divmod((k + 1) * size, capacity)
        share = np.where(rest == 0, size * k, whole * capacity)
        best = max(best, -int(-(held * share).sum() // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence of each piece, its place there, and the number of sequences, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free places
    rooms = 0  # bit f is set where a sequence has f free places
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        sequence[i], offset[i] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset, count


def repacked(
    lengths: np.ndarray, given: np.ndarray, places: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and place of each piece, and which sequences to open again.

    ``given`` and ``places`` hold a packing of the same pieces, which stays if
    best-fit decreasing needs more sequences.
    """
    sequence, offset, count = best_fit(lengths, capacity)
    known, before = np.unique(given, return_inverse=True)
    if count > len(known):
        sequence, offset, count = before, places, len(known)
    filled = np.bincount(sequence, lengths, count)
    gap = count - least_sequences(lengths, capacity)
    emptiest = np.argsort(filled, kind="stable")[: 1 + 8 * gap]
    return sequence, offset, emptiest[filled[emptiest] < capacity]


def packing(number: int, capacity: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The work of round ``number`` on one partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not rows:
            return
        lengths, given, places = (rows[name].to_numpy() for name in ("length", "sequence_id", "offset"))
        sequence, offset, opened = repacked(lengths, given, places, capacity)
        first = (number << 56) + (TaskContext.get().partitionId() << 28)
        again = np.isin(sequence, opened) if not last else np.zeros(len(sequence), bool)
        kept = rows.drop_columns(["sequence_id", "offset", "opened"])
        for name, values in (("sequence_id", sequence + first), ("offset", offset), ("opened", again)):
            kept = kept.append_column(name, pa.array(values))
        yield from kept.combine_chunks().to_batches(10_000)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``, the place in the sequence."""
    # Alone, each piece is a sequence.
    waiting = pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    waiting = waiting.withColumn("opened", F.lit(True))
    size, last, done = pieces.count(), False, []
    while not done or size:
        parts = max(1, -(-size // PARTITION_PIECES))
        last = last or parts == 1
        work = packing(len(done), capacity, last)
        packed = saved(waiting.repartition(parts, "sequence_id").mapInArrow(work, waiting.schema), "packed")
        done.append(packed.where("not opened").drop("opened"))
        waiting = packed.where("opened")
        before, size = size, waiting.count()
        last = size > before // 2  # lengths that leave most sequences open gain little from another exchange
    return reduce(DataFrame.unionAll, done)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY
) -> DataFrame:
    """The pieces of :func:`cut_documents` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    Sequences have no gaps. Rows with a null or repeated id are packed like all others.
    """
    return pack_pieces(saved(cut_documents(documents, tokenizer_path, text, doc_id, capacity), "pieces"), capacity)
