"""SentencePiece encoding and decoding through a table of distinct marked words.

The library marks each space with a sign of its own. No piece of the model may
hold that sign after another character, so no piece crosses from one word into
the next, and a word with its leading marks is always cut the same way. Each
different marked word is therefore cut once, and the ids of a text are joined
from the table by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, with_fields

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
TABLE_WORDS = 1 << 16  # a task starts its table anew beyond this size, which bounds its memory to about 10 MB


@cache
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model of a file, once per process; its pieces must not cross words."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(model.get_piece_size()):
        if MARK in model.id_to_piece(i).lstrip(MARK):
            raise ValueError(f"piece {i} of {path} crosses from one word into the next")
    return model


class WordTable(dict):
    """Number of each marked word seen, with the ids it is cut into."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model
        self.waiting: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self.waiting.append(word)
        self[word] = len(self)
        return len(self) - 1

    def cut_waiting(self) -> None:
        """Cut the words added since the last call."""
        if not self.waiting:
            return
        # The library adds one mark in front of any text but the empty one.
        alone = [self.model.piece_to_id(MARK)]
        cut = [ids or alone for ids in self.model.encode([word[1:] for word in self.waiting], num_threads=1)]
        lengths = np.fromiter(map(len, cut), np.int64, len(cut))
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in cut for i in ids), np.int32, lengths.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.waiting = []

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text, as a list array."""
        numbers: list[int] = []
        words = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            if text:
                numbers.extend(map(self.__getitem__, MARKED_WORD.findall(" " + text.replace(MARK, " "))))
            words[i + 1] = len(numbers)
        self.cut_waiting()
        chosen = np.array(numbers, np.int64)
        starts, lengths = self.ends[chosen], self.ends[chosen + 1] - self.ends[chosen]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        return pa.ListArray.from_arrays(pa.array(ends[words].astype(np.int32)), pa.array(self.ids[at]))


def blocks_of(texts: pa.Array, rows: int = 128) -> Iterator[pa.Array]:
    """Slices of a few rows, so that memory follows a few texts and not a whole batch."""
    for start in range(0, len(texts), rows):
        yield texts.slice(start, rows)


def encode_and_decode(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded``, replacing input columns of these names.

    The ids are those that the library's ``encode`` gives for each whole text, and
    ``decoded`` is what its ``decode`` makes of them. A null or empty text has no
    ids and decodes to an empty text.
    """

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(load_model(model_path))
        for texts in batches:
            encoded, decoded = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
            for block in blocks_of(texts):
                ids = table.encode(block.to_pylist())
                encoded.append(ids)
                decoded.append(pa.array(table.model.decode(ids.to_pylist(), num_threads=1), pa.string()))
                if len(table) > TABLE_WORDS:
                    table = WordTable(table.model)
            yield pa.StructArray.from_arrays([pa.concat_arrays(encoded), pa.concat_arrays(decoded)], ["token_ids", "decoded"])

    return with_fields(documents, convert(quoted(text)), ["token_ids", "decoded"])
