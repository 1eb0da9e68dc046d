"""How well chunk fingerprints recognise an edited text, and tell it from another.

Documents stand in a circle by descending id. Each is compared with a copy of
itself whose last third is replaced by the beginning of the next document, and
with that next document.

Ranges of ids are sorted apart. The first document of each range is also sent to
the range before it, so all pairs form within tasks. One pass over a range then
cuts, edits and compares, and holds about a megabyte of text at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.chunk_fingerprints import contained_share, fingerprint_texts
from dropzone.llm.columns import quoted
from dropzone.llm.word_hashes import BLOCK_BYTES, text_blocks

NO_ID = -(1 << 63)  # documents without an id stand after all others
RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)
RESULT_DDL = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def in_ranges(documents: DataFrame, count: int) -> DataFrame:
    """``key, doc_id, text, part, extra`` of all documents in up to ``count`` sorted ranges of ids.

    Each range ends with a row marked ``extra``: the first of the next range.
    """
    keyed = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "doc_id", "text")
    cuts = keyed.select("key").approxQuantile("key", [i / count for i in range(1, count)], 1 / (4 * count)) if count > 1 else []
    splits = [float("-inf"), *sorted(set(cuts) - {float(NO_ID)}), float("inf")]
    if len(splits) > 2:
        cut = Bucketizer(splits=splits, inputCol="at", outputCol="part")
        keyed = cut.transform(keyed.withColumn("at", F.col("key").cast("double"))).drop("at")
    else:
        keyed = keyed.withColumn("part", F.lit(0.0))
    tops = [tuple(row) for row in keyed.groupBy("part").agg(F.max("key")).orderBy(F.desc("part")).collect()]
    if not tops:
        return keyed.withColumn("extra", F.lit(0))
    # One row for each range: its first key, and the range before it.
    firsts = [(top, tops[i - 1][0]) for i, (_, top) in enumerate(tops)]
    heads = F.broadcast(documents.sparkSession.createDataFrame(firsts, "key long, part double"))
    extra = keyed.drop("part").join(heads, "key").withColumn("extra", F.lit(1))
    rows = keyed.withColumn("extra", F.lit(0)).unionByName(extra)
    return rows.repartition(len(tops), "part").sortWithinPartitions("part", "extra", F.desc("key"), "text")


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for all rows of sorted ranges but the extra ones."""
    held: list[tuple] = []  # rows of doc_id, text, part and extra

    def results(rows: list[tuple]) -> pa.RecordBatch:
        pairs = [(a, b) for a, b in zip(range(len(rows)), range(1, len(rows))) if rows[a][2] == rows[b][2] and not rows[a][3]]
        texts = [row[1] for row in rows]
        edited = []
        for a, b in pairs:
            third = len(texts[a]) // 3
            edited.append(texts[a][: len(texts[a]) - third] + texts[b][:third])
        prints, edited_prints = ([x for block in text_blocks(group) for x in fingerprint_texts(block)] for group in (texts, edited))
        columns = [
            [rows[a][0] for a, _ in pairs],
            [len(texts[a]) for a, _ in pairs],
            [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            [prints[a] for a, _ in pairs],
            edited_prints,
            [contained_share(prints[a], other) for (a, _), other in zip(pairs, edited_prints, strict=True)],
            [contained_share(prints[a], prints[b]) for a, b in pairs],
        ]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, RESULT.types, strict=True)], schema=RESULT)

    size = 0
    for batch in batches:
        for row in zip(*[(value.as_py() for value in batch[name]) for name in ("doc_id", "text", "part", "extra")], strict=True):
            held.append(row)
            size += len(row[1])
            if size >= BLOCK_BYTES:
                yield results(held)
                held, size = held[-1:], 0
    yield results(held)


def fingerprint_stability(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each document, its fingerprint, that of its edited copy, and its likeness to the copy and to the next document.

    Null texts count as empty. Documents with the same id follow each other by
    text. A document without an id stands after all others; a single document is
    its own next one.
    """
    rows = documents.select(quoted(doc_id).cast("long").alias("doc_id"), F.coalesce(quoted(text), F.lit("")).alias("text"))
    count = max(1, 4 * documents.select(quoted(doc_id)).rdd.getNumPartitions())
    return in_ranges(rows, count).select("doc_id", "text", "part", "extra").mapInArrow(compare_neighbours, RESULT_DDL)
