"""Turns raw documents into token ids for training, in five stages.

Documents have at least ``doc_id`` and ``text``; null texts count as empty, and
other columns stay as they are. Each stage reads what the one before it kept. ``run`` writes every result as
Parquet to the session's shared folder and reads it back, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, saved
from dropzone.llm.decontamination import find_contamination
from dropzone.llm.near_duplicates import keep_first_of_class
from dropzone.llm.piece_encoding import encode_and_decode
from dropzone.llm.queries import piece_model, read
from dropzone.llm.repeated_passages import remove_repeated_passages, whole_characters
from dropzone.llm.toxicity import labelled_texts, learn_toxicity, score_toxicity


TEXTS_AT_ONCE = "1000"


def few_texts_at_once(spark: SparkSession) -> None:
    """Let queries of this session hand only some whole texts to Python at a time, which bounds the memory of each task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def narrow(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in one, so that no operator's result has the name of one of them."""
    others = [quoted(name) for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("other_columns"))


def widened(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that came from :func:`narrow`."""
    return rows.select(*[F.col(n) if n in ("doc_id", "text") else F.col("other_columns")[n].alias(n) for n in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without those that a classifier learned from the labels finds toxic."""
    few_texts_at_once(spark)
    model = learn_toxicity(labelled_texts(docs, read(spark, tables, "labels")))
    return widened(score_toxicity(narrow(docs), model).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    few_texts_at_once(spark)
    return widened(keep_first_of_class(narrow(docs)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that occur more than once; ``n_chars`` follows where a text got shorter."""
    few_texts_at_once(spark)
    cleaned = remove_repeated_passages(narrow(docs))
    shorter = F.col("n_removed") > 0
    text = F.when(shorter, whole_characters(F.col("kept"))).otherwise(F.col("text"))
    cleaned = cleaned.select("doc_id", text.alias("text"), "other_columns", shorter.alias("shorter"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("shorter"), F.length("text")).otherwise(F.col("other_columns.n_chars")).cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("other_columns", F.col("other_columns").withField("n_chars", length))
    return widened(cleaned, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without those of which benchmark text makes up a twentieth or more."""
    few_texts_at_once(spark)
    return widened(find_contamination(narrow(docs), read(spark, tables, "benchmark")).where("not contaminated"), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text again."""
    few_texts_at_once(spark)
    encoded = encode_and_decode(docs, piece_model())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("decodes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of all stages for the table ``documents`` of a folder."""
    docs = read(spark, tables, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables), "stage")
    return docs
