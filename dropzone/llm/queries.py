"""Jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import id_remainder
from dropzone.llm.decontamination import find_contamination
from dropzone.llm.fingerprint_stability import fingerprint_stability
from dropzone.llm.language_id import identify_languages, learn_profiles
from dropzone.llm.language_model import score_texts
from dropzone.llm.near_duplicates import near_duplicate_classes
from dropzone.llm.piece_encoding import encode_and_decode
from dropzone.llm.repeated_passages import remove_repeated_passages
from dropzone.llm.sequence_packing import pack_documents
from dropzone.llm.toxicity import labelled_texts, learn_toxicity, score_toxicity
from dropzone.llm.url_filter import SiteRule, filter_urls

SITE_RULES = (
    SiteRule.parse("allow", "com/"),
    SiteRule.parse("block", "example.com/en/"),
    SiteRule.parse("allow", "www.example.com/en/"),
    SiteRule.parse("block", "net/es/"),
    SiteRule.parse("block", "net/fr/"),
)
TEST_PART = 2  # documents whose id has this remainder are held out from training


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules and then by the terms in it."""
    return filter_urls(read(spark, tables, "pages").select("page_id", "url"), rules=SITE_RULES).drop("url")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document, learned from three quarters of the labelled ones."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", id_remainder("doc_id", 4) == TEST_PART)
    labels = read(spark, tables, "labels")
    model = learn_toxicity(labelled_texts(documents, labels.where(id_remainder("doc_id", 4) != TEST_PART)))
    return score_toxicity(documents, model).drop("text")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = read(spark, tables, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", id_remainder("doc_id", 4) == TEST_PART)
    profiles = learn_profiles(documents.where("not held_out"))
    return identify_languages(documents.drop("lang"), profiles).drop("text")


def repeated_passage_digests(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without the passages that occur more than once."""
    cleaned = remove_repeated_passages(read(spark, tables, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    encoded = encode_and_decode(read(spark, tables, "documents").select("doc_id", "text"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    found = find_contamination(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def fingerprint_likeness(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to those of an edited copy and of the next document."""
    return fingerprint_stability(read(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    return near_duplicate_classes(documents).drop("text", "class_key")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(read(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log chance of each document, by a model learned from six sevenths of them."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", id_remainder("doc_id", 7) == TEST_PART)
    return score_texts(documents, documents.where("not held_out"))
