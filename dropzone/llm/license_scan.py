"""Finds the licence of every file in a tree, from notices and licence files.

The paragraphs of a file that speak of a licence form its notice. Each of them,
and each of their lines that names a licence, is compared with the notices, terms
and titles of known licences by the cosine of their TF-IDF vectors, and the best
match counts. So a notice is found between copyright lines and code, and a whole
licence text by its title or its terms. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, unused_name
from dropzone.llm.license_templates import TEMPLATES

LEAST_COSINE = 0.6
# A line belongs to the notice if it names a licence, or grants or reserves rights as licences do.
NOTICE_LINE = (
    r"(?im)^.*(?:licen[cs]e|copyright|creative commons|public domain|permission is hereby granted|"
    r"redistribution and use|free software).*$"
)
# Paragraphs end at lines without a letter or digit, such as those that only hold a comment sign.
GAP = r"\r?\n(?:[^a-zA-Z0-9\n]*\n)+"
COPYRIGHT_LINE = r"(?im)^\W*(?:copyright|\(c\)|all rights reserved).*$"
LICENCE_FILE = r"(?i)^(?:.*/)?(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"
TERM = r"[a-z0-9]+"
RESULTS = ("license", "license_score", "license_from")


def template_weights(templates: Mapping[str, Sequence[str]]) -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """The TF-IDF vectors of all templates, of length 1, as (licence, template, term, weight).

    Also each term's IDF, and that of a term in no template.
    """
    known = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in templates.items()}
    texts = [(name, Counter(re.findall(TERM, text.lower()))) for name, all_texts in known.items() for text in all_texts]
    found_in = Counter(term for _, terms in texts for term in terms)
    idf = {term: math.log((1 + len(texts)) / (1 + n)) + 1 for term, n in found_in.items()}
    rows = []
    for number, (name, terms) in enumerate(texts):
        length = math.sqrt(sum((n * idf[term]) ** 2 for term, n in terms.items()))
        rows += [(name, number, term, n * idf[term] / length) for term, n in sorted(terms.items())]
    return rows, idf, math.log(1 + len(texts)) + 1


def notice(text: Column) -> Column:
    """The paragraphs of a text that speak of a licence, joined; empty if there are none."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), GAP)
    return F.array_join(F.filter(paragraphs, lambda part: part.rlike(NOTICE_LINE)), "\n\n")


def passages(notice: Column) -> Column:
    """What may state the licence in a notice: its paragraphs without copyright lines, and its lines that name a licence."""
    paragraphs = F.transform(F.split(notice, GAP), lambda part: F.regexp_replace(part, COPYRIGHT_LINE, ""))
    return F.array_union(paragraphs, F.regexp_extract_all(notice, F.lit(NOTICE_LINE), F.lit(0)))


def match_notices(notices: DataFrame, templates: Mapping[str, Sequence[str]], least_cosine: float) -> DataFrame:
    """For each different text in column ``notice``: ``license`` and ``score`` of its best passage, if good enough."""
    parts = notices.select("notice", F.explode(passages(F.col("notice"))).alias("passage")).withColumn("key", F.md5("passage"))
    best = match_passages(parts.select("key", "passage").dropDuplicates(["key"]), templates)
    best = parts.select("notice", "key").join(best, "key").groupBy("notice").agg(F.max("best").alias("best"))
    return best.select("notice", "best.license", "best.score").where(F.col("score") >= least_cosine)


def match_passages(passages: DataFrame, templates: Mapping[str, Sequence[str]]) -> DataFrame:
    """``key`` and ``best``, the score and licence of the best template, for each ``passage`` that shares a term with one."""
    rows, idf, rare = template_weights(templates)
    spark = passages.sparkSession
    weights = F.broadcast(spark.createDataFrame(rows, "license string, template int, term string, weight double"))
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    terms = passages.select("key", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(TERM), F.lit(0))).alias("term"))
    counted = terms.groupBy("key", "term").agg(F.count("*").alias("n")).join(known, "term", "left")
    valued = counted.select("key", "term", (F.col("n") * F.coalesce("idf", F.lit(rare))).alias("value"))
    lengths = valued.groupBy("key").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    products = valued.join(weights, "term").groupBy("key", "license", "template")
    products = products.agg(F.sum(F.col("value") * F.col("weight")).alias("product")).join(lengths, "key")
    scored = products.select("key", "license", F.least(F.lit(1.0), F.round(F.col("product") / F.col("length"), 9)).alias("score"))
    return scored.groupBy("key").agg(F.max(F.struct("score", "license")).alias("best"))


def parent_folder(path: Column) -> Column:
    """The part of a path before its last ``/``; empty at the top."""
    return F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*$", "")).otherwise("")


def folders_above(folder: Column) -> Column:
    """A folder and all folders above it, up to the empty path at the top."""
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), above))


def scan_licenses(
    files: DataFrame,
    path: str = "path",
    text: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    least_cosine: float = LEAST_COSINE,
) -> DataFrame:
    """``files`` with ``license``, ``license_score`` and ``license_from``.

    ``license_from`` is ``notice`` for a file's own notice, the folder whose
    licence file decided otherwise (empty for the top), or null with no licence
    at all. Of several licence files in a folder, and of several templates, the
    best match counts, then the last name. A null or empty text has no notice; a
    row with a null path takes nothing from a folder. Input columns named like a
    result are replaced.
    """
    kept = [name for name in files.columns if name.lower() not in RESULTS]
    names = [unused_name(files, wish) for wish in ("notice_text", "folder_path", "own_license", "folder_license")]
    own_notice, folder, own, above = names
    body, place = quoted(text), quoted(path)
    # Most files have no notice. Each then gets a key of its own that no notice equals, which spreads them in the join.
    key = F.when(notice(body) != "", notice(body)).otherwise(F.hex(F.xxhash64(place)))
    staged = files.select(*map(quoted, kept), key.alias(own_notice), parent_folder(place).alias(folder))

    notices = files.select(notice(body).alias("notice")).where("notice != ''").distinct()
    matched = match_notices(notices, templates, least_cosine)
    licence_files = files.where(place.rlike(LICENCE_FILE)).select(parent_folder(place).alias("above"), notice(body).alias("notice"))
    granted = licence_files.join(matched, "notice").groupBy("above").agg(F.max(F.struct("score", "license")).alias("best"))
    # Folders are far fewer than files, so the way up is walked once for each folder.
    folders = files.where(place.isNotNull()).select(parent_folder(place).alias("folder")).distinct()
    ways = folders.select("folder", F.explode(folders_above(F.col("folder"))).alias("above"))
    nearest = ways.join(granted, "above").groupBy("folder")
    nearest = nearest.agg(F.max(F.struct(F.length("above").alias("depth"), "above", "best")).alias(above))

    matched = matched.select(F.col("notice").alias(own_notice), F.struct("license", "score").alias(own))
    found = staged.join(matched, own_notice, "left").join(nearest.withColumnRenamed("folder", folder), folder, "left")
    has_own, inherited = F.col(own).isNotNull(), F.col(above)
    return found.select(
        *map(quoted, kept),
        F.coalesce(F.col(own)["license"], inherited["best"]["license"]).alias("license"),
        F.coalesce(F.col(own)["score"], inherited["best"]["score"]).alias("license_score"),
        F.when(has_own, "notice").otherwise(inherited["above"]).alias("license_from"),
    )
