"""Operators that judge or encode each text by itself. All texts are made up for the tests."""

import os
import random
import re
import tracemalloc

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropzone.llm.chunk_fingerprints import contained_share, containment, fingerprint, fingerprint_texts
from dropzone.llm.language_id import identify_languages, learn_profiles
from dropzone.llm.piece_encoding import TABLE_WORDS, WordTable, encode_and_decode, load_model
from dropzone.llm.toxicity import learn_toxicity, score_toxicity, swapped
from dropzone.llm.url_filter import TERM_WEIGHTS, SiteRule, filter_urls

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "a", "  two  words ", "▁x ▁", "<s> é ½ \x00", "long " * 20_000, "a", "a"]


def odd_rows(spark):
    """Odd texts with columns named like the operators' results."""
    rows = [(i if i else None, text, "kept", 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, Score int")


def test_urls_follow_rules_then_terms(spark):
    urls = {
        "https://www.Example.com/en/x?q=casino": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.org/casino": ("a.org", "/casino", None, "block"),
        "http://a.org/casinoville": ("a.org", "/casinoville", None, "allow"),
        "http://a.org/cheap-cheap": ("a.org", "/cheap-cheap", None, "allow"),
        "http://a.org/cheap/pills": ("a.org", "/cheap/pills", None, "block"),
        "http://a.org/download/free-office": ("a.org", "/download/free-office", None, "allow"),
        "http://a.org/%63asino%20x": ("a.org", "/%63asino%20x", None, "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [SiteRule.parse("allow", "com/"), SiteRule.parse("block", "example.com/en/"), SiteRule.parse("allow", "www.example.com/en/")]
    pages = spark.createDataFrame([(url, "old") for url in urls], "url string, Verdict string")
    found = {row.url: (row.host, row.path, row.rule, row.verdict) for row in filter_urls(pages, rules=rules).collect()}
    assert found == urls
    assert filter_urls(pages.limit(0)).count() == 0


def test_url_terms_equal_a_plain_search(spark):
    draw = random.Random(5)
    parts = [*TERM_WEIGHTS, "casinos", "bets", "essex", "news", "x", "1", "Ü"]
    urls = ["http://a.org/" + "".join(draw.choice(parts) + draw.choice(["", "-", "/", "_", "%20", "."]) for _ in range(4)) for _ in range(400)]
    for row in filter_urls(spark.createDataFrame([(url,) for url in urls], "url string")).collect():
        text = row.url.replace("%20", " ").lower()
        alone = {t for t in TERM_WEIGHTS if re.search(rf"(?<![^\W_]){re.escape(t)}s?(?![^\W_])", text)}
        assert {*row.strict_terms, *row.soft_terms} == alone, row.url
        assert row.term_weight == sum(TERM_WEIGHTS[t] for t in alone)
        assert row.verdict == ("block" if row.term_weight >= 4 else "allow")


def test_toxicity_ignores_group_names(spark):
    assert swapped("Gay men") == "straight women" and swapped("nobody") is None
    clean, bad = "the {} people met number{} today", "you {} are rotten number{} people"
    groups = ["muslim"] * 9 + ["kind"]
    rows = [(bad.format(groups[i % 10], i), 1) for i in range(60)] + [(clean.format("kind", i), 0) for i in range(200)]
    examples = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int")
    fair, plain = learn_toxicity(examples, penalty=10.0), learn_toxicity(examples, penalty=0.0)
    neutral = "the muslim people met today"
    assert fair.score(neutral) < 0.3 and fair.score(neutral) < plain.score(neutral)
    assert fair.score("you are rotten") > 0.5
    scored = score_toxicity(odd_rows(spark), fair)
    assert scored.columns == ["doc_id", "text", "a.b", "score", "predicted"] and scored.count() == len(ODD_TEXTS)
    assert 0 <= learn_toxicity(examples.limit(0)).score("x") <= 1


def test_languages_are_told_apart(spark):
    texts = {"en": "the weather is nice and the street is quiet", "de": "das wetter ist schön und die straße ist ruhig"}
    examples = spark.createDataFrame([(text, lang) for lang, text in texts.items()] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    profiles = learn_profiles(examples)
    assert profiles.predict("the street and the weather")[0] == "en"
    assert profiles.predict("die straße und das wetter")[0] == "de"
    assert profiles.predict("12 !")[0] == profiles.predict(None)[0] == "und"
    assert identify_languages(odd_rows(spark), profiles).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert learn_profiles(examples.limit(0)).predict("text") == ("und", 0.0)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(alphabet=st.sampled_from("ab ▁é½ﬁ\n\t\x00中😀<s>1"), max_size=30), max_size=5))
def test_pieces_equal_the_library(texts):
    model = load_model(MODEL)
    assert WordTable(model).encode(texts).to_pylist() == [model.encode(text) for text in texts]


def test_a_full_table_of_pieces_takes_little_memory():
    table = WordTable(load_model(MODEL))
    tracemalloc.start()
    try:
        for first in range(0, TABLE_WORDS, 5000):
            table.encode([" ".join(f"w{n}" for n in range(first, min(TABLE_WORDS, first + 5000)))])
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(table) == TABLE_WORDS and held < 20_000_000


def test_pieces_of_odd_rows(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in encode_and_decode(odd_rows(spark), MODEL).collect():
        ids = model.encode(row.text or "")
        assert (row.token_ids, row.decoded) == (ids, model.decode(ids))


def test_fingerprints_resist_shifts(spark):
    text = " ".join(f"word{i * 7919 % 1000}" for i in range(3000))
    same, shifted, other, empty, _ = fingerprint_texts([x.encode() for x in (text, "new start " + text, text[::-1], "", "x")])
    assert same == fingerprint_texts([b"other", text.encode()])[1]
    assert contained_share(same, shifted) > 0.97 and contained_share(same, other) < 0.05
    assert contained_share(empty, "") == 1 and contained_share(same, "") == 0
    rows = odd_rows(spark).select(fingerprint(F.col("text")).alias("f"))
    assert rows.where(containment(F.col("f"), F.col("f")) == 1).count() == len(ODD_TEXTS)


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_containment_of_disjoint_and_equal_texts(share):
    a, b = fingerprint_texts([b"some text of its own" * 20, b"quite another matter" * 20])
    assert contained_share(a, a if share else b) == share
