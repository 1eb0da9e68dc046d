"""Every stage of the corpus pipeline on odd documents. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline


def words(seed, count):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.randrange(999)}" for _ in range(count))


# Columns named like results of the stages must come through unharmed.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, class_id string, items string, `kept` int, N_hit int, `a.b` int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = words(1, 60)
    texts = [words(i, 80) for i in range(10, 50)]
    texts[1] = texts[0].replace(" ", "  ", 3)  # a near copy
    texts[2], texts[3] = words(2, 90) + " " + passage, passage + " " + words(3, 90)
    texts[4] = words(4, 30) + " " + words(9, 20)  # half of it is benchmark text
    texts[5:15] = [f"you rotten {words(60 + i, 50)}" for i in range(10)]
    texts += [None, "", "x " * 60_000, "you rotten " + words(99, 50)]
    rows = [(i, text, None, "s", len(text or ""), "own", "own", "own", 7, 7, 7) for i, text in enumerate(texts)] + [(None, "no id", *[None] * 9)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder + "/documents.parquet")
    labels = [(i, int(5 <= i < 15)) for i in range(40)] + [(None, 1), (41, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(folder + "/labels.parquet")
    spark.createDataFrame([("b", words(9, 20)), (None, None)], "item_id string, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


def test_each_stage_keeps_clean_documents_and_foreign_columns(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet")
    before = {row.doc_id: row for row in docs.collect()}
    gone = {"toxicity": {*range(5, 15), 43}, "near duplicates": {1, 41}, "repeated passages": set(), "benchmark contamination": {4}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns
        rows = {row.doc_id: row for row in after.collect()}
        assert before.keys() - rows.keys() == gone[name] and after.count() == len(rows), name
        for doc_id, row in rows.items():
            if name != "repeated passages":
                assert row == before[doc_id]
            else:
                assert tuple(row)[5:] == tuple(before[doc_id])[5:] and (doc_id is None or len(row.text or "") == row.n_chars)
        assert stage(spark, docs.limit(0), tables).count() == 0
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert ids.count() == len(before) and ids.where("doc_id = 41 and n_tokens = 0 and decodes").count() == 1


def test_all_stages_in_a_row(spark, tables):
    kept = {row.doc_id for row in corpus_pipeline.run(spark, tables).collect()}
    assert kept == {None, 0, 2, 3, *range(15, 41), 42}
