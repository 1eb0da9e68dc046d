"""Operators that compare texts with each other. All texts are made up for the tests."""

import hashlib
import math
import pathlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropzone.llm import decontamination, near_duplicates
from dropzone.llm.chunk_fingerprints import contained_share, fingerprint_texts
from dropzone.llm.components import connected_components
from dropzone.llm.decontamination import find_contamination
from dropzone.llm.fingerprint_stability import fingerprint_stability
from dropzone.llm.fm_index import FmIndex
from dropzone.llm.language_model import LogBilinear, score_texts
from dropzone.llm.license_scan import scan_licenses
from dropzone.llm.license_templates import BSD_NAMES, BSD_TERMS, TEMPLATES
from dropzone.llm.near_duplicates import (
    SIMILARITY,
    SMALL_GROUP,
    common_length,
    keep_first_of_class,
    near_duplicate_classes,
    pairs_between_classes,
    possible_pairs,
    rarest_shingles,
    shingles,
    similarity,
)
from dropzone.llm.repeated_passages import WINDOW, remove_repeated_passages, whole_characters
from dropzone.llm.word_hashes import HashedTexts


def words(seed, count):
    draw = random.Random(seed)
    return [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.randrange(999)}" for _ in range(count)]


def test_fm_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    for _ in range(40):
        text = draw.integers(0, 4, draw.integers(1, 90))
        index = FmIndex(text)
        phrases = draw.integers(1, 6, (9, 2))
        for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
            wanted = [i for i in range(len(text) - 1) if (text[i : i + 2] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == wanted


def test_alignment_equals_the_full_table():
    draw = random.Random(4)
    for _ in range(60):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(1, 150))] for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_length(a, b, 200) == table[-1][-1] >= common_length(a, b, 20)


def test_components_join_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (5, 5)]
    roots = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {row.node: row.root for row in roots} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_near_duplicates(spark):
    base, other = words(1, 400), words(2, 400)
    edited = [*base[:200], "changed", *base[201:]]
    half = base[:200] + other[:200]
    rows = [(3, base), (7, edited), (5, other), (6, half), (None, base), (8, []), (9, []), (4, ["short"]), (4, ["short"])]
    docs = spark.createDataFrame([(i, " ".join(text), "x") for i, text in rows] + [(10, None, "x")], "doc_id long, text string, Class_Id string")
    found = near_duplicate_classes(docs).select("doc_id", "class_id", "class_size").collect()
    assert {row.doc_id: (row.class_id, row.class_size) for row in found} == {
        3: (3, 3), 7: (3, 3), None: (3, 3), 5: (5, 1), 6: (6, 1), 8: (8, 3), 9: (8, 3), 10: (8, 3), 4: (4, 2),
    }
    kept = keep_first_of_class(docs)
    assert sorted(row.doc_id for row in kept.collect()) == [3, 4, 5, 6, 8] and kept.columns == docs.columns
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicates_in_a_crowd_on_one_template(spark):
    template, texts = words(20, 400), []
    for pair in range(60):
        common = template[:]
        common[pair * 6 : pair * 6 + 10] = words(100 + pair, 10)
        for copy in range(2):
            start = (pair * 6 + 60 + copy * 150) % 380
            texts.append(" ".join([*common[:start], *words(1000 + pair * 2 + copy, 16), *common[start + 16 :]]))
    hashed = shingles(HashedTexts([text.encode() for text in texts]))
    links = [(i, j) for j in range(len(texts)) for i in range(j) if similarity(hashed[i], hashed[j]) >= SIMILARITY]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    assert len(set(smallest)) == 58
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id: row.class_id for row in found.collect()} == dict(enumerate(smallest))


def test_large_groups_lose_no_pair_between_classes(spark):
    parts = [[" ".join(words(form * 100 + place, 20)) for form in range(2)] for place in range(20)]
    texts = []
    for number in range(60):
        chosen = [(number * 2654435761 >> place + 3) & 1 for place in range(20)]
        for copy in range(2):
            chosen[number % 20] ^= copy
            texts.append(" ".join(part[form] for part, form in zip(parts, chosen, strict=True)))
    hashed = shingles(HashedTexts([text.encode() for text in texts]))
    alike = {(i, j) for j in range(len(texts)) for i in range(j) if similarity(hashed[i], hashed[j], SIMILARITY) >= SIMILARITY}
    assert len(alike) >= 60
    rarest = rarest_shingles(spark.createDataFrame(list(enumerate(texts)), "node long, text string"), SIMILARITY)
    assert rarest.agg(F.min("n")).first()[0] > SMALL_GROUP
    apart = pairs_between_classes(rarest, spark.createDataFrame([(0, 0), (1, 0)], "node long, root long"), SIMILARITY)
    found = {(row.a, row.b) for row in apart.collect()}
    assert alike - found == {(0, 1)} and len(found) < len(texts) * (len(texts) - 1) / 4


def test_a_crowd_with_one_common_shingle_gives_no_pair_of_unlike_texts(spark):
    # Of 100 shingles, the common one is the 15th by rarity, so two texts share at most 86, too few; in the last two it is the 2nd.
    places = [15] * 200 + [2, 2]
    rows = [(7, node, 100, place, node, 1) for node, place in enumerate(places)]
    rows = spark.createDataFrame(rows, "key long, node long, size int, place long, root long, blocks int")
    assert [tuple(row) for row in possible_pairs(rows, SIMILARITY).collect()] == [(200, 201)]


def test_shingles_are_made_once_in_a_step_of_their_own(spark, monkeypatch):
    plans, write = [], near_duplicates.saved

    def counted(frame, *args):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return write(frame, *args)

    monkeypatch.setattr(near_duplicates, "saved", counted)
    texts = spark.createDataFrame([(0, "one two three four five six"), (1, "one two three four five six")], "node long, text string")
    assert rarest_shingles(texts, SIMILARITY).count() == 2
    assert [plan.count("ArrowEvalPython") for plan in plans if "mark(" in plan] == [1]


def test_repeated_passages_equal_brute_force(spark):
    shared, tail = "é".join(words(5, 60)), " ".join(words(6, 50))
    texts = ["a " + shared + " b", shared[9:] + tail, tail + " end", "z" * 450, "short", None, "", " ".join(words(7, 90)) + "é" * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bodies = [(text or "").encode() for text in texts]
    counts = Counter(body[i : i + WINDOW] for body in bodies for i in range(len(body) - WINDOW + 1))
    cleaned = remove_repeated_passages(docs)
    for row in cleaned.collect():
        body = bodies[row.doc_id]
        gone = {j for i in range(len(body) - WINDOW + 1) if counts[body[i : i + WINDOW]] > 1 for j in range(i, i + WINDOW)}
        assert row.kept == bytes(b for i, b in enumerate(body) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(body), len(gone), sum(i - 1 not in gone for i in gone))
    assert cleaned.select(whole_characters(cleaned.kept)).count() == len(texts)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_contamination(spark):
    item = words(8, 15)
    docs = [(1, ["Start", *item, "end"]), (2, item[:12]), (3, [*item[:13], *words(9, 300)]), (4, ["tiny", "item"]), (5, [])]
    docs = spark.createDataFrame([(i, ", ".join(text).upper(), 0) for i, text in docs] + [(6, None, 0)], "doc_id long, text string, N_hit int")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "Item"), ("c", ""), ("d", None), (None, "tiny")], "item_id string, text string")
    found = {row.doc_id: (row.n_words, row.n_hit, row["items"], row.contaminated) for row in find_contamination(docs, items).collect()}
    assert found == {
        1: (17, 15, ["a"], True), 2: (12, 0, [], False), 3: (313, 13, ["a"], False),
        4: (2, 1, ["b"], True), 5: (0, 0, [], False), 6: (0, 0, [], False),
    }
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def plain_hits(text, items):
    """Number of words, those inside a phrase, and the items hit, by comparing every phrase with every place."""
    split = lambda body: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
    mine, hit, found = split(text), set(), set()
    for name, body in items:
        theirs = split(body)
        length = min(13, len(theirs))
        phrases = {tuple(theirs[i : i + length]) for i in range(len(theirs) - length + 1)} if name is not None and theirs else set()
        for i in range(len(mine) - length + 1):
            if tuple(mine[i : i + length]) in phrases:
                hit.update(range(i, i + length))
                found.add(name)
    return len(mine), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [4 << 20, 200])
def test_contamination_equals_a_plain_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    draw = random.Random(11)
    pool = words(12, 400)
    items = [(f"i{i % 25}", " ".join(pool[at : at + draw.choice([1, 2, 5, 12, 13, 14, 40])])) for i, at in enumerate(draw.sample(range(380), 30))]
    items += [(None, pool[3]), ("none", None), ("Straße", "Éa Straße 1"), items[0], items[0]]
    docs = [" ".join(pool[at : at + draw.randint(0, 60)] + words(at, 20) + pool[:at:7]) for at in range(0, 400, 9)]
    docs += [None, "", "x " * 100_000 + items[0][1], "éa straße 1, Éa STRAßE 1"]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in find_contamination(rows, benchmark).collect():
        wanted = plain_hits(row.text, items)
        assert (row.n_words, row.n_hit, row["items"]) == wanted
        assert row.contaminated == (wanted[1] > 0 and 20 * wanted[1] >= wanted[0])


def test_licences_come_from_notices_and_folders(spark):
    files = {
        "p/LICENSE": "Released under the MIT License.",
        "p/a/b/code.py": "print(1)",
        "p/a/own.py": "# Licensed under the Apache License, Version 2.0.\nx = 1",
        "p/a/COPYING": "This work is licensed under the GNU General Public License, version 3.",
        "p/top.py": None,
        "q/none.py": "nothing",
        None: "x",
    }
    rows = spark.createDataFrame([(path, text, "old") for path, text in files.items()], "path string, text string, License string")
    found = {row.path: (row.license, row.license_from) for row in scan_licenses(rows).collect()}
    assert found == {
        "p/LICENSE": ("MIT", "notice"), "p/a/b/code.py": ("GPL-3.0", "p/a"), "p/a/own.py": ("Apache-2.0", "notice"),
        "p/a/COPYING": ("GPL-3.0", "notice"), "p/top.py": ("MIT", "p"), "q/none.py": (None, None), None: (None, None),
    }


def test_language_model_counts_and_prefers_known_order(spark):
    known = [" ".join(["red", "fox", "runs", "home"] * 30)] * 40
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([*known, "fox red home runs " * 30, "New new", None])], "doc_id long, text string")
    training = docs.where("doc_id < 40")
    rows = {row.doc_id: row for row in score_texts(docs, training).collect()}
    total, distinct = 40 * 121, 5
    assert (rows[41].n_tokens, rows[41].n_known, rows[41].train_tokens) == (3, 1, total)
    expected = 2 * math.log10(1 / (total + distinct + 1)) + math.log10(41 / (total + distinct + 1))
    assert abs(rows[41].base_score - expected) < 1e-9
    assert rows[0].score > rows[40].score and rows[0].score > rows[0].base_score
    assert score_texts(docs.limit(0), training.limit(0)).count() == 0


def test_fingerprints_are_compared_with_an_edit_and_the_next_text(spark):
    draw = random.Random(12)
    texts = {i: " ".join(words(i, draw.randrange(0, 300))) for i in draw.sample(range(-500, 3000), 60)}
    texts |= {4000: "é" * 10, 4001: None, 4002: "", 4003: "x" * 5000, None: "no id"}
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, Fingerprint string")
    ring = sorted((i for i in texts if i is not None), reverse=True) + [None]
    expected = {}
    for i, after in zip(ring, ring[1:] + ring[:1], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 3] + other[: len(text) // 3]
        own, changed, following = fingerprint_texts([body.encode() for body in (text, edited, other)])
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected[i] = (len(text), digest, own, changed, contained_share(own, changed), contained_share(own, following))
    for parts in (1, 5):
        found = fingerprint_stability(docs.repartition(parts)).collect()
        assert len(found) == len(texts) and {row.doc_id: tuple(row)[1:] for row in found} == expected
    single = fingerprint_stability(docs.where("doc_id = 4003")).collect()
    assert [(row.near_next, row.near_edited) for row in single] == [(1.0, 1.0)]
    assert fingerprint_stability(docs.limit(0)).count() == 0
    assert fingerprint_stability(docs.where("doc_id is null")).count() == 1


def test_licences_in_headers_and_whole_texts(spark):
    code = "\nimport os\nlicense = os.getenv('LICENSE')  # which license to print\nprint(license)\n"
    rights = "Copyright (c) 2021 Jane Example and the contributors of Project Foo"  # made up
    files = {
        "a/mit.py": f"# {rights}\n# Released under the MIT License.{code}",
        "a/spdx.c": f"/* {rights} */\n// SPDX-License-Identifier: Apache-2.0{code}",
        "a/zlib.c": f"// SPDX-License-Identifier: Zlib{code}",
        "a/gpl.py": "#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        f"# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# {rights}\n#\n{code}",
        "a/none.py": code,
        "m/LICENSE": f"MIT License\n\n{rights}\n\n" + TEMPLATES["MIT"][2] + "\n\nThe above copyright notice and this permission notice shall be included "
        'in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n',
        "m/below.txt": "text " * 50_000,
        "b/LICENSE.txt": f"{rights}\nAll rights reserved.\n\n{BSD_TERMS}\n",
        "b/c/LICENSE": f"{rights}\n\n{BSD_TERMS}\n{BSD_NAMES}\n",
    }
    wanted = {
        "a/mit.py": "MIT", "a/spdx.c": "Apache-2.0", "a/zlib.c": None, "a/gpl.py": "GPL-3.0", "a/none.py": None,
        "m/LICENSE": "MIT", "m/below.txt": "MIT", "b/LICENSE.txt": "BSD-2-Clause", "b/c/LICENSE": "BSD-3-Clause",
    }
    # Whole licence texts, where the system has them.
    texts = {"Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}
    for name, licence in texts.items():
        source = pathlib.Path("/usr/share/common-licenses", name)
        if source.exists():
            files[f"{name}/COPYING"], wanted[f"{name}/COPYING"] = source.read_text(), licence
    rows = spark.createDataFrame([*files.items(), *files.items()], "path string, text string")
    found = scan_licenses(rows)
    assert {row.path: row.license for row in found.collect()} == wanted and found.count() == 2 * len(files)
    assert scan_licenses(rows.limit(0)).count() == 0


def test_language_model_chances_add_up_to_one():
    draw = np.random.default_rng(3)
    shares = draw.random(41)
    model = LogBilinear(shares / shares.sum(), 7)
    following = draw.integers(0, 41, 3000)
    model.train(iter([(following[:-2], following[1:-1], following[2:])]), 0.1, 0)
    for far, near in [(41, 41), (41, 3), (0, 40), (5, 0)]:
        before = [np.full(41, place) for place in (far, near)]
        assert np.isclose((10 ** model.log_chances(*before, np.arange(41))).sum(), 1, atol=1e-4)


def test_language_model_learns_the_order_of_words_far_down_the_ranks(spark):
    # Texts made up for the test: 400 pairs of words, where the second always follows the first.
    draw = np.random.default_rng(4)

    def text(step: int) -> str:
        return " ".join(f"a{i} b{(i + step) % 400}" for i in draw.integers(0, 400, 50))

    training = spark.createDataFrame([(i, text(0)) for i in range(2000)], "doc_id long, text string")
    docs = spark.createDataFrame([(i, text(i % 2 * 7)) for i in range(40)], "doc_id long, text string")
    rows = score_texts(docs, training).collect()
    ordered = [row.score - row.base_score for row in rows if row.doc_id % 2 == 0]
    mixed = [row.score - row.base_score for row in rows if row.doc_id % 2 == 1]
    assert min(ordered) > 0 and min(ordered) > max(mixed)
