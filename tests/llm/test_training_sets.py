"""Packing, hard negatives and the conversation trie against brute force. All rows are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dropzone.llm import sequence_packing
from dropzone.llm.conversation_trie import gather_turns, prefix_trie
from dropzone.llm.hard_negatives import Estimator, Signs, mine_hard_negatives, rotation
from dropzone.llm.sequence_packing import best_fit, least_sequences, pack_documents, pack_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(rows, capacity):
    """Sequences are full from 0 on without gaps or overlaps; returns their number."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    draw = random.Random(1)
    long = " ".join("".join(draw.choices("abcdé", k=5)) for _ in range(900))
    texts = [long, "Don't  stop,\nNOW <|endoftext|>x́ \x1c ", None, "", "one two", "one two", " ", "İ ß Σας 12 3.5!"]
    docs = spark.createDataFrame([(i if i else None, text, 7) for i, text in enumerate(texts)], "doc_id int, text string, Length int")
    rows = pack_documents(docs, TOKENIZER, capacity=500).collect()
    check_packing(rows, 500)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = set()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted |= {(i or None, n, at, len(ids[at : at + 500]), zlib.crc32(ids[at : at + 500])) for n, at in enumerate(range(0, len(ids), 500))}
    assert {tuple(row)[:5] for row in rows} == wanted and len(rows) == len(wanted)
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_bound_and_best_fit():
    draw = np.random.default_rng(2)
    for _ in range(300):
        lengths = draw.integers(1, 21, draw.integers(1, 9))
        least = [0] + [99] * ((1 << len(lengths)) - 1)  # fewest sequences for each set of pieces
        fits = [lengths[[i for i in range(len(lengths)) if s >> i & 1]].sum() <= 20 for s in range(len(least))]
        for pieces in range(1, len(least)):
            part = pieces
            while part:
                if fits[part]:
                    least[pieces] = min(least[pieces], least[pieces ^ part] + 1)
                part = (part - 1) & pieces
        assert least_sequences(lengths, 20) <= least[-1] <= best_fit(lengths, 20)[2]
    assert least_sequences(np.full(30, 9), 20) == 15 and least_sequences(np.full(10, 11), 20) == 10


def test_partitions_exchange_open_sequences(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PARTITION_PIECES", 200)
    lengths = np.random.default_rng(3).integers(1, 60, 4000)
    pieces = spark.createDataFrame([(int(n),) for n in lengths], "length long")
    rows = pack_pieces(pieces, 100).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert check_packing(rows, 100) <= least_sequences(lengths, 100) + 1
    assert check_packing(pack_pieces(pieces.where("length > 50"), 100).collect(), 100) == (lengths > 50).sum()


def test_intervals_hold_the_scores():
    draw = np.random.default_rng(4)
    for width in (1, 7, 64, 130):
        anchors, rows = draw.integers(-200, 200, (9, width)), draw.integers(-200, 200, (40, width))
        rows[0], anchors[0], rows[1] = 0, 0, anchors[1]
        turn = rotation(width)
        low, high = Estimator(anchors, turn).bounds(Signs.of(rows, turn))
        assert (low <= anchors @ rows.T).all() and (anchors @ rows.T <= high).all()


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centre = draw.normal(size=(3, 12))
    vectors = {i: (i % 3, (centre[i % 3] + draw.normal(size=12) * 1.5 + 0.4).round(2).tolist()) for i in range(700)}
    vectors[30] = vectors[33] = vectors[36]  # equal scores
    vectors |= {700: (8, vectors[3][1]), 800: (None, [0.1] * 12), 900: (1, None), 1000: (1, [0.1] * 11 + [float("nan")]), 1100: (1, [None] * 12)}
    frame = spark.createDataFrame([(i, label, v, "x") for i, (label, v) in vectors.items()], "vec_id long, label int, embedding array<double>, Score string")
    usable = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, (label, v) in vectors.items() if i < 800}
    wanted = []
    for anchor in range(0, 701, 20):
        label, vector = usable[anchor]
        scored = sorted((-int(vector @ other), i, kind) for i, (kind, other) in usable.items() if i != anchor)
        for minus, positive, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [(-s, i) for s, i, kind in scored if kind != label and 30 * -minus <= -100 * s <= 90 * -minus]
            wanted += [(anchor, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(fitting[:10], 1)]
    assert len(wanted) > 1000
    assert sorted(tuple(row) for row in mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()) == sorted(wanted)
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert mine_hard_negatives(frame, F.col("vec_id") == 800).count() == 0


def brute_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        childless = [n for n in subtree if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in subtree)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].replace("\t", " ").replace("\n", " ").split(" ")) for n in subtree if n and n[-1][1])
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in subtree),
            len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_brute_force(spark):
    draw = random.Random(6)
    texts = ["a", "b c", "d\te\nf", ""]
    conversations = {}
    for _ in range(400):
        # Ids in several shards, negative ones too.
        conversations[draw.randrange(-9000, 30_000)] = [(draw.choice(["", "u"]), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))]
    conversations |= {i: [("u", "same"), ("u", "b c")] for i in range(40_000, 40_300)}
    frame = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    rows = prefix_trie(frame).collect()
    assert {tuple(row) for row in rows} == brute_trie(conversations) and len(rows) == len(set(rows))
    assert prefix_trie(frame.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "u", "c"), (1, None, None, None), (1, 1, "b", "y"), (1, 1, "a", "z"), (1, 1, "a", "z"), (2, 1, "u", None)]
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {1: [("", ""), ("a", "z"), ("a", "z"), ("b", "y"), ("u", "c")], 2: [("u", "")]}
