"""Prefix trie of conversations: which first turns they share, and how many words caching these saves.

A node is a sequence of first turns, and its members are the conversations that
start with it. Conversations come in shards of neighbouring ids. Within a shard,
an index maps each turn at each position to the set of its conversations, a bitset.
From the root down, a node's members cut with the index give its children.

Nodes of all shards are then put together by a digest of their turns. What a node
needs from its whole subtree adds up without a walk through the whole trie: each
node belongs to its smallest member, so the shard with that conversation counts
it once, and sums over the shards' own subtrees are simply added.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import quoted, saved

SHARD_BITS = 12  # ids that differ only in their last bits, this many, are in one shard
WORD = r"[^\x20\x09-\x0D]+"
KEY = ["key_1", "key_2"]
PARENT = ["parent_1", "parent_2"]
ROOT = bytes(16)
LOCAL = pa.schema(
    [(name, pa.int64()) for name in ("shard", "place", "parent_place", *KEY, *PARENT, "depth", "words", "least", "members")]
    + [("ends", pa.list_(pa.int64()))]
)
LOCAL_DDL = ", ".join(f"{name} long" for name in LOCAL.names[:-1]) + ", ends array<long>"
SUMS = pa.schema(
    [(name, pa.int64()) for name in ("shard", *KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "leaves", "saved")]
    + [("ends", pa.list_(pa.int64()))]
)
SUMS_DDL = ", ".join(f"{name} long" for name in SUMS.names[:-1]) + ", ends array<long>"
NODES = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string())]
)
NODES_DDL = ", ".join(f"{name} long" for name in NODES.names[:-1]) + ", ends_sha256 string"


def gather_turns(rows: DataFrame, *along: str) -> DataFrame:
    """One row for each ``conv_id`` with ``turns``, its roles and texts by turn; null turns come first.

    Null roles and texts become empty. Turns with the same number stand by role
    and text. ``along`` names columns that depend on the id alone.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy(*along, "conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches, in one table for each combination of values in ``names``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.column_stack([batch[name].to_numpy() for name in names])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if held and any(held[-1][name][-1] != batch[name][start] for name in names):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def shard_nodes(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> Iterator[tuple]:
    """The trie of one shard, parents first.

    Gives each node's place, its parent's place, its digest and its parent's,
    depth, words of the last turn, smallest member, number of members, and the
    members that end there. ``ids`` increase.
    """
    index: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    going_on: defaultdict[int, int] = defaultdict(int)  # conversations with a turn at each position
    for i, conversation in enumerate(turns):
        for position, turn in enumerate(conversation):
            index[position, turn] |= 1 << i
            going_on[position] |= 1 << i

    def numbers(members: int) -> Iterator[int]:
        while members:
            lowest = members & -members
            yield lowest.bit_length() - 1
            members ^= lowest

    place = 0
    waiting = [(-1, ROOT, ROOT, 0, (1 << len(ids)) - 1)]
    while waiting:
        above, parent, key, depth, members = waiting.pop()
        first = (members & -members).bit_length() - 1
        left = members & going_on[depth]
        ends = [ids[i] for i in numbers(members ^ left)]
        yield place, above, key, parent, depth, words[first][depth - 1] if depth else 0, ids[first], members.bit_count(), ends
        while left:
            turn = turns[(left & -left).bit_length() - 1][depth]
            child = left & index[depth, turn]
            waiting.append((place, key, hashlib.blake2b(key + turn, digest_size=16).digest(), depth + 1, child))
            left ^= child
        place += 1


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard of sorted conversations."""
    for shard in groups(batches, ["shard"]):
        ids, number = shard["conv_id"].to_pylist(), shard["shard"][0].as_py()
        rows = []
        for place, above, key, parent, *rest in shard_nodes(ids, shard["turns"].to_pylist(), shard["words"].to_pylist()):
            rows.append((number, place, above, *np.frombuffer(key + parent, np.int64).tolist(), *rest))
            if len(rows) == 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), LOCAL.types)], schema=LOCAL)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), LOCAL.types)], schema=LOCAL)


def sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to the leaves and saved words of its nodes, and the nodes' parents."""
    for shard in groups(batches, ["shard"]):
        column = {name: shard[name].to_numpy() for name in shard.column_names if name != "ends"}
        # A node's smallest member is in one shard, which counts the node itself.
        own = column["least"] == column["conv_id"]
        leaves = (own & (column["n_children"] == 0)).astype(np.int64).tolist()
        kept = (column["words"] * (column["members"] - own)).tolist()
        above = column["parent_place"].tolist()
        for place in range(len(above) - 1, 0, -1):
            leaves[above[place]] += leaves[place]
            kept[above[place]] += kept[place]
        parents = pa.array(column["conv_id"][column["parent_place"]], mask=column["parent_place"] < 0)
        added = {"parent_conv_id": parents, "leaves": pa.array(leaves, pa.int64()), "saved": pa.array(kept, pa.int64())}
        columns = [added[name] if name in added else shard[name].combine_chunks() for name in SUMS.names]
        yield from pa.Table.from_arrays(columns, schema=SUMS).to_batches(10_000)


def join_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its rows in all shards, which follow each other by shard."""
    rows: list[tuple] = []
    key, row, digest, ended = None, [], hashlib.sha256(), False

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), NODES.types)], schema=NODES)

    for part in batches:
        for _, key_1, key_2, *known, leaves, saved_words, ends in zip(*[part[name].to_pylist() for name in SUMS.names]):
            if key != (key_1, key_2):
                if key:
                    rows.append((*row, digest.hexdigest()))
                key, row, digest, ended = (key_1, key_2), [*known, 0, 0], hashlib.sha256(), False
                if len(rows) >= 10_000:
                    yield batch()
                    rows = []
            row[-2] += leaves
            row[-1] += saved_words
            if ends:
                digest.update(("," * ended + ",".join(map(str, ends))).encode())
                ended = True
    if key:
        rows.append((*row, digest.hexdigest()))
        yield batch()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations``, which have a ``conv_id`` each and ``turns`` of role and text.

    - ``conv_id``: the smallest member; with ``depth``, it names the node
    - ``parent_conv_id``: that of the node one turn shorter; null for the root
    - ``n_convs``, ``n_children``: members and children
    - ``n_leaves``: nodes without children in the subtree, the node itself included
    - ``saved_tokens``: over the subtree, words of each node's last text for every member but the first
    - ``ends_sha256``: digest of the ids, in order and joined by commas, of members without further turns

    Conversations without turns are members of the root. Those without an id are
    left out. Ids must not repeat. Without conversations there is no root.
    """
    turns = quoted("turns")
    hashed = F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]))))
    known = conversations.where("conv_id is not null").select(
        F.shiftright("conv_id", SHARD_BITS).alias("shard"),
        F.col("conv_id").cast("long").alias("conv_id"),
        hashed.alias("turns"),
        F.transform(turns, lambda t: F.regexp_count(t["text"], F.lit(WORD)).cast("long")).alias("words"),
    )
    local = saved(known.repartition("shard").sortWithinPartitions("shard", "conv_id").mapInArrow(build_shards, LOCAL_DDL), "shards")

    whole = local.groupBy(*KEY).agg(
        F.min("least").alias("conv_id"), F.sum("members").alias("n_convs"), *[F.min(name).alias(name) for name in (*PARENT, "depth")]
    )
    whole = saved(whole, "nodes")
    children = whole.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, KEY)]).agg(F.count("*").alias("n_children"))
    whole = whole.drop(*PARENT, "depth").join(children, KEY, "left").fillna(0, ["n_children"])
    rows = local.join(whole, KEY).repartition("shard").sortWithinPartitions("shard", "place")
    sums = rows.mapInArrow(sum_shards, SUMS_DDL)
    return sums.repartition(*KEY).sortWithinPartitions(*KEY, "shard").mapInArrow(join_shards, NODES_DDL)
