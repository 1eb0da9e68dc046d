"""Near duplicates by Order MinHash, checked by banded alignment.

Texts are compared as sequences of five-word shingles. For each of several
random orders, a sketch takes the smallest shingles, with repeats told apart by
their number, and keeps them in text order. Two texts share a sketch only if
they share those shingles in the same order, so the chance follows their edit
similarity. Texts with a common sketch are candidates. Each sketch exists in a
short and a long form: the long one keeps apart texts that merely share a
common passage, so a crowd of these does not hide real copies.

Within a group of equal sketches, every text is compared with one of them, so
the number of candidates grows with the group and not with its square. Where that
one is unlike some of the group, as among texts on one template, its texts are
grouped again by their rarest shingles. Two similar texts always share one of
these. A small group is compared pair by pair, a large one first with its most
typical text, which has the fewest shingles rarer than what the group shares. Then
texts of a large group that are still in different classes are compared pair by
pair, unless their sizes and the places of a shared shingle rule a link out.

The similarity is the length of the longest common subsequence of shingles as a
part of all shingles of both texts. Linked texts form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.columns import likely_in, quoted, saved, unused_name
from dropzone.llm.components import connected_components
from dropzone.llm.word_hashes import HashedTexts, scrambled, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ORDERS = 16  # disjoint random orders, each of which gives one short and one long sketch
SHORT, LONG = 4, 12  # shingles in a sketch
TEXT_ROWS = 1000  # whole texts that a task hands to Python at once
HASHED_BYTES = 1 << 18  # bytes of text whose shingles are made at once
SMALL_GROUP = 16  # texts with a rare shingle that are all compared with each other at once
BLOCK = 1000  # texts of a large group that a task pairs with the others
CLASS_COLUMNS = ("class_id", "class_size", "class_key")
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: HashedTexts) -> list[np.ndarray]:
    """For each text, its five-word shingles as numbers, in order; fewer words form one shingle."""
    numbers, firsts = texts.numbers, texts.firsts
    count = max(0, len(numbers) - SHINGLE_WORDS + 1)
    joined = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        joined = joined * MIX + numbers[i : i + count]
    joined = scrambled(joined)
    out = []
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            out.append(joined[start : end - SHINGLE_WORDS + 1])
        else:
            short = np.zeros(int(end > start), np.uint64)
            for number in numbers[start:end]:
                short = short * MIX + number
            out.append(scrambled(short + np.uint64(end - start)))
    return out


def labelled(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles mixed with how often each came before, so that repeats differ, and their increasing order."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    if new.all():
        return values, order
    starts = np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    times = np.empty(len(values), np.uint64)
    times[order] = np.arange(len(values)) - starts
    values = np.where(times > 0, scrambled(values + times * MIX), values)
    return values, np.argsort(values, kind="stable")


def order_sketches(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The sketches of each text's shingles, each as one number.

    The highest bits of a labelled shingle choose its order, the rest its rank
    there. An order that holds no shingle of a text gives no sketch.
    """
    bounds = (np.arange(ORDERS, dtype=np.uint64) << np.uint64(64 - (ORDERS - 1).bit_length()))[1:]
    places, values = [], [np.zeros(1, np.uint64)]
    held = 1  # place 0 stands for none
    for text in texts:
        marked, order = labelled(text)
        cuts = np.concatenate([[0], np.searchsorted(marked[order], bounds), [len(order)]])
        chosen = cuts[:-1, None] + np.arange(LONG)
        inside = chosen < cuts[1:, None]
        places.append(np.where(inside, order[np.where(inside, chosen, 0)] + held, 0) if len(order) else np.zeros(chosen.shape, np.int64))
        values.append(marked)
        held += len(marked)
    if not texts:
        return []
    smallest, marked = np.concatenate(places), np.concatenate(values)
    out = np.zeros((len(smallest), 2), np.uint64)
    for form, count in enumerate((SHORT, LONG)):
        kept = np.sort(smallest[:, :count], axis=1)  # text order
        number = np.tile(np.arange(ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(form), len(texts))
        for column in kept.T:
            number = np.where(column > 0, scrambled(number * MIX + marked[column]), number)
        out[:, form] = number
    filled = (smallest[:, 0] > 0).reshape(len(texts), ORDERS)
    return [row[full].ravel() for row, full in zip(out.reshape(len(texts), ORDERS, 2), filled, strict=True)]


def common_length(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence that pairs places at most ``band`` apart.

    One bit for each place of ``a`` holds a row of the alignment table, and whole
    rows are computed by arithmetic on long integers.
    """
    block = max(64, band)
    row = (1 << len(a)) - 1
    for start in range(0, len(b), block):
        low, high = max(0, start - band), min(len(a), start + block + band)
        if low >= high:
            break
        places: dict[int, int] = {}
        for i in range(low, high):
            places[a[i]] = places.get(a[i], 0) | 1 << (i - low)
        full = (1 << (high - low)) - 1
        part = (row >> low) & full
        for value in b[start : start + block]:
            hits = part & places.get(value, 0)
            if hits:
                part = ((part + hits) | (part - hits)) & full
        row = row & ~(full << low) | part << low
    return len(a) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Common shingles in order as a part of all shingles of both; 0 if it can't reach ``at_least``.

    Two texts without a word have 1, one of them 0.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shorter, total = min(len(a), len(b)), len(a) + len(b)
    if shorter < at_least * max(len(a), len(b)):
        return 0.0
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    differ = np.flatnonzero(a[len(a) - shorter + head :][::-1] != b[len(b) - shorter + head :][::-1])
    tail = int(differ[0]) if len(differ) else shorter - head
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    # With a similarity s, at most (1 - s) / (1 + s) of all places have no partner, which bounds the band.
    band = int(total * (1 - at_least) / (1 + at_least)) + 1
    common = head + tail + (common_length(a.tolist(), b.tolist(), band) if len(a) and len(b) else 0)
    return common / (total - common)


def sketch(text: Column) -> Column:
    """Number of shingles and all sketches of each text; none for a text without words."""

    @F.arrow_udf("struct<size:int,sketches:array<long>>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes: list[int] = []
            found = [np.empty(0, np.uint64)]
            for block in text_blocks((body.as_py() for body in texts), HASHED_BYTES):
                values = shingles(HashedTexts(block))
                sizes.extend(map(len, values))
                found.extend(order_sketches(values))
            ends = np.cumsum([len(x) for x in found]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), lists], ["size", "sketches"])

    return sketches(text)


def alike(first: Column, second: Column, at_least: float) -> Column:
    """Whether two texts have the wanted similarity."""

    @F.arrow_udf("boolean")
    def check(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for firsts, seconds in batches:
            answers = []
            for pair in zip(firsts, seconds, strict=True):
                a, b = shingles(HashedTexts([(body.as_py() or "").encode() for body in pair]))
                answers.append(similarity(a, b, at_least) >= at_least)
            yield pa.array(answers, pa.bool_())

    return check(first, second)


def marked_shingles(text: Column) -> Column:
    """All shingles of each text, with repeats told apart."""

    @F.arrow_udf("array<long>")
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [np.empty(0, np.uint64)]
            for block in text_blocks((body.as_py() for body in texts), HASHED_BYTES):
                found.extend(labelled(values)[0] for values in shingles(HashedTexts(block)))
            ends = np.cumsum([len(x) for x in found]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))

    return mark(text)


def rarest_shingles(texts: DataFrame, at_least: float) -> DataFrame:
    """The rarest shingles of the different ``texts`` (``node``, ``text``), of which two similar texts share one.

    For each ``node`` and ``key``: the text's ``size``, the number ``n`` of texts with
    the shingle, its ``place`` among the text's shingles by rarity, and the part of
    the text that is much ``rarer``.
    """
    # Saved, as tasks that also look up shingles would need several Python processes each and hash every text twice.
    marked = saved(texts.select("node", marked_shingles(F.col("text")).alias("keys")), "marked", TEXT_ROWS)
    # The size is taken first, as each exploded row would otherwise carry the whole list.
    rows = marked.select("node", "keys", F.size("keys").alias("size")).select("node", "size", F.explode("keys").alias("key"))
    counts = saved(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shingles", TEXT_ROWS)
    known = rows.where(likely_in(F.col("key"), counts.select("key"))).join(counts, "key")
    # The rest of either text is smaller than what two similar texts must share, so they share one of these.
    own = Window.partitionBy("node")
    alone = F.col("size") - F.count("*").over(own)
    place = alone + F.row_number().over(own.orderBy("n", "key"))
    much_rarer = F.count("*").over(own.orderBy(F.log2("n")).rangeBetween(Window.unboundedPreceding, -1))
    chosen = known.select("*", place.alias("place"), ((alone + much_rarer) / F.col("size")).alias("rarer"))
    chosen = chosen.where(F.col("place") <= F.col("size") - F.ceil(at_least * F.col("size") - 1e-9) + 1)
    return saved(chosen.select("node", "size", "key", "n", "place", "rarer"), "rarest", TEXT_ROWS)


def first_pairs(chosen: DataFrame, at_least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` with a common rarest shingle: all of a small group, and of a large one those with its typical text."""
    member = F.struct("node", "size")
    small = chosen.where(F.col("n") <= SMALL_GROUP).groupBy("key").agg(F.sort_array(F.collect_list(member)).alias("members"))
    small = small.where(F.size("members") > 1).select("members").distinct()
    small = small.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    large = chosen.where(F.col("n") > SMALL_GROUP)
    typical = large.groupBy("key").agg(F.min(F.struct("rarer", "node", "size")).alias("t"))
    typical = typical.select("key", F.struct("t.node", "t.size").alias("a"))
    pairs = small.unionAll(large.join(typical, "key").select("a", member.alias("b")))
    near = F.least("a.size", "b.size") >= at_least * F.greatest("a.size", "b.size")
    pairs = pairs.where(near & (F.col("a.node") != F.col("b.node")))
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def possible_pairs(rows: DataFrame, at_least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of texts with a common ``key`` and different roots, by the place of their first common shingle.

    Shingles have the same order by rarity in all texts, so after the first common
    one, two texts share at most the rest of either. A group is dealt over tasks in
    blocks of its texts.
    """
    text = F.struct("node", "size", "place", "root")
    a = rows.select("key", text.alias("a"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    b = rows.select("key", text.alias("b"), F.pmod(F.hash("node"), F.col("blocks")).alias("block"))
    near = F.least("a.size", "b.size") >= at_least * F.greatest("a.size", "b.size")
    apart = (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    most = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = most >= at_least / (1 + at_least) * (F.col("a.size") + F.col("b.size")) - 1e-9
    return a.join(b, ["key", "block"]).where(apart & near & enough).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def pairs_between_classes(chosen: DataFrame, classes: DataFrame, at_least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of large groups that may be similar and are not in one class (``node``, ``root``) yet.

    Besides the rarest shingles that two texts share, they have at most the rest of
    either text in common. A pair that also shares one of a small group counts as
    compared.
    """
    rows = chosen.where(F.col("n") > SMALL_GROUP).join(classes, "node", "left")
    rows = rows.select("key", "node", "size", "place", F.coalesce("root", "node").alias("root"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    mixed = rows.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    rows = saved(rows.join(mixed, "key", "left_semi"), "mixed")
    a, b = (rows.select("key", F.col("node").alias(text), F.struct("size", "place").alias(f"in_{text}")) for text in "ab")
    shared = possible_pairs(rows, at_least).join(a, "a").join(b, ["b", "key"])
    size = {text: F.any_value(f"in_{text}.size") for text in "ab"}
    rest = F.least(*[size[text] - F.max(f"in_{text}.place") for text in "ab"])
    shared = shared.groupBy("a", "b").agg((F.count("*") + rest).alias("common"), (size["a"] + size["b"]).alias("total"))
    return shared.where(F.col("common") >= at_least / (1 + at_least) * F.col("total") - 1e-9).select("a", "b")


def near_duplicate_classes(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", at_least: float = SIMILARITY
) -> DataFrame:
    """``documents`` with ``class_id``, the smallest id of the row's class, ``class_size``, its rows, and ``class_key``.

    The key tells classes apart even where ids are null or repeat.

    Equal texts are always in one class, and so are all empty and null texts. A
    text that is like no other is a class of its own. Rows with a null id count,
    but don't name a class unless all its ids are null. Input columns named like
    a result are replaced.
    """
    digest = F.unhex(F.md5(F.coalesce(quoted(text), F.lit("")).cast("binary")))
    rows = documents.select(quoted(doc_id).alias("id"), digest.alias("node"), sketch(quoted(text)).alias("s"))
    rows = saved(rows.select("id", "node", F.col("s.size").alias("size"), F.col("s.sketches").alias("sketches")), "sketches", TEXT_ROWS)

    entries = rows.select("node", "size", F.explode("sketches").alias("key"))
    first = entries.groupBy("key").agg(F.min(F.struct("node", "size")).alias("first"), F.max("node").alias("last"))
    first = saved(first.where(F.col("first.node") < F.col("last")).select("key", "first"), "firsts")
    near = F.least("size", "first.size") >= at_least * F.greatest("size", "first.size")
    shared = entries.where(likely_in(F.col("key"), first.select("key")))
    pairs = shared.join(first, "key").where(F.col("node") > F.col("first.node"))
    pairs = saved(pairs.select(F.col("first.node").alias("a"), F.col("node").alias("b"), near.alias("near")).distinct(), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = documents.select(digest.alias("node"), quoted(text).alias("text"))
    texts = texts.where(likely_in(F.col("node"), wanted)).join(wanted, "node", "left_semi")
    texts = saved(texts.dropDuplicates(["node"]), "texts", TEXT_ROWS)

    def linked(candidates: DataFrame) -> DataFrame:
        compared = candidates.join(texts.toDF("a", "first"), "a").join(texts.toDF("b", "second"), "b")
        return saved(compared.where(alike(F.col("first"), F.col("second"), at_least)).select("a", "b"), "links", TEXT_ROWS // 4)

    links = linked(pairs.where("near").select("a", "b"))
    # Two texts that were compared with the same third one may be alike unless both are like it.
    found = pairs.join(links.withColumn("like", F.lit(1)), ["a", "b"], "left").groupBy("a")
    unlike = found.agg(F.count("*").alias("n"), F.count("like").alias("n_like")).where("n > 1 and n_like < n")
    crowd = pairs.join(unlike, "a", "left_semi").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rarest = rarest_shingles(texts.join(crowd, "node", "left_semi"), at_least)
    others = first_pairs(rarest, at_least).join(pairs, ["a", "b"], "left_anti")
    # Two texts that are already in one class need no comparison, and each comparison moves both texts.
    classes = saved(connected_components(links), "classes")
    others = others.join(classes.toDF("a", "a_root"), "a", "left").join(classes.toDF("b", "b_root"), "b", "left")
    others = others.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")
    others = saved(others, "others")
    links = links.unionAll(linked(others))
    rest = pairs_between_classes(rarest, saved(connected_components(links), "classes"), at_least)
    rest = rest.join(pairs.select("a", "b").unionAll(others), ["a", "b"], "left_anti")
    links = links.unionAll(linked(saved(rest, "rest")))

    roots = rows.select("id", "node").join(connected_components(links), "node", "left")
    root = F.coalesce("root", "node")
    sizes = roots.groupBy(root.alias("root")).agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    nodes = roots.select("node", root.alias("root")).distinct().join(sizes, "root")
    nodes = nodes.select("node", "class_id", "class_size", F.hex("root").alias("class_key"))
    kept = [name for name in documents.columns if name.lower() not in CLASS_COLUMNS]
    held = unused_name(documents, "node")
    return (
        documents.select(*map(quoted, kept), digest.alias(held))
        .join(nodes.withColumnRenamed("node", held), held)
        .select(*map(quoted, kept), *CLASS_COLUMNS)
    )


def keep_first_of_class(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each class of near duplicates, that with the smallest id, in the columns of ``documents``.

    Of several rows with that id, any one stays.
    """
    classes = near_duplicate_classes(documents, text, doc_id)
    single = classes.where("class_size = 1")
    crowd = classes.where(F.col("class_size") > 1).where(quoted(doc_id).eqNullSafe(F.col("class_id")))
    crowd = crowd.dropDuplicates(["class_key"])
    return single.unionAll(crowd).select(*map(quoted, documents.columns))
