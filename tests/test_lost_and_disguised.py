"""Delivery gaps and disguised resends, compared with plain Python over made-up rows and over whole tables."""

import datetime as dt
import fnmatch
import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from dropzone.plans import snapshot
from dropzone.plans.reports import delivery_gaps, disguised_resends
from dropzone.sources.checksums import content_checksum, plain_checksums

MARK = b"\xef\xbb\xbf"


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def forms(content: bytes | None) -> list[bytes]:
    plain = (content or b"").removeprefix(MARK).replace(b"\r\n", b"\n")
    windows = plain.replace(b"\n", b"\r\n")
    return [plain, windows, MARK + plain, MARK + windows]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def listed(folder):
    """Files directly in the landing directory."""
    entries = table(folder, "landing_files")
    root = os.path.commonprefix([e["path"] for e in entries]).rpartition("/")[0]
    return [e for e in entries if not e["is_dir"] and e["path"].rpartition("/")[0] == root]


def gaps_by_hand(names, globs):
    days = {feed: set() for feed in globs}
    for name in names:
        for feed, glob in globs.items():
            found = re.match(re.escape(feed) + r"_([0-9]{8})_", name)
            if found and fnmatch.fnmatchcase(name, glob):
                try:
                    days[feed].add(dt.datetime.strptime(found[1], "%Y%m%d").date())
                except ValueError:
                    pass
    every = set().union(*days.values())
    gaps, one = set(), dt.timedelta(1)
    for feed, seen in days.items():
        day, start = min(every), None
        while day <= max(every) + one:
            free = day not in seen and day <= max(every)
            if free and start is None:
                start = day
            if not free and start is not None:
                gaps.add((feed, start, day - one, (day - start).days))
                start = None
            day += one
    return gaps


def test_gaps_of_made_up_deliveries(spark):
    names = ["a_20260301_1.csv", "a_20260301_1.csv", "a_20260304_x.csv", "a_20260230_x.csv", "a_20260302.csv", "a_20260303_1.txt",
             "b_20260228_1.csv", "xa_20260302_1.csv", "A_20260302_1.csv", None]
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    globs = {"a": "a_*.csv", "b": "b_*", "c": "*"}
    d = lambda day: dt.date(2026, 2, 28) + dt.timedelta(day)
    assert {tuple(row) for row in delivery_gaps(rows, globs).collect()} == {
        ("a", d(0), d(0), 1), ("a", d(2), d(3), 2), ("b", d(1), d(4), 4), ("c", d(0), d(4), 5),
    }
    assert delivery_gaps(rows.limit(0), globs).count() == delivery_gaps(rows, {}).count() == 0


def test_disguised_files(spark):
    ledger = spark.createDataFrame([(md5(MARK + b"k\r\nv\r\n"),), (md5(b""),)], "checksum string")
    files = {
        "known.csv": (b"k\nv\n", True), "other.csv": (b"k\nw\n", True), "raw.bin": (b"\xff\r\n\xfe\x00", True), "raw2.bin": (b"\xff\n\xfe\x00", False),
        "copy1": (b"same\n", True), "copy2": (b"same\n", True), "mark": (MARK, True), "null": (None, True), "two marks": (MARK * 2 + b"k\nw\n", True),
    }
    rows = spark.createDataFrame([(n, c, a) for n, (c, a) in files.items()], "name string, content binary, admitted boolean")
    rows = rows.select("name", "admitted", content_checksum("content").alias("checksum"), plain_checksums("content").alias("plain_checksums"))
    found = {row["name"]: (row["in_ledger"], row["twins"]) for row in disguised_resends(rows, ledger).collect()}
    assert found == {"known.csv": (True, []), "raw.bin": (False, ["raw2.bin"])}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_both_reports_over_whole_tables(spark, tables_root, size):
    folder = os.path.join(tables_root, size)
    files, archive, ledger = listed(folder), table(folder, "destination_entries"), table(folder, "trace_ledger")
    names = [f["name"] for f in files] + [e["name"] for e in archive if not e["is_dir"]] + [row["File"] for row in ledger]
    globs = {row["feed"]: row["name_glob"] for row in table(folder, "feed_settings")}
    gaps = {tuple(row) for row in snapshot.delivery_gaps_from_snapshot(spark, folder).collect()}
    assert gaps == gaps_by_hand(names, globs) and gaps

    taken, known = {e["name"] for e in archive}, {row["Cheksum"] for row in ledger}
    by_plain = {}
    for f in files:
        by_plain.setdefault(forms(f["content"])[0], []).append(f)
    wanted = set()
    for plain, group in by_plain.items():
        for f in group if plain else ():
            own = md5(f["content"])
            twins = sorted((g["name"] for g in group if g["content"] != f["content"]), key=lambda name: name.encode())
            in_ledger = any(md5(form) in known for form in forms(f["content"]))
            if f["name"] not in taken and own not in known and (in_ledger or twins):
                wanted.add((f["name"], own, in_ledger, tuple(twins)))
    found = snapshot.disguised_resends_from_snapshot(spark, folder).collect()
    assert {(row["name"], row["checksum"], row["in_ledger"], tuple(row["twins"])) for row in found} == wanted
    assert len(found) == len(wanted) > 0
