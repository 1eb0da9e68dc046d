"""Batched admission, daily replay and arrival watermarks against brute-force sequential runs."""

import datetime as dt
import hashlib
import os
import random

from pyspark.sql import functions as F

from dropzone.functions.ledger import STATE_MOVED, STATE_NAME_TAKEN, STATE_REJECTED
from dropzone.plans.snapshot import Snapshot, replay_daily_runs_from_snapshot
from dropzone.streaming.arrivals import arrival_watermarks, daily_arrival_counts

UTC = dt.timezone.utc


def made_up_files(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    for i in range(n):
        landed = None if rnd.random() < 0.05 else base + dt.timedelta(seconds=rnd.randrange(0, 20 * 86400))
        if landed is not None and rnd.random() < 0.1:
            landed = landed.replace(hour=0, minute=0, second=0)
        mtime = (landed or base) - dt.timedelta(hours=rnd.choice([0, 1, 30, 60, 200, -5]))
        body = rnd.choice(["", "same", "dup-a", "dup-b"]) if rnd.random() < 0.4 else f"unique {i}"
        rows.append((f"/l/f{i}.csv", f"f{i}.csv", len(body), mtime, landed, hashlib.md5(body.encode()).hexdigest()))
    return rows


SCHEMA = "path string, name string, length bigint, modification_time timestamp, landed_at timestamp, checksum string"


def day(ts):
    return None if ts is None else ts.astimezone(UTC).date()


def sequential(rows, batch_of, archive, history):
    """Trace batch after batch, recording every decision before the next batch decides."""
    ledger = set(history)
    moved_names = set()
    out = {}
    batches = sorted({batch_of(r) for r in rows}, key=lambda b: (b is not None, b))
    for b in batches:
        members = [r for r in rows if batch_of(r) == b]
        decided = []
        for r in members:
            taken = r[1] in archive or r[1] in moved_names
            seen = r[5] in ledger
            decided.append((r, taken, seen))
        for r, taken, seen in decided:
            if not taken and not seen:
                moved_names.add(r[1])
            ledger.add(r[5])
            out[r[1]] = (b, taken, seen)
    return out


def test_replay_of_a_snapshot_equals_its_daily_runs(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    snap = Snapshot(spark, folder)
    waiting = [(r.name, r.landed, r.checksum) for r in snap.landing_with_checksums("landed_at").select(
        "name", F.unix_seconds("landed_at").alias("landed"), "checksum").collect()]
    archive = {r.name for r in snap.archive().select("name").collect()}
    ledger = {r.Cheksum for r in snap.ledger().select("Cheksum").collect()}
    first, last = dt.date(2026, 3, 2), dt.date(2026, 6, 29)
    expected = {}
    for today in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        start = dt.datetime(today.year, today.month, today.day, tzinfo=UTC).timestamp()
        listed = [f for f in waiting if f[1] is None or f[1] < start]
        states = {
            name: STATE_REJECTED if checksum in ledger else STATE_NAME_TAKEN if name in archive else STATE_MOVED
            for name, _, checksum in listed
        }
        for name, state in states.items():
            seen, _, n_rows, _ = expected.get(name, (today, None, 0, None))
            expected[name] = (seen, today if state == STATE_MOVED else None, n_rows + 1, state)
        moved = {name for name, state in states.items() if state == STATE_MOVED}
        ledger |= {checksum for _, _, checksum in listed}
        archive |= moved
        waiting = [f for f in waiting if f[0] not in moved]
    got = {r.name: (r.first_run, r.moved_on, r.n_rows, r.final_state) for r in replay_daily_runs_from_snapshot(spark, folder).collect()}
    assert got == expected and any(n_rows > 1 for _, _, n_rows, _ in got.values())


def test_arrival_watermarks_equal_brute_force(spark):
    rows = made_up_files(seed=3, n=250)
    # Files that landed at an unknown time are never late and hold no other file back.
    rows.append(("/l/x", "x", 1, dt.datetime(2030, 1, 1, tzinfo=UTC), None, ""))
    expected = {}
    for r in rows:
        earlier = [o[3] for o in rows if r[4] and o[4] and o[4] < r[4]]
        mark = max(earlier) - dt.timedelta(hours=48) if earlier else None
        expected[r[1]] = mark is not None and r[3] < mark
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.name: r.late for r in arrival_watermarks(df, 48.0).collect()} == expected
    counts = {r.day: (r.n_files, r.n_bytes, r.n_late) for r in daily_arrival_counts(arrival_watermarks(df, 48.0)).collect()}
    assert sum(v[0] + v[2] for v in counts.values()) == len(rows)
