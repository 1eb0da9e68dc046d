"""Current tables, loads that catch up, null reports and ledgers that were one file."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from conftest import write
from dropzone.functions.ledger import  STATE_MOVED, STATE_REJECTED
from dropzone.plans.current import write_current
from dropzone.plans.reports import archive_growth, landing_backlog, rejected_but_never_archived
from dropzone.sources.feeds import FeedSettings

SCANS = FeedSettings("scans", "scans_*.csv", {"header": "true", "delimiter": ";", "mode": "DROPMALFORMED"}, "id long, place string, weight int")
UTC = dt.timezone.utc


def test_current_table_takes_whole_rows_from_the_last_delivery(spark, scratch):
    bodies = {
        "scans_1.csv": "id;place;weight\n1;a;10\n2;b;20\n;none;1\n4;first;1\n4;second;\n",
        "scans_2 é+%41.csv": "id;place;weight\r\n1;;11\r\n3;c;x\r\n",  # x is no number, so that line is dropped
        "scans_3.csv": "id;place;weight\n2;unknown time;1\n5;unknown time;2\n",
        "scans_0.csv": "id;place;weight\n1;same time, lesser name;12\n",
    }
    for name, body in bodies.items():
        write(os.path.join(scratch, "in", name), body)
    late, early = dt.datetime(2026, 3, 2, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC)
    landed = {"scans_1.csv": early, "scans_2 é+%41.csv": late, "scans_3.csv": None, "scans_0.csv": late}
    arrivals = spark.createDataFrame(list(landed.items()), "name string, landed_at timestamp")
    got = write_current(spark, SCANS, scratch + "/in/scans_*.csv", arrivals, "id", scratch + "/out")
    assert got.columns == ["id", "place", "weight", "fileName", "n_deliveries"]
    assert sorted(tuple(row)[:3] + (row.n_deliveries,) for row in got.collect()) == [
        (1, None, 11, 3), (2, "b", 20, 2), (4, "second", None, 1), (5, "unknown time", 2, 1),
    ]


def test_archive_growth(spark):
    rows = [
        ("a", "1", STATE_MOVED, "10", "05/03/2026 10:00:00"), ("a", "1", STATE_MOVED, "12", "28/02/2026 23:59:59"),
        ("a", "2", STATE_MOVED, None, "not a date"), ("b", "1", STATE_MOVED, "5", "01/03/2026 00:00:00"),
        ("c", "3", STATE_REJECTED, "99", "01/03/2026 00:00:00"), ("d", "4", STATE_MOVED, "1 kB", "31/03/2026 00:00:00"),
    ]
    ledger = spark.createDataFrame(rows, "File string, Cheksum string, State string, Size string, LastModifiedDate string")
    assert [tuple(row) for row in archive_growth(ledger).orderBy("month").collect()] == [
        (None, 1, 0, 1, 1, 0), (dt.date(2026, 2, 1), 1, 12, 0, 2, 12), (dt.date(2026, 3, 1), 2, 5, 1, 4, 17),
    ]


def test_backlog_and_files_to_rescue(spark):
    now = dt.datetime(2026, 6, 29, tzinfo=UTC)
    hour = dt.timedelta(hours=1)
    rows = [
        ("x_1.csv", 1, "c1", False, True, now - 24 * hour), ("x_2.csv", 2, "c2", False, False, now + hour),
        ("y", 4, "c3", True, False, now - 720 * hour), ("z", 8, "c3", False, True, None), ("w", 16, "c4", True, False, now - 167 * hour),
        ("v", 0, "d41d8cd98f00b204e9800998ecf8427e", False, False, None),
    ]
    files = spark.createDataFrame(rows, "name string, length long, checksum string, name_taken boolean, admitted boolean, landed_at timestamp")
    found = landing_backlog(files, {"x": "x_*", "csv": "*.csv", "none": "n*"}, now).drop("oldest_landed_at").collect()
    assert {tuple(row) for row in found} == {
        ("x", "1 to 7 days", 1, 1, 0), ("csv", "1 to 7 days", 1, 1, 0), ("x", "under 1 day", 1, 2, 1), ("csv", "under 1 day", 1, 2, 1),
        (None, "30 days or more", 1, 4, 1), (None, "unknown", 2, 8, 1), (None, "1 to 7 days", 1, 16, 1),
    }
    ledger = spark.createDataFrame([("C2", STATE_REJECTED), ("c2", STATE_REJECTED), ("C4", STATE_MOVED)], "Cheksum string, State string")
    rescue = rejected_but_never_archived(files, ledger)
    # y has a twin that is admitted, w has been archived and v is empty.
    assert [tuple(row) for row in rescue.collect()] == [("x_2.csv", "c2", 2, False, 2)]
    assert rejected_but_never_archived(files, ledger.where(F.col("Cheksum") == "c2")).count() == 2
