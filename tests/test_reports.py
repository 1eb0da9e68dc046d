"""Snapshot reports and dry runs compared with their DuckDB statements over the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from dropzone.plans import reports, snapshot, snapshot_sql

PAIRS = {
    "file_stems_from_snapshot": "FILE_STEMS",
    "inventory_by_extension_from_snapshot": "INVENTORY_BY_EXTENSION",
    "late_deliveries_from_snapshot": "LATE_DELIVERIES",
    "stem_collisions_from_snapshot": "STEM_COLLISIONS",
    "duplicate_content_from_snapshot": "DUPLICATE_CONTENT_GROUPS",
    "renamed_resends_from_snapshot": "RENAMED_RESENDS",
    "classify_files_from_snapshot": "CLASSIFY_FILES",
    "outcome_counts_from_snapshot": "ADMISSION_OUTCOME_COUNTS",
    "admitted_twins_from_snapshot": "ADMITTED_TWINS",
    "ledger_checksums_from_snapshot": "LEDGER_CHECKSUMS",
    "ledger_outcome_counts_from_snapshot": "LEDGER_OUTCOME_COUNTS",
    "ledger_repeat_rejections_from_snapshot": "LEDGER_REPEAT_REJECTIONS",
    "ledger_duplicate_rows_from_snapshot": "LEDGER_DUPLICATE_ROWS",
    "ledger_monthly_outcomes_from_snapshot": "LEDGER_MONTHLY_OUTCOMES",
    "checksum_history_from_snapshot": "CHECKSUM_HISTORY",
    "success_missing_in_archive_from_snapshot": "LEDGER_SUCCESS_MISSING_IN_ARCHIVE",
    "archive_orphans_from_snapshot": "DESTINATION_ORPHANS",
}


def duck(sql, folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW \"{f[:-8]}\" AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


def norm(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", sorted(PAIRS.items()))
def test_report_matches_statement(spark, tables_root, folder_name, job, statement):
    folder = os.path.join(tables_root, folder_name)
    got = sorted((tuple(norm(v) for v in r) for r in getattr(snapshot, job)(spark, folder).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in duck(getattr(snapshot_sql, statement), folder)), key=repr)
    assert got == want


def test_approximate_reports_stay_within_bounds(spark, tables_root):
    import duckdb

    folder = os.path.join(tables_root, "sf0.01")
    exact = duck('SELECT count(DISTINCT "Cheksum"), count(*) FROM trace_ledger', folder)[0]
    row = snapshot.approx_distinct_checksums_from_snapshot(spark, folder).first()
    assert abs(row.n_checksums - exact[0]) <= 0.05 * exact[0] and row.n_rows == exact[1]
    top = snapshot.top_checksums_from_snapshot(spark, folder).collect()
    counts = dict(duck('SELECT "Cheksum", count(*) FROM trace_ledger GROUP BY 1', folder))
    total = exact[1]
    tenth = sorted(counts.values(), reverse=True)[9]
    assert len(top) <= 10
    for r in top:
        assert abs(r.n_rows - counts[r.checksum]) <= 0.005 * total
        assert counts[r.checksum] >= tenth - 0.005 * total
    heavy = {c for c, n in counts.items() if n > 0.02 * total}
    assert heavy <= {r.checksum for r in top}
    q = snapshot.size_quantiles_from_snapshot(spark, folder).first()
    lengths = sorted(n for (n,) in duck(snapshot_sql._LISTED + "SELECT length FROM listed", folder))
    for target, value in [(0.5, q.p50), (0.9, q.p90), (0.99, q.p99)]:
        share = sum(1 for x in lengths if x <= value) / len(lengths)
        below = sum(1 for x in lengths if x < value) / len(lengths)
        assert below - 0.01 <= target <= share + 0.01
    assert q.max_length == lengths[-1]


def test_many_resends_with_one_checksum_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(reports, "FILES_OF_A_TASK", 5, raising=False)
    listing = spark.createDataFrame([(f"m{i}.done", "e") for i in range(40)] + [("a.csv", "x"), ("b.csv", "y")], "name string, checksum string")
    ledger = spark.createDataFrame([("m1.done", "e"), ("b", "e"), ("B", "e"), ("b", "e"), ("a.csv", "x"), ("c", None)], "File string, Cheksum string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = reports.renamed_resends(listing, ledger).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    names = {f"m{i}.done": ["B", "b"] if i == 1 else ["B", "b", "m1.done"] for i in range(40)}
    assert {row.name: row.previous_names for row in found} == names and len(found) == 40
    assert {row.n_ledger_rows for row in found} == {4} and len({row.task for row in found}) > 1
