from dropzone.operators.admission import flag_checksum_seen
from dropzone.sources.ledger import recorded_checksums


def test_flag_keeps_every_file_once_with_common_and_null_checksums(spark):
    rows = [(i, "common") for i in range(50)] + [(50, "rare"), (51, "unknown"), (52, None)]
    files = spark.createDataFrame(rows, "id int, checksum string")
    known = spark.createDataFrame([("common",), ("common",), ("rare",), ("unused",), (None,)], "checksum string")
    got = sorted((r.id, r.checksum_seen) for r in flag_checksum_seen(files, known).collect())
    assert got == [(i, checksum in ("common", "rare")) for i, checksum in rows]


def test_checksums_are_looked_up_for_the_files_asked_about(spark):
    ledger = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "Cheksum string")
    files = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "checksum string")
    assert [row.checksum for row in recorded_checksums(ledger, among=files).collect()] == ["a"]
    assert {row.checksum for row in recorded_checksums(ledger).collect()} == {"a", "b"}
