import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from conftest import write
from dropzone.sources.checksums import with_file_checksums
from dropzone.sources.csv import read_csv, reader_options
from dropzone.sources.feeds import FeedSettings, scan_feed
from dropzone.sources.listing import list_directory, list_entries


def test_listing_keeps_awkward_files_and_skips_nested(spark, scratch):
    landing = os.path.join(scratch, "landing")
    names = ["empty.done", "_u.txt", ".h.txt", "x.csv._COPYING_", "sp ace+%.txt", "z.gz", "データ.csv", "a;b.csv"]
    for i, n in enumerate(names):
        write(os.path.join(landing, n), b"" if n == "empty.done" else f"row {i}\n", mtime_ms=1_770_000_000_123 + i)
    write(os.path.join(landing, "sub", "n.txt"), "nested")
    write(os.path.join(landing, "k=1", "p.txt"), "partition-like folder")
    got = {r.name: r for r in list_directory(spark, landing).collect()}
    assert sorted(got) == sorted(names)
    assert got["empty.done"].length == 0
    assert got["_u.txt"].path == landing + "/_u.txt"
    assert int(got["z.gz"].modification_time.timestamp() * 1000) == 1_770_000_000_123 + names.index("z.gz")
    entries = {r.name: r.is_dir for r in list_entries(spark, landing).collect()}
    assert entries["sub"] and entries["k=1"]


def test_checksums_hash_stored_bytes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    payload = gzip.compress(b"a,b\n1,2\n")
    write(os.path.join(landing, "c.csv.gz"), payload)
    write(os.path.join(landing, "empty"), b"")
    big = os.urandom(20 * 1024 * 1024 + 7)
    write(os.path.join(landing, "big.bin"), big)
    got = {r.name: r.checksum for r in with_file_checksums(list_directory(spark, landing)).collect()}
    assert got["c.csv.gz"] == hashlib.md5(payload).hexdigest()
    assert got["empty"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert got["big.bin"] == hashlib.md5(big).hexdigest()


def test_reader_options_drop_unset_and_validate_mode():
    assert reader_options({"header": "true", "delimiter": "\t", "quote": "", "mode": "dropmalformed"}) == {
        "header": "true",
        "delimiter": "\t",
        "mode": "DROPMALFORMED",
    }
    with pytest.raises(ValueError):
        reader_options({"mode": "LENIENT"})
    with pytest.raises(ValueError):
        reader_options({"multiLine": "true"})


def test_malformed_modes(spark, scratch):
    path = os.path.join(scratch, "m.csv")
    write(path, "k;v\n1;a\nx;b\n3\n4;d;e\n")
    schema = "k int, v string"
    base = {"header": "true", "delimiter": ";"}
    permissive = sorted((tuple(r) for r in read_csv(spark, path, {**base, "mode": "PERMISSIVE"}, schema).collect()), key=repr)
    assert permissive == sorted([(1, "a"), (None, "b"), (3, None), (4, "d")], key=repr)
    dropped = read_csv(spark, path, {**base, "mode": "DROPMALFORMED"}, schema)
    assert [tuple(r) for r in dropped.collect()] == [(1, "a")]
    assert dropped.count() == 1
    with pytest.raises(Exception):
        read_csv(spark, path, {**base, "mode": "FAILFAST"}, schema).count()


def test_dialect_charset_and_dates(spark, scratch):
    path = os.path.join(scratch, "d.csv")
    write(path, "# note\n1;'a;b'\n2;NA\n3;'it!'s'\n")
    rows = read_csv(
        spark, path, {"delimiter": ";", "quote": "'", "escape": "!", "comment": "#", "nullValue": "NA"}, "k int, v string"
    ).collect()
    assert [r.v for r in sorted(rows)] == ["a;b", None, "it's"]
    latin = os.path.join(scratch, "l.csv")
    write(latin, "name;hired\nJos\xe9;02/01/2020\nAnn;2/1/2020\n".encode("latin-1"))
    rows = read_csv(
        spark, latin, {"header": "true", "delimiter": ";", "charset": "ISO-8859-1", "dateFormat": "dd/MM/yyyy"},
        "name string, hired date",
    ).collect()
    assert rows[0].name == "José" and str(rows[0].hired) == "2020-01-02"
    assert rows[1].hired is None


def test_default_typing_reads_text_with_header_names(spark, scratch):
    path = os.path.join(scratch, "people.csv")
    write(path, 'firstName;LastName;age\nIlse;;041\n"Ode; jun.";Brandt;7\n')
    df = read_csv(spark, path, {"header": "true", "delimiter": ";"})
    assert df.columns == ["firstName", "LastName", "age"]
    assert dict(df.dtypes) == {"firstName": "string", "LastName": "string", "age": "string"}
    assert sorted(tuple(v or "" for v in r) for r in df.collect()) == [("Ilse", "", "041"), ("Ode; jun.", "Brandt", "7")]


def test_inferred_types_and_compressed_files(spark, scratch):
    path = os.path.join(scratch, "stock.csv.gz")
    write(path, gzip.compress(b"sku;count;price;checked\n007;12;1.50;true\n8;;2;false\n"))
    df = read_csv(spark, path, {"header": "true", "delimiter": ";", "inferSchema": "true"})
    assert dict(df.dtypes) == {"sku": "int", "count": "int", "price": "double", "checked": "boolean"}
    assert sorted(map(tuple, df.collect())) == [(7, 12, 1.5, True), (8, None, 2.0, False)]


def test_listed_files_are_exact_names_and_must_exist(spark, scratch):
    settings = FeedSettings("f", "f*.csv", {"header": "true"}, "a INT")
    write(os.path.join(scratch, "f_[9].csv"), "a\n1\n")
    assert [r.a for r in scan_feed(spark, settings, [os.path.join(scratch, "f_[9].csv")]).collect()] == [1]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_feed(spark, settings, [os.path.join(scratch, "f_[9].csv"), os.path.join(scratch, "f_1.csv")]).collect()
    assert scan_feed(spark, settings, os.path.join(scratch, "g*.csv")).count() == 0


def test_strict_read_leaves_the_session_as_it_was(spark, scratch):
    path = os.path.join(scratch, "s.csv")
    write(path, "a;b\n1;2\nx;3\n")
    before = spark.conf.get("spark.sql.csv.parser.columnPruning.enabled")
    strict = read_csv(spark, path, {"header": "true", "delimiter": ";", "mode": "DROPMALFORMED"}, "a INT, b INT")
    assert strict.count() == 1 and strict.select("b").count() == 1
    assert spark.conf.get("spark.sql.csv.parser.columnPruning.enabled") == before
