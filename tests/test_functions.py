import csv

from pyspark.sql import functions as F

from dropzone.functions.ledger import (
    LEDGER_CSV_HEADER,
    is_ledger_record,
    ledger_date_text,
    ledger_record_text,
    normalise_message,
    parse_ledger_date,
    split_ledger_fields,
)
from dropzone.functions.paths import extension, file_stem, glob_to_regex, register_file_name_function


def test_file_stem_drops_only_the_last_extension(spark):
    cases = {
        "hdfs://nn:8020/data/landing/a.b.csv": "a.b",
        "/x/g.csv.gz": "g.csv",
        "x.csv._COPYING_": "x.csv",
        "/d/.a.swp": ".a",
        "/d/README_7": "README_7",
        "/d/データ_10.csv": "データ_10",
        "/d/sp ace.csv": "sp ace",
        "/d/001.csv": "001",
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = dict(df.select("p", file_stem("p").alias("s")).collect())
    assert got == cases


def test_file_name_sql_function_matches_column_expression(spark):
    register_file_name_function(spark)
    row = spark.sql("SELECT file_name('/a/b/c.d.csv') AS s, file_name('noext') AS t").first()
    assert (row.s, row.t) == ("c.d", "noext")


def test_extension_is_lower_case_last_suffix(spark):
    df = spark.createDataFrame([("a.CSV",), ("x.csv.gz",), ("y._COPYING_",), ("README",)], "n string")
    got = [r[0] for r in df.select(extension("n")).collect()]
    assert got == ["csv", "gz", "_copying_", ""]


def test_glob_is_case_sensitive_and_literal():
    import re

    rx = re.compile(glob_to_regex("people_*.csv"))
    assert rx.match("people_1.csv") and rx.match("people_1_r2.csv")
    assert not rx.match("people_1.csv.gz") and not rx.match("People_1.csv") and not rx.match("people_1.CSV")
    assert not re.compile(glob_to_regex("a.b")).match("axb")


def test_ledger_dates_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-05 23:30:15.678",)], "t string").select(
        F.to_timestamp(F.concat("t", F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSX").alias("ts")
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(ledger_date_text("ts")).first()[0]
        back = df.select(F.unix_seconds(parse_ledger_date(F.lit(text)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "05/03/2026 23:30:15"
    assert back == 1772753415
    assert spark.sql("SELECT 1").select(parse_ledger_date(F.lit("5/3/2026 1:00:00"))).first()[0] is None


def test_ledger_record_splitting_matches_python_csv(spark):
    # Made-up ledger lines, including quoting, doubled quotes, a broken unquoted ';',
    # short and long rows, a carriage return and a repeated header.
    lines = [
        'a.csv;/l/a.csv;/d/a.csv;MOVE FAILED;abc;Cheksum Exists Already !;12;01/01/2026 00:00:00',
        '"b;c.csv";/l/b;c.csv;/d/b;c.csv;MOVE FAILED: File\'s Name Already Exists;def; ',
        '"q""uote.csv";"/l/q""uote.csv";/d/q.csv;MOVE FAILED;0a;"";;\r',
        "six;fields;only;MOVE FAILED;ff; ",
        "x;y;z;s;c;m;1;d;extra;more",
        ";;;;;",
        LEDGER_CSV_HEADER + "\r",
        "",
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    rec = df.select("i", ledger_record_text("line").alias("r")).where(is_ledger_record("r"))
    got = {r.i: list(r.f) for r in rec.select("i", split_ledger_fields("r").alias("f")).collect()}
    expected = {}
    for i, line in enumerate(lines):
        text = line[:-1] if line.endswith("\r") else line
        if text in ("", LEDGER_CSV_HEADER):
            continue
        expected[i] = next(csv.reader([text], delimiter=";", quotechar='"'))
    assert got == expected


def test_blank_messages_normalise_to_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("  \t",), ("Cheksum Exists Already !",)], "m string")
    assert [r[0] for r in df.select(normalise_message("m")).collect()] == ["", "", "", "", "Cheksum Exists Already !"]


def test_a_long_quoted_ledger_field_is_split(spark):
    long = "x" * 1_000_000
    row = spark.createDataFrame([(f'a;"{long};""y""";b',)], "line string")
    assert row.select(split_ledger_fields("line").alias("f")).first().f == ["a", long + ';"y"', "b"]
