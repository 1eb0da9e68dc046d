import os

import pytest
from pyspark.sql import functions as F

from conftest import write
from dropzone.operators.tagging import tag_file_name
from dropzone.sources.csv import read_csv


def test_tag_uses_encoded_stem_and_replaces_column(spark, scratch):
    folder = os.path.join(scratch, "in")
    for name in ["a.b.csv", "sp ace.csv", "001.csv", "noext"]:
        write(os.path.join(folder, name), "fileName;x\nold;1\n")
    df = tag_file_name(read_csv(spark, folder, {"header": "true", "delimiter": ";"}), "fileName")
    assert df.columns == ["fileName", "x"]
    assert sorted(r.fileName for r in df.collect()) == ["001", "a.b", "noext", "sp%20ace"]
