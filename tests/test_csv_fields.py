"""CSV fields of a line, on lines made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fwlens.functions.text import csv_fields

LONG = "x" * 100_000


@pytest.mark.parametrize(("line", "fields"), [
    (",a,b", ["", "a", "b"]),
    (",a,b,c", ["", "a", "b", "c"]),
    ("a,,b", ["a", "", "b"]),
    ("a,b,", ["a", "b", ""]),
    ("", [""]),
    ('a,"b,c",d', ["a", "b,c", "d"]),
    (f'a,"{LONG}",b', ["a", LONG, "b"]),
    (f'a,"{LONG},b', ["a", f'"{LONG}', "b"]),
    ('"a,b"c,d,e', ["a,bc", "d", "e"]),
    ('"abc"def,b,c', ["abcdef", "b", "c"]),
    ('"abc"x",b,c', ['abcx"', "b", "c"]),
    ('"a ""b"", c",d', ['a "b", c', "d"]),
    ('"a"",b', ['"a""', "b"]),
    ('a"b,c"d,"",""""', ['a"b', 'c"d', "", '"']),
    ('"' + '""' * 50_000 + '",b', ['"' * 50_000, "b"]),
])
def test_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0] == fields
