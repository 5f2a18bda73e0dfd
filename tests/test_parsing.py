"""Parsing of values, archive lines, store keys and launch arguments on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from tallyweave.functions.parsing import record_value, store_key_suffix, store_view, wrap_int32
from tallyweave.operators.archive import parse_lines
from tallyweave.operators.records import keyed_messages

# Values, keys and lines below are made up for the test; many are malformed on purpose.
VALUES = [
    ("10", 10), ("0", 0), ("-4", -4), ("+7", 7), ("007", 7),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", 1),
    ("abc", 1), ("", 1), (None, 1), ("3.7", 1), ("1e3", 1), ("0x10", 1), (" 5", 1),
    ("5\n", 1), ("12 ", 1), ("1_000", 1), ("NaN", 1), ("--3", 1),
    ("١٢", 1), ("５", 1), ("-99999999999", 1),
]


def test_record_values(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(VALUES)], "i int, v string")
    got = {r["i"]: r["p"] for r in df.select("i", record_value(F.col("v")).alias("p")).collect()}
    assert [got[i] for i in range(len(VALUES))] == [want for _, want in VALUES]


def test_keys_kept_and_dropped(spark):
    keys = ["", None, " ", "a", "A", "active", "x::y", "f(x)", "a,b", "\t", "\u200b"]
    rows = [("t", 0, i, k, "1") for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string")
    kept = sorted(r["key"] for r in keyed_messages(df).collect())
    assert kept == sorted(k for k in keys if k)


LINES = [
    ("(a,10)", "a", 10), ("(b,-4)", "b", -4), ("a,3", "a", 3), ("(f(x),2)", "fx", 2),
    ("((),6)", "", 6), ("( a,1)", " a", 1), ("(a,1,)", "a", 1), ("(a,1,,)", "a", 1),
    ("(a,b,1)", None, None), ("(a, 1)", None, None), ("(a,x)", None, None), ("(a,)", None, None),
    ("", None, None), ("(a,1)\r", None, None), ("\ufeff(a,1)", "\ufeffa", 1), (",1", "", 1),
    ("(a,2147483648)", None, None), ("(a,-2147483648)", "a", -2147483648), (",,", None, None),
]


def test_archive_lines(spark):
    rows = [("raw", "1", "part-0", i, line) for i, (line, _, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "zone string, dir_name string, file_name string, line_no int, line string")
    got = {r["line_no"]: (r["key"], r["value"], r["rejected"]) for r in parse_lines(df).collect()}
    for i, (line, key, value) in enumerate(LINES):
        assert got[i] == (key, value, value is None), line


@pytest.mark.parametrize(
    "redis_key, view, key",
    [("BView::a", "BView", "a"), ("RTView1::x::y", "RTView1", "x::y"), ("BView::", "BView", ""),
     ("zzz", None, None), ("RTView2::a ", "RTView2", "a ")],
)
def test_store_key_split(spark, redis_key, view, key):
    row = spark.createDataFrame([(redis_key,)], "k string").select(
        store_view(F.col("k")).alias("v"), store_key_suffix(F.col("k")).alias("s")
    ).first()
    assert (row["v"], row["s"]) == (view, key)


def test_wrap_int32(spark):
    cases = [(2147483648, -2147483648), (-2147483649, 2147483647), (4294967296 + 5, 5), (-5, -5), (2147483647, 2147483647)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t bigint")
    assert [r[0] for r in df.select(wrap_int32(F.col("t"))).collect()] == [w for _, w in cases]
