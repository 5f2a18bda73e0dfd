"""Parsing expressions against plain-Python statements of the same rules, on generated text.

Each generated example is a whole batch of strings, so one Spark job checks many cases.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweave.functions.parsing import archive_key, archive_value, archive_fields, record_value

ALPHABET = "()ab,+-0129 \n\r١"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=200)


def strict_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def reload_line(line):
    """Key and value of an archive line, or None when it is rejected."""
    bare = line.replace("(", "").replace(")", "")
    fields = bare.split(",")
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    if fields == [""] and "," in bare:
        fields = []
    if len(fields) != 2:
        return None
    value = strict_int(fields[1])
    return None if value is None else (fields[0], value)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_record_value_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(df.select("i", record_value(F.col("v"))).collect())
    for i, v in enumerate(values):
        want = strict_int(v)
        assert got[i] == (1 if want is None else want), repr(v)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_archive_lines_match_the_rule(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    fields = archive_fields(F.col("line"))
    rows = df.select("i", archive_key(fields).alias("k"), archive_value(fields).alias("v")).collect()
    got = {r["i"]: (None if r["v"] is None else (r["k"], r["v"])) for r in rows}
    for i, line in enumerate(lines):
        assert got[i] == reload_line(line), repr(line)
