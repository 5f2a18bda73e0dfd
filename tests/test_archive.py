"""The text archive: round trip, duplicate directories and key loss, against brute force."""

from collections import Counter

from tallyweave.functions.parsing import archive_fields
from tallyweave.operators.archive import (
    accepted_lines,
    duplicate_directories,
    export_lines,
    key_loss,
    parse_lines,
    rejected_lines,
    write_text_archive,
)
from tallyweave.operators.records import to_records
from tests.builders import archive, messages

# Messages and archive lines in these tests are made up for the test, some malformed on purpose.


def test_round_trip_for_plain_keys(spark, scratch):
    rows = [("word_tally", 0, i, 0, k, v) for i, (k, v) in enumerate(
        [("a", "10"), ("b", "-4"), (" a", "7"), ("ü", "2147483647"), ("x::y", "-2147483648"), ("a", "z")])]
    records = to_records(messages(spark, rows))
    write_text_archive(export_lines(records), f"{scratch}/text")
    lines = spark.read.text(f"{scratch}/text").selectExpr(
        "'raw' AS zone", "'1' AS dir_name", "'p' AS file_name", "0 AS line_no", "value AS line"
    )
    back = Counter((r["key"], r["value"]) for r in parse_lines(lines).collect())
    assert back == Counter((r["key"], r["value"]) for r in records.collect())


def brute_force_duplicates(rows):
    content = {}
    for zone, name, f, n, line in rows:
        content.setdefault((zone, name), Counter())[(f, n, line)] += 1
    found = {}
    for (zone, name), c in content.items():
        smaller = [other for (z2, other), c2 in content.items() if int(other) < int(name) and c2 == c]
        if smaller:
            found[(zone, name)] = (min(smaller, key=int), sum(c.values()))
    return found


def test_duplicate_directories_against_brute_force(spark):
    rows = [
        ("raw", "100", "part-0", 0, "(a,1)"), ("raw", "100", "part-0", 1, "(b,2)"),
        ("raw", "103", "part-0", 1, "(b,2)"), ("raw", "103", "part-0", 0, "(a,1)"),  # same content, other order
        ("new", "20", "part-0", 0, "(a,1)"), ("new", "20", "part-0", 1, "(b,2)"),  # smaller name, other zone
        ("raw", "300", "part-0", 0, "(a,1)"),  # a subset only
        ("raw", "400", "part-0", 0, "(a,1)"), ("raw", "400", "part-0", 1, "(b,3)"),  # one line differs
        ("raw", "500", "part-1", 0, "(a,1)"), ("raw", "500", "part-1", 1, "(b,2)"),  # other file name
        ("raw", "600", "part-0", 0, "(q,1)"), ("raw", "600", "part-0", 0, "(q,1)"),  # repeated row
        ("raw", "601", "part-0", 0, "(q,1)"), ("raw", "601", "part-0", 0, "(q,1)"),
        ("raw", "602", "part-0", 0, "(q,1)"),
        ("raw", "9", "part-0", 0, ""),  ("new", "9", "part-0", 0, ""),  # same name in two zones
    ]
    got = {(r["zone"], r["dir_name"]): (r["copy_of"], r["line_rows"])
           for r in duplicate_directories(archive(spark, rows)).collect()}
    assert got == brute_force_duplicates(rows)


def test_key_loss_outcomes(spark):
    keys = ["plain", "f(x)", "a,b", "line\nbreak", "cr\r", "()", "x::y", "a,", " "]
    got = {r["key"]: (r["outcome"], r["roundtrip_key"])
           for r in key_loss(spark.createDataFrame([(k,) for k in keys], "key string")).collect()}
    assert got == {
        "f(x)": ("changed", "fx"), "a,b": ("rejected", None), "line\nbreak": ("split", None),
        "cr\r": ("split", None), "()": ("changed", ""), "a,": ("rejected", None),
    }


def test_fields_drop_trailing_empties_only(spark):
    df = spark.createDataFrame([(",a,,b,,",)], "line string")
    assert df.select(archive_fields(df["line"])).first()[0] == ["", "a", "", "b"]


def test_import_quarantines_rejected_lines(spark, data_root, scratch):
    from tallyweave.plans.archive import tuple_text_import

    parsed = tuple_text_import(spark, f"{data_root}/odd", rejects_dir=f"{scratch}/rejects")
    flagged = {tuple(r) for r in parsed.where("rejected").select("zone", "dir_name", "file_name", "line_no").collect()}
    rejects = spark.read.parquet(f"{scratch}/rejects")
    written = {tuple(r) for r in rejects.select("zone", "dir_name", "file_name", "line_no").collect()}
    assert flagged == written and len(written) > 0


def test_a_line_is_split_once_for_all_that_is_read_from_it(spark):
    lines = ["(a,1)", "(b,+2),,", "c,3,4", "(,5)", "(d,x)", "(e,2147483648)", "", "((f)),-6"]
    archive = spark.createDataFrame([("raw", i, line) for i, line in enumerate(lines)], "zone string, line_no int, line string")
    accepted = accepted_lines(archive, ["raw"], ["line_no"])
    assert sorted(map(tuple, accepted.collect())) == [("", 5, 3), ("a", 1, 0), ("b", 2, 1), ("f", -6, 7)]
    # The plan may look for lines without a record before it reads the records.
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("split(") <= 2


def test_rejected_lines_are_split_once_too(spark):
    lines = ["(a,1)", "(b,+2),,", "c,3,4", "(,5)", "(d,x)", "(e,2147483648)", "", None]
    rows = [("raw", "7", "part-0", i, line) for i, line in enumerate(lines)]
    rejected = rejected_lines(spark.createDataFrame(rows, "zone string, dir_name string, file_name string, line_no int, line string"))
    assert {r["line_no"]: r["line"] for r in rejected.collect()} == {i: lines[i] for i in (2, 4, 5, 6, 7)}
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
