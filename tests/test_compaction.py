"""Merging the master's files while it is read; all rows are made up for the test."""

from tallyweave.operators.records import to_records
from tallyweave.plans.compaction import MasterFiles, hourly_content, lines_by_hour, records_by_hour
from tallyweave.sources.workspace import Workspace
from tests.builders import archive, messages


def content(files):
    return sorted(map(tuple, hourly_content(files.read()).collect()), key=str)


def test_merging_changes_no_row(spark, scratch):
    files = MasterFiles(spark, Workspace(scratch), rows_per_file=20)
    assert content(files) == [] and files.compact() == 0
    lines = [("raw", "1772409600000", "p", i, f"(k{i},2)") for i in range(50)] + [("new", "1772409600000", "p", 0, "(k0,2)")]
    lines += [("new", "not a time", "p", 0, "(a,7)"), ("new", "9223372036854775807", "p", 0, "bad")]
    files.append(lines_by_hour(archive(spark, lines).repartition(4)))
    files.append(records_by_hour(to_records(messages(spark, [("word_tally", 0, i, i * 100, "k", "3") for i in range(10)]))))
    rows = sorted(map(str, files.read().collect()))
    before, reader = content(files), files.read()
    assert len(rows) == 63 and [r[1:] for r in before if r[0] is None] == [(2, 0, 7)]

    # What a failed merge left behind is not read.
    spark.createDataFrame([("x",)], "line string").write.parquet(f"{files.root}/commit=3/hour=none")
    assert content(files) == before
    assert files.compact() == 3
    assert content(files) == before and sorted(map(str, files.read().collect())) == rows
    # A reader that began before the merge still finds its files.
    assert reader.count() == 63
    assert files.expired().count() == 4
    written = files.log().count()
    assert files.compact() == 0 and files.log().count() == written
    files.append(records_by_hour(to_records(messages(spark, [("word_tally", 0, 99, 1, "k", "4")]))))
    assert files.compact() == 1 and files.read().count() == 64
