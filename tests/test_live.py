"""Signals followed beside the data, backfill, quarantine and copies; all rows are made up for the tests."""

import random

from tallyweave.operators.archive import accepted_lines, copied_directories, mark_copies
from tallyweave.sources.streams import message_file_stream
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import read_deltas
from tallyweave.streaming.quarantine import QuarantiningIngest, read_quarantine
from tests.builders import archive, messages


def stage(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_quarantine_keeps_counting_and_survives_restarts(spark, scratch):
    values = {"7": None, "+7": None, "": "no_value", None: "no_value", " 5": "not_integer", "5\n": "not_integer", "٣": "not_integer",
              "2147483648": "out_of_range", "-2147483648": None, "99999999999999999999999": "out_of_range"}
    rows = [("word_tally", 0, i, i, "k", v) for i, v in enumerate(values)] + [("page_hits", 0, 0, 0, None, "x"), ("page_hits", 0, 1, 0, "", "1"), ("page_hits", 0, 2, 0, " ", "1")]
    log, ws = f"{scratch}/log", Workspace(f"{scratch}/ws")
    for part in (rows[:6], rows[4:]):
        stage(messages(spark, part), log)
        QuarantiningIngest(ws).run_available(message_file_stream(spark, log))
    got = {(r["topic"], r["offset"]): r["reason"] for r in read_quarantine(spark, ws).collect()}
    assert got == {("word_tally", i): why for i, why in enumerate(values.values()) if why} | {("page_hits", 0): "no_key", ("page_hits", 1): "no_key"}
    assert read_quarantine(spark, ws).count() == len(got)
    counted = {r["key"]: r["total"] for r in read_deltas(spark, ws).groupBy("key").agg({"total": "sum"}).toDF("key", "total").collect()}
    assert counted == {"k": 7 + 7 - 2147483648 + 7, " ": 1}


def test_copies_within_five_seconds_only(spark):
    start = 1_700_000_000_000
    same = [0, 3, 4999, 5000, 9999, 10_000, 20_000, 24_999, 29_999]
    rows = [("raw", str(start + t), "p", 0, "(a,1)") for t in same] + [("new", str(start), "p", 0, "(a,1)")]
    rows += [("raw", str(start + 1), "p", 0, "(b,1)"), ("raw", str(start + 2), "p", 1, "(b,1)"), ("raw", "no time", "p", 0, "(a,1)")]
    lines = archive(spark, rows)
    found = sorted(int(r["dir_name"]) - start for r in copied_directories(lines).collect())
    assert found == [t for t in same if any(1 <= t - u <= 4999 for u in same)]
    marked = mark_copies(lines)
    repaired = marked.where("not copied").select(lines.columns)
    assert accepted_lines(repaired).count() == len(rows) - len(found)
