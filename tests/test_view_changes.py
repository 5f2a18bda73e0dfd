"""The batch view as changes, and the hourly reports; all rows are made up for the tests."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyweave.operators.records import to_records
from tallyweave.operators.signals import signal_cycles
from tallyweave.plans.view_changes import ChangeFeed
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.hourly import EventTotals, HeavyHitters
from tallyweave.streaming.ingest import IngestStream
from tests.builders import archive, at_batch, messages, signals


def test_changes_equal_full_recomputation(spark, scratch):
    """Random changes in three runs, with a key that sums to zero and one that returns to its old total."""
    draw = random.Random(7)
    rows = [("word_tally", 0, i, draw.randrange(1, 40), draw.choice("abcdefgh"), str(draw.randrange(-2, 3))) for i in range(150)]
    rows += [("word_tally", 1, 0, 2, "zero", "0"), ("word_tally", 1, 1, 12, "back", "5"), ("word_tally", 1, 2, 13, "back", "-5")]
    lines = archive(spark, [("raw", "1", "p", 0, "(a,5)"), ("new", "2", "p", 0, "(back,2)"), ("new", "2", "p", 1, "bad")])
    cuts = [3, 9, 10, 14, 22, 35]
    cycles, workspace = signal_cycles(signals(spark, cuts)), Workspace(scratch)
    ingest = IngestStream(workspace)
    for spark_batch, (low, high) in enumerate([(0, 14), (14, 23), (23, 40)]):
        ingest.write_micro_batch(to_records(messages(spark, [r for r in rows if low <= r[3] < high])), spark_batch)
        feed = ChangeFeed(spark, workspace, lines, buckets=4)
        feed.run(cycles, sum(cut < high - 1 for cut in cuts))
        feed.run(cycles, sum(cut < high - 1 for cut in cuts))

    changes = {(r["cycle"], r["key"]): (r["previous_total"], r["total"]) for r in feed.changes().collect()}
    assert feed.changes().count() == len(changes)
    before: dict[str, int] = {}
    expected = {}
    for cycle, cut in enumerate(cuts, 1):
        totals = defaultdict(int, a=5, back=2)
        for r in rows:
            if r[3] <= cut:
                totals[r[4]] += int(r[5])
        expected |= {(cycle, k): (before.get(k), t) for k, t in totals.items() if before.get(k) != t}
        assert {r["key"]: r["total"] for r in feed.view_at(cycle).collect()} == totals
        before = dict(totals)
    assert changes == expected
    assert {r["key"]: r["total"] for r in feed.view().collect()} == before


def test_untouched_buckets_stay(spark, scratch):
    """A run rewrites the buckets of changed keys alone, and what an unlogged run left behind is not read."""
    workspace, ingest = Workspace(scratch), IngestStream(Workspace(scratch))
    cycles = signal_cycles(signals(spark, [1, 2]))
    rows = [("word_tally", 0, i, 1, f"k{i}", "1") for i in range(40)]
    ingest.write_micro_batch(to_records(messages(spark, rows)), 0)
    feed = ChangeFeed(spark, workspace, archive(spark, []), buckets=8)
    feed.run(cycles, 1)
    ingest.write_micro_batch(to_records(messages(spark, [("word_tally", 0, 99, 2, "k3", "4")])), 1)
    spark.createDataFrame([(2, "ghost", None, 9)], "cycle long, key string, previous_total long, total long").write.parquet(
        f"{feed.changes_root}/first_cycle=2"
    )
    assert feed.changes().where("key = 'ghost'").isEmpty()
    feed.run(cycles)
    assert Counter(feed.latest()["held_by"].values()) == {1: 7, 2: 1}
    assert [tuple(r) for r in feed.changes().where("cycle = 2").collect()] == [(2, "k3", 1, 5)]
    assert feed.view().count() == 40


def test_heavy_hitters_keep_their_bounds(spark, scratch):
    """With far more keys than a sketch tracks, in uneven micro-batches, one of them replayed."""
    draw = random.Random(3)
    keys = ["hot"] * 3000 + ["warm"] * 400 + ["cool"] * 120 + [f"rare{i}" for i in range(16_480)]
    draw.shuffle(keys)
    rows = [("word_tally", 0, i, 1 + i % 700, k, "x") for i, k in enumerate(keys)]
    hitters = HeavyHitters(Workspace(scratch))
    for spark_batch, part in enumerate([rows[:500], rows[500:15_000], rows[500:15_000], rows[15_000:]]):
        hitters.write_micro_batch(hitters.records(messages(spark, part)), spark_batch)
    hitters.write_micro_batch(hitters.records(messages(spark, rows[15_000:])), 3)
    found = {r["key"]: r for r in hitters.report(spark).collect()}
    assert set(found) == {"hot", "warm"}
    assert {r["hour_records"] for r in found.values()} == {20_000}
    assert abs(found["hot"]["estimate"] - 3000) <= 20 and abs(found["warm"]["estimate"] - 400) <= 20


def test_late_events_correct_their_hour(spark, scratch):
    totals = EventTotals(Workspace(scratch))
    first = messages(spark, [("word_tally", 0, 0, 5, "a", "2"), ("word_tally", 0, 1, 800, "a", "3"), ("word_tally", 0, 2, 6, "", "3")])
    totals.write_micro_batch(totals.records(first), 0)
    assert [r["total"] for r in totals.report(spark).orderBy("hour").collect()] == [2, 3]
    # A new message about the first hour arrives in the second, and an old one is delivered again.
    late = messages(spark, [("word_tally", 0, 3, 801, "a", "-2"), ("word_tally", 0, 0, 5, "a", "2")])
    totals.write_micro_batch(totals.records(late.withColumn("event_ts", F.lit(at_batch(5)))), 1)
    assert [(r["records"], r["total"]) for r in totals.report(spark).orderBy("hour").collect()] == [(2, 0), (1, 3)]
    assert totals.changed_hours(spark, 0).count() == 1
