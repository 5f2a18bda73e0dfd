"""The staggered rotation of the two real-time views.

Micro-batch b (0 to 7) holds one record of key k with value 2**b, so each
total names the epochs it covers.  Signals arrive in micro-batches
0, 1, 1, 2, 3, 4, 5, 6; the repeated one counts once.  Row s is the state
after s signals with the data of epochs 0..s.
"""

import pytest

from tallyweave.operators.records import to_records
from tallyweave.operators.signals import signal_cycles, tag_epochs
from tests.builders import messages, signals

SIGNAL_BATCHES = [0, 1, 1, 2, 3, 4, 5, 6]

# s: (RTView1 total, RTView2 total, active views)
EXPECTED = {
    0: (1, 1, {"RTView1"}),
    1: (3, 3, {"RTView1"}),
    2: (7, 4, {"RTView1", "RTView2"}),
    3: (15, 12, {"RTView2"}),
    4: (16, 28, {"RTView1"}),
    5: (48, 32, {"RTView1", "RTView2"}),
    6: (112, 96, {"RTView2"}),
    7: (128, 224, {"RTView1"}),
}


def test_epochs_follow_distinct_signal_batches(spark):
    cycles = signal_cycles(signals(spark, SIGNAL_BATCHES))
    records = to_records(messages(spark, [("word_tally", 0, b, b, "k", "1") for b in range(9)]))
    epochs = {r["batch_id"]: r["epoch"] for r in tag_epochs(records, cycles).collect()}
    # A record in a signal's own micro-batch keeps the old epoch.
    assert epochs == {b: min(b, 7) for b in range(9)}


def test_epochs_within_a_range_match_the_full_calendar(spark):
    cycles = signal_cycles(signals(spark, [2, 3, 7, 8, 12]))
    records = to_records(messages(spark, [("word_tally", 0, b, b, "k", "1") for b in range(15)]))
    full = {r["batch_id"]: r["epoch"] for r in tag_epochs(records, cycles).collect()}
    for after, upto in [(2, 8), (3, 7), (0, 14), (7, 12), (8, 8)]:
        part = records.where((records.batch_id > after) & (records.batch_id <= upto))
        ranged = {r["batch_id"]: r["epoch"] for r in tag_epochs(part, cycles, None, after, upto).collect()}
        assert ranged == {b: e for b, e in full.items() if after < b <= upto}


def test_numbering_across_blocks(spark):
    from tallyweave.operators.signals import number_in_order

    values = [3, 17, 18, 40, 41, 42, 99, 100, 250, -5]
    df = spark.createDataFrame([(v,) for v in values], "b bigint")
    got = {r["b"]: r["n"] for r in number_in_order(df, "b", "n", block=20).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
