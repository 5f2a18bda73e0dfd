"""Promotion, versioned publication and the serving merge on hand-made rows."""

from tallyweave.operators.records import sum_by_key, to_records
from tallyweave.streaming.ingest import IngestStream
from tests.builders import archive, messages

# Messages and archive lines in these tests are made up for the test, some malformed on purpose.


def land(spark, workspace, rows, spark_batch=0):
    """Write records as one landed micro-batch, as the ingest stream does."""
    batch = to_records(messages(spark, rows))
    IngestStream(workspace).write_micro_batch(batch, spark_batch)


def totals(df):
    return {r["key"]: r["total"] for r in df.collect()}


def test_equal_records_zero_and_large_totals(spark):
    records = to_records(messages(spark, [
        ("word_tally", 0, 1, 0, "a", "1"), ("word_tally", 0, 2, 0, "a", "1"),
        ("word_tally", 0, 3, 0, "z", "5"), ("word_tally", 0, 4, 0, "z", "-5"),
        ("word_tally", 0, 5, 0, "big", "2147483647"), ("word_tally", 0, 6, 0, "big", "1"),
        ("word_tally", 0, 6, 0, "big", "1"),  # the same message delivered twice
    ]))
    assert totals(sum_by_key(records)) == {"a": 2, "z": 0, "big": 2147483648}
