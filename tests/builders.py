"""Small hand-made tables for the tests."""

from datetime import datetime, timedelta, timezone

from tallyweave.model import DEFAULT_CLOCK
from tallyweave.sources.tables import ARCHIVE_LINES, BATCH_SIGNALS, TOPIC_MESSAGES


def at_batch(batch: int, second: float = 1.0) -> datetime:
    """An arrival time inside micro-batch ``batch`` (naive local time, as Spark returns it)."""
    instant = DEFAULT_CLOCK.origin + timedelta(seconds=batch * DEFAULT_CLOCK.interval_seconds + second)
    return instant.astimezone().replace(tzinfo=None)


def messages(spark, rows):
    """rows: (topic, partition, offset, batch, key, value)."""
    data = [(t, p, o, at_batch(b), None, k, v) for t, p, o, b, k, v in rows]
    return spark.createDataFrame(data, TOPIC_MESSAGES)


def signals(spark, batches):
    data = [("batch-ended", 0, i, at_batch(b, 2.0), None, "OK") for i, b in enumerate(batches)]
    return spark.createDataFrame(data, BATCH_SIGNALS)


def archive(spark, rows):
    """rows: (zone, dir_name, file_name, line_no, line)."""
    return spark.createDataFrame(rows, ARCHIVE_LINES)


def utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc)
