"""Cleaning and parsing of messages into records, and keyed sums.

A message is identified by (topic, partition, offset); rows that share that
identity are copies of one delivery, so ``distinct`` over the projected
columns removes repeats while staying a hash aggregate with map-side
combining.  Filters run before the de-duplication so that only kept messages
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.parsing import micro_batch_id, record_value
from tallyweave.model import DATA_TOPICS, DEFAULT_CLOCK, MicroBatchClock

MESSAGE_ID = ["topic", "partition", "offset"]


def has_key(key: Column) -> Column:
    """A key counts when it is non-null and not empty; white space keys count."""
    return F.length(key) > 0


def subscribed(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Messages of the named topics (exact names); the filter reaches the scan."""
    return messages.where(F.col("topic").isin(list(topics)))


def keyed_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with a non-empty key, key and value as sent."""
    return (
        messages.where(has_key(F.col("key")))
        .select(*MESSAGE_ID, "key", "value")
        .distinct()
    )


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Distinct keyed messages with the value parsed (anything unparseable counts 1)."""
    return (
        messages.where(has_key(F.col("key")))
        .select(*MESSAGE_ID, "key", record_value(F.col("value")).alias("value"))
        .distinct()
    )


def records_projection(
    messages: DataFrame, clock: MicroBatchClock = DEFAULT_CLOCK, batch_ids: bool = True
) -> DataFrame:
    """Keyed messages as records: identity, micro-batch (unless ``batch_ids`` is
    false, which spares reading arrival times), key and parsed value."""
    batch = [micro_batch_id(F.col("arrival_ts"), clock).alias("batch_id")] if batch_ids else []
    return messages.where(has_key(F.col("key"))).select(
        *MESSAGE_ID, *batch, "key", record_value(F.col("value")).alias("value")
    )


def to_records(
    messages: DataFrame,
    topics: Iterable[str] = DATA_TOPICS,
    clock: MicroBatchClock = DEFAULT_CLOCK,
    arrived_from: datetime | None = None,
    batch_ids: bool = True,
) -> DataFrame:
    """Records of the data topics, each message once.

    Columns ``topic, partition, offset, batch_id, key, value`` (no
    ``batch_id`` when ``batch_ids`` is false).  With ``arrived_from`` only
    messages arriving at or after it are read, as a stream started at that
    time would.
    """
    m = subscribed(messages, topics)
    if arrived_from is not None:
        m = m.where(F.col("arrival_ts") >= F.lit(arrived_from))
    return records_projection(m, clock, batch_ids).distinct()


def sum_by_key(contributions: DataFrame, value: str = "value") -> DataFrame:
    """64-bit total per key; zero totals keep their row."""
    return contributions.groupBy("key").agg(F.sum(F.col(value).cast("bigint")).alias("total"))


def micro_batch_totals(records: DataFrame) -> DataFrame:
    """Sum of record values per micro-batch and key."""
    return records.groupBy("batch_id", "key").agg(F.sum(F.col("value").cast("bigint")).alias("total"))
