"""Streaming sources of messages, all with one declared schema.

``message_file_stream`` reads a folder of Parquet files of messages as they
appear, ``message_table_stream`` reads a stored message table (a folder of
part files or a single local file), and ``kafka_message_stream`` reads the
same columns from a Kafka cluster.
Both give ``topic, partition, offset, arrival_ts, event_ts, key, value`` with
string key and value.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.sources.tables import BATCH_SIGNALS, TOPIC_MESSAGES


def parse_subscription(topics: str) -> list[str]:
    """Topics of a comma-separated list: no trimming, empty names dropped,
    each name once, case-sensitive, in first-seen order."""
    seen: list[str] = []
    for name in topics.split(","):
        if name and name not in seen:
            seen.append(name)
    return seen


# Input that one trigger reads at most, so that a long history is taken in steps.
BYTES_PER_TRIGGER = 64 * 2**30


def message_file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = TOPIC_MESSAGES,
) -> DataFrame:
    """Messages from Parquet files in ``folder``, each file read once.

    ``file_glob`` selects files by name (for example one table's file among
    others).  The stream's checkpoint remembers which files were read, so a
    restart reads only files that are new.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(folder)


def message_table_stream(
    spark: SparkSession, table: str, max_files_per_trigger: int | None = None, schema: StructType = TOPIC_MESSAGES
) -> DataFrame:
    """Messages of the table stored at ``table``, as a stream.

    A table is normally a folder of Parquet part files, streamed as it is; a
    table kept as one Parquet file on the local file system is streamed from
    its folder, restricted to that file's name.
    """
    local = table[len("file:"):] if table.startswith("file:") else table
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return message_file_stream(spark, folder, name, max_files_per_trigger, schema)
    return message_file_stream(spark, table, None, max_files_per_trigger, schema)


def signal_table_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Completion signals of the control topic stored at ``table``, as a stream."""
    return message_table_stream(spark, table, max_files_per_trigger, BATCH_SIGNALS)


def kafka_message_stream(
    spark: SparkSession,
    brokers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
) -> DataFrame:
    """Messages from Kafka topics, in the same columns as the file stream.

    Needs the Spark Kafka connector on the class path.  The broker's append
    time becomes ``arrival_ts``; producers' own times are not carried.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return kafka_records_as_messages(raw)


def kafka_records_as_messages(raw: DataFrame) -> DataFrame:
    """Kafka's record columns (binary key and value, topic, partition, offset,
    timestamp) as message columns with string key and value."""
    return raw.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
