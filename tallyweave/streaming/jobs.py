"""Streaming reports: each reads the message log as a stream into a fresh workspace."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyweave.functions.parsing import micro_batch_id
from tallyweave.operators.records import MESSAGE_ID, subscribed
from tallyweave.sources.streams import message_table_stream, parse_subscription
from tallyweave.sources.tables import read_parquet_or_empty, table_path
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import RECORD_COLUMNS, IngestStream, first_deliveries, read_deltas, read_landing, remember

# The subscription of the source report: a topic named twice is read once.
SOURCE_SUBSCRIPTION = "word_tally,page_hits,sensor_ticks,word_tally"

SOURCE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("batch_id", LongType()),
    StructField("spark_batch", LongType()),
])


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_table_stream(spark, table_path(data_dir, "topic_messages"))


def mirror_messages(messages: DataFrame, topics: list[str], workspace: Workspace) -> DataFrame:
    """Copy the subscribed topics' messages, each once and with its micro-batch, into a Parquet
    sink; runs over what is available now and resumes from its checkpoint on the next call.

    Each Spark batch overwrites its own folder and leaves out what earlier ones
    stored, so a restart neither skips nor repeats messages.
    """
    spark, sink, known = messages.sparkSession, workspace.output("messages"), workspace.known("source")
    out = subscribed(messages, topics).select(
        *MESSAGE_ID, "key", "value", micro_batch_id(F.col("arrival_ts")).alias("batch_id")
    )

    def store(batch: DataFrame, spark_batch: int) -> None:
        new = first_deliveries(batch, known, spark_batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            remember(new, known, spark_batch)
            new.write.mode("overwrite").parquet(f"{sink}/spark_batch={spark_batch}")
        finally:
            new.unpersist()

    writer = out.writeStream.foreachBatch(store).option("checkpointLocation", workspace.checkpoint("source"))
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_parquet_or_empty(spark, sink, SOURCE_SCHEMA).drop("spark_batch")


def kv_stream_source(spark: SparkSession, data_dir: str, topics: str = SOURCE_SUBSCRIPTION) -> DataFrame:
    """Stream the subscribed topics of the message log into a Parquet sink and return it."""
    workspace = Workspace.fresh(spark, "kv_stream_source")
    return mirror_messages(_log(spark, data_dir), parse_subscription(topics), workspace)


def _ingested(spark: SparkSession, data_dir: str, name: str) -> Workspace:
    workspace = Workspace.fresh(spark, name)
    IngestStream(workspace).run_available(_log(spark, data_dir))
    return workspace


def landing_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every non-empty micro-batch of records once; return the landing zone."""
    workspace = _ingested(spark, data_dir, "landing_append")
    return read_landing(spark, workspace).select(*RECORD_COLUMNS)


def micro_batch_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch and key, the sum of the values that arrived in it."""
    workspace = _ingested(spark, data_dir, "micro_batch_deltas")
    return (
        read_deltas(spark, workspace)
        .groupBy("batch_id", "key")
        .agg(F.sum("total").alias("total"))
    )


def speed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per key after the whole stream: the sum of every stored increment."""
    workspace = _ingested(spark, data_dir, "speed_running_sum")
    return read_deltas(spark, workspace).groupBy("key").agg(F.sum("total").alias("total"))
