"""Sets aside, beside the ingest stream's own output, the messages that lack a key or a valid value."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyweave.functions.parsing import STRICT_INTEGER_PATTERN, micro_batch_id, strict_int
from tallyweave.operators.records import MESSAGE_ID, has_key, records_projection, subscribed
from tallyweave.sources.streams import message_table_stream
from tallyweave.sources.tables import read_parquet_or_empty, table_path
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import IngestStream, first_deliveries, remember

QUARANTINE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
])


def quarantine_reason(key: Column, value: Column) -> Column:
    """Why a message's own value is not what is counted for it; null where it is."""
    return (
        F.when(~F.coalesce(has_key(key), F.lit(False)), "no_key")
        .when(F.coalesce(F.length(value), F.lit(0)) == 0, "no_value")
        .when(~value.rlike(STRICT_INTEGER_PATTERN), "not_integer")
        .when(strict_int(value).isNull(), "out_of_range")
    )


class QuarantiningIngest(IngestStream):
    """The ingest stream with a second output: each message with a reason, once, as it was sent.

    Messages with a key still land and count.  Both outputs of a micro-batch are
    written under its Spark batch id, so a replay replaces them.
    """

    def records(self, messages: DataFrame) -> DataFrame:
        return subscribed(messages, self.topics)

    def write_micro_batch(self, batch: DataFrame, spark_batch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            super().write_micro_batch(records_projection(batch, self.clock), spark_batch)
            known = self.workspace.known(f"{self.name}-quarantine")
            reason = quarantine_reason(F.col("key"), F.col("value")).alias("reason")
            arrived = micro_batch_id(F.col("arrival_ts"), self.clock).alias("batch_id")
            flawed = batch.select(*MESSAGE_ID, "key", "value", reason, arrived).where("reason is not null")
            new = first_deliveries(flawed, known, spark_batch).persist(StorageLevel.MEMORY_AND_DISK)
            remember(new, known, spark_batch)
            new.drop("batch_id").write.mode("overwrite").parquet(f"{self.workspace.quarantine}/spark_batch={spark_batch}")
            new.unpersist()
        finally:
            batch.unpersist()


def read_quarantine(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return read_parquet_or_empty(spark, workspace.quarantine, QUARANTINE_SCHEMA).select(QUARANTINE_SCHEMA.names)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log, and return the messages that were dropped or counted as 1 for want of a valid value."""
    workspace = Workspace.fresh(spark, "ingest_quarantine")
    QuarantiningIngest(workspace).run_available(message_table_stream(spark, table_path(data_dir, "topic_messages")))
    return read_quarantine(spark, workspace)
