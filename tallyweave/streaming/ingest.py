"""The ingest stream: messages in, landing records and per-micro-batch increments out.

One streaming query reads the message stream once, keeps the data topics,
drops empty keys and parses values.  Each micro-batch leaves out repeated
deliveries, within itself and against what earlier ones landed, however late or
out of order its messages come.  It then writes, under its own Spark batch id,

* ``landing/spark_batch=N``: the records, for the batch layer to promote, and
* ``deltas/spark_batch=N``: the sum per (micro-batch, key), for the speed layer,

each under ``through_batch=B``, the newest micro-batch it holds, so readers
that want rows after a cut skip older folders by partition filter.

Both writes overwrite their own folder, so a replayed micro-batch replaces its
output instead of adding to it, and an empty micro-batch writes nothing.  The
landing files of one micro-batch can be small; promotion compacts them, since
its scan packs small files into full-size splits before writing the master.  The
checkpoint records what was read, so a restart resumes where the last run
stopped without clearing anything.

Which messages have been stored is kept in an index of their ids by hour of
arrival.  A micro-batch reads and writes only the hours of its own messages, so
its cost does not grow with the number of earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyweave.model import DATA_TOPICS, DEFAULT_CLOCK, MicroBatchClock
from tallyweave.operators.records import MESSAGE_ID, has_key, micro_batch_totals, records_projection, subscribed
from tallyweave.sources.tables import read_parquet_or_empty
from tallyweave.sources.workspace import Workspace

LANDING_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("batch_id", LongType()),
    StructField("key", StringType()),
    StructField("value", IntegerType()),
    StructField("spark_batch", LongType()),
    StructField("through_batch", LongType()),
])

DELTA_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("key", StringType()),
    StructField("total", LongType()),
    StructField("spark_batch", LongType()),
    StructField("through_batch", LongType()),
])

KNOWN_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("hour", LongType()),
    StructField("spark_batch", LongType()),
])
# Micro-batches whose message ids share a folder of the index: an hour of 5 seconds each.
HOUR_BATCHES = 720

RECORD_COLUMNS = ["topic", "partition", "offset", "batch_id", "key", "value"]


class IngestStream:
    """Streams messages into the landing and delta tables of a workspace."""

    def __init__(
        self,
        workspace: Workspace,
        topics: Iterable[str] = DATA_TOPICS,
        clock: MicroBatchClock = DEFAULT_CLOCK,
        arrived_from: datetime | None = None,
        name: str = "ingest",
    ):
        self.workspace = workspace
        self.topics = list(topics)
        self.clock = clock
        self.arrived_from = arrived_from
        self.name = name

    def records(self, messages: DataFrame) -> DataFrame:
        """Streaming records: ``topic, partition, offset, batch_id, key, value``, copies included."""
        m = subscribed(messages, self.topics)
        if self.arrived_from is not None:
            m = m.where(F.col("arrival_ts") >= F.lit(self.arrived_from))
        return records_projection(m, self.clock)

    def write_micro_batch(self, batch: DataFrame, spark_batch: int) -> None:
        """Land the micro-batch's records and write its increments, replacing any earlier attempt."""
        known = self.workspace.known(self.name)
        newest_by_hour = dict(batch.groupBy(_hour()).agg(F.max("batch_id")).collect())
        if not newest_by_hour:
            return
        hours, newest = list(newest_by_hour), max(newest_by_hour.values())
        through = F.lit(newest).cast("bigint").alias("through_batch")

        def write(rows: DataFrame, root: str) -> str:
            folder = f"{root}/spark_batch={spark_batch}"
            rows.select("*", through).write.mode("overwrite").partitionBy("through_batch").parquet(folder)
            return folder

        # The landed files serve the other outputs too, so the records are worked out and kept only once.
        folder = write(first_deliveries(batch, known, spark_batch, hours), self.workspace.landing)
        landed = batch.sparkSession.read.schema(LANDING_SCHEMA).parquet(folder).select(*RECORD_COLUMNS)
        remember(landed, known, spark_batch)
        write(micro_batch_totals(landed), self.workspace.deltas)

    def start(self, messages: DataFrame, processing_time: str | None = None):
        """Start the query: until stopped with ``processing_time`` (for example
        '5 seconds'), else over what is available now."""
        writer = (
            self.records(messages)
            .writeStream.foreachBatch(self.write_micro_batch)
            .option("checkpointLocation", self.workspace.checkpoint(self.name))
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, messages: DataFrame) -> list[dict]:
        """Process everything available now, then stop; resumes from the checkpoint.
        Returns the progress reports of the micro-batches it ran."""
        query = self.start(messages)
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"ingest stream failed: {error}")
        return query.recentProgress


def first_deliveries(batch: DataFrame, known: str, spark_batch: int, hours: Iterable[int] | None = None) -> DataFrame:
    """The messages of ``batch``, each once, that no earlier Spark batch has put in the index ``known``.

    Copies of a message share its arrival time, so only the ``hours`` of the batch's
    own messages are read; they are looked up if not given.  Entries of this Spark batch or later ones are ignored,
    which lets a replayed batch write the same rows again.
    """
    if hours is None:
        hours = [r[0] for r in batch.select(_hour()).distinct().collect()]
    hours = [str(hour) for hour in hours]
    # Dealt by message, the rows need no other shuffle for the comparison with the index.
    batch = batch.repartition(*MESSAGE_ID).distinct()
    if not hours:
        return batch
    # Hours that are not there yet match nothing.
    folder = f"{known}/hour={hours[0] if len(hours) == 1 else '{' + ','.join(hours) + '}'}"
    stored = read_parquet_or_empty(batch.sparkSession, folder, KNOWN_SCHEMA, base=known)
    return batch.join(stored.where(F.col("spark_batch") < spark_batch).select(*MESSAGE_ID), MESSAGE_ID, "left_anti")


def remember(new: DataFrame, known: str, spark_batch: int) -> None:
    """Add the messages' ids to the index, replacing what an earlier attempt of the batch has added."""
    ids = new.select(*MESSAGE_ID, _hour(), F.lit(spark_batch).cast("bigint").alias("spark_batch"))
    writer = ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("hour", "spark_batch").parquet(known)


def _hour():
    return F.floor(F.col("batch_id") / F.lit(HOUR_BATCHES)).cast("bigint").alias("hour")


def after_cut(rows: DataFrame, after_batch: int | None, landed: int | None = None) -> DataFrame:
    """Rows of micro-batches after ``after_batch``, and older ones that Spark batches after ``landed`` brought late."""
    if after_batch is None:
        return rows
    newer = (F.col("through_batch") > F.lit(after_batch)) & (F.col("batch_id") > F.lit(after_batch))
    return rows.where(newer if landed is None else newer | (F.col("spark_batch") > F.lit(landed)))


def read_landing(
    spark: SparkSession, workspace: Workspace, after_batch: int | None = None, landed: int | None = None
) -> DataFrame:
    """Landed records with the Spark batch that landed them; see :func:`after_cut` for the
    bounds, behind which folders are pruned by partition."""
    return after_cut(read_parquet_or_empty(spark, workspace.landing, LANDING_SCHEMA), after_batch, landed)


def read_deltas(
    spark: SparkSession, workspace: Workspace, after_batch: int | None = None, landed: int | None = None
) -> DataFrame:
    """Increment rows ``batch_id, key, total``, bounded and pruned like :func:`read_landing`."""
    return after_cut(read_parquet_or_empty(spark, workspace.deltas, DELTA_SCHEMA), after_batch, landed)
