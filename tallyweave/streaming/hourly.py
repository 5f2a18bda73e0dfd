"""Hourly reports that follow the message stream: totals by the hour of the event, and the keys that dominate traffic.

Each micro-batch adds small partial results under its own Spark batch id, which
a replay replaces.  A report combines the parts of the hours asked for, so it can
be read at any time while the stream runs, and late messages correct an hour by
adding to it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tallyweave.functions.parsing import micro_batch_id, record_value
from tallyweave.model import DATA_TOPICS, DEFAULT_CLOCK, MicroBatchClock
from tallyweave.operators.records import MESSAGE_ID, has_key, subscribed
from tallyweave.sources.streams import message_table_stream
from tallyweave.sources.tables import read_parquet_or_empty, table_path
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import IngestStream, first_deliveries, remember

HOUR_MICROS = 3_600_000_000

EVENT_TOTALS_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("key", StringType()),
    StructField("records", LongType()),
    StructField("total", LongType()),
    StructField("hour", LongType()),
    StructField("spark_batch", LongType()),
])

TRAFFIC_SCHEMA = StructType([
    StructField("hour_records", LongType()),
    StructField("sketch", StructType([
        StructField("sketch", BinaryType()),
        StructField("maxItemsTracked", IntegerType()),
        StructField("itemDataType", StringType()),
        StructField("itemDataTypeDDL", StringType()),
    ])),
    StructField("hour", LongType()),
    StructField("spark_batch", LongType()),
])


def hour_number(ts: Column) -> Column:
    """Whole UTC hours since 1970."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / F.lit(HOUR_MICROS)).cast("bigint")


def hour_start(number: Column) -> Column:
    return F.timestamp_micros(number * F.lit(HOUR_MICROS))


class HourlyStream(IngestStream):
    """A stream that keeps partial results by hour; subclasses say which hour and what to keep."""

    schema: StructType

    def __init__(self, workspace: Workspace, name: str, topics: Iterable[str] = DATA_TOPICS, clock: MicroBatchClock = DEFAULT_CLOCK):
        super().__init__(workspace, topics, clock, name=name)
        self.parts_root = workspace.output(name)

    def hour(self) -> Column:
        raise NotImplementedError

    def summary(self, records: DataFrame) -> DataFrame:
        """What is kept of new records, with their ``hour``."""
        raise NotImplementedError

    def records(self, messages: DataFrame) -> DataFrame:
        return subscribed(messages, self.topics).where(has_key(F.col("key"))).select(
            *MESSAGE_ID,
            micro_batch_id(F.col("arrival_ts"), self.clock).alias("batch_id"),
            self.hour().alias("hour"),
            "key",
            record_value(F.col("value")).alias("value"),
        )

    def write_micro_batch(self, batch: DataFrame, spark_batch: int) -> None:
        known = self.workspace.known(self.name)
        new = first_deliveries(batch, known, spark_batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            remember(new, known, spark_batch)
            # In order of the hours, so that reports on a few of them pass over the rest of a file.
            parts = self.summary(new).sortWithinPartitions("hour")
            parts.write.mode("overwrite").parquet(f"{self.parts_root}/spark_batch={spark_batch}")
        finally:
            new.unpersist()

    def parts(self, spark: SparkSession, hours: Iterable[int] | None = None) -> DataFrame:
        """The stored parts, of the given hours alone if there are any."""
        stored = read_parquet_or_empty(spark, self.parts_root, self.schema)
        return stored if hours is None else stored.where(F.col("hour").isin(list(hours)))


class EventTotals(HourlyStream):
    """Totals per key by the hour in which things happened; where no event time was sent, that of arrival."""

    schema = EVENT_TOTALS_SCHEMA

    def __init__(self, workspace: Workspace, name: str = "event-totals", **settings):
        super().__init__(workspace, name, **settings)

    def hour(self) -> Column:
        return hour_number(F.coalesce("event_ts", "arrival_ts"))

    def summary(self, records: DataFrame) -> DataFrame:
        return records.groupBy("hour", "topic", "key").agg(
            F.count(F.lit(1)).alias("records"), F.sum(F.col("value").cast("bigint")).alias("total")
        )

    def report(self, spark: SparkSession, hours: Iterable[int] | None = None) -> DataFrame:
        """``hour, topic, key, records, total`` as known so far."""
        totals = self.parts(spark, hours).groupBy("hour", "topic", "key").agg(
            F.sum("records").alias("records"), F.sum("total").alias("total")
        )
        return totals.withColumn("hour", hour_start(F.col("hour")))

    def changed_hours(self, spark: SparkSession, after_batch: int) -> DataFrame:
        """Hours to report anew: those to which Spark batches after ``after_batch`` have added."""
        return self.parts(spark).where(F.col("spark_batch") > after_batch).select(hour_start(F.col("hour")).alias("hour")).distinct()


# A frequent-items sketch of this size errs by at most 0.043 % of the records it has seen, also when merged.
TRACKED_KEYS = 6000
# Keys from 0.95 % of an hour's records on are reported: all with 1 %, and none with less than 0.9 %.
REPORTED_PER_10000 = 95


class HeavyHitters(HourlyStream):
    """The keys that dominate each hour of arrival, from sketches of fixed size.

    A micro-batch keeps one sketch per hour, however many keys arrive.
    """

    schema = TRAFFIC_SCHEMA

    def __init__(self, workspace: Workspace, name: str = "heavy-hitters", tracked_keys: int = TRACKED_KEYS, **settings):
        super().__init__(workspace, name, **settings)
        self.tracked_keys = tracked_keys

    def hour(self) -> Column:
        return hour_number(F.col("arrival_ts"))

    def summary(self, records: DataFrame) -> DataFrame:
        return records.groupBy("hour").agg(
            F.count(F.lit(1)).alias("hour_records"),
            F.expr(f"approx_top_k_accumulate(key, {self.tracked_keys})").alias("sketch"),
        )

    def report(self, spark: SparkSession, hours: Iterable[int] | None = None) -> DataFrame:
        """``hour, key, estimate, hour_records`` of the dominant keys as known so far."""
        merged = self.parts(spark, hours).groupBy("hour").agg(
            F.sum("hour_records").alias("hour_records"), F.expr("approx_top_k_combine(sketch)").alias("sketch")
        )
        # No more keys than this can reach the reported share.
        most = 10_000 // REPORTED_PER_10000 + 1
        found = merged.select("hour", "hour_records", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("found"))
        return found.where(F.col("found.count") * 10_000 >= F.col("hour_records") * REPORTED_PER_10000).select(
            hour_start(F.col("hour")).alias("hour"), F.col("found.item").alias("key"), F.col("found.count").alias("estimate"), "hour_records"
        )


def hourly_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; per hour of the event, topic and key, the number and total of its records."""
    totals = EventTotals(Workspace.fresh(spark, "hourly_event_totals"))
    totals.run_available(message_table_stream(spark, table_path(data_dir, "topic_messages")))
    return totals.report(spark)


def live_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log; the keys that hold about 1 % or more of an hour's records."""
    hitters = HeavyHitters(Workspace.fresh(spark, "live_heavy_hitters"))
    hitters.run_available(message_table_stream(spark, table_path(data_dir, "topic_messages")))
    return hitters.report(spark)
