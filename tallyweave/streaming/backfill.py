"""Recovers messages that arrived while no launch of the application read their topic.

Launches that restart at the newest message leave gaps.  For each topic the
launches' running times are merged; what they leave open, before the first launch
and after the last stop included, are the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.model import DEFAULT_CLOCK, MicroBatchClock
from tallyweave.operators.launches import launch_settings
from tallyweave.operators.sizing import broadcast_if_small
from tallyweave.sources.streams import message_table_stream
from tallyweave.sources.tables import read_table, table_path
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import IngestStream, read_landing


def reading_gaps(launches: DataFrame) -> DataFrame:
    """``topic, gap_from, gap_to`` (null: open) of the times at which no valid launch read the topic.

    A gap includes its start and ends before its end.  Gaps of a topic do not overlap.
    """
    runs = launch_settings(launches).where("valid").select(F.explode("topics").alias("topic"), "started_ts", "stopped_ts")
    # A launch still running ends the topic's last gap for good.
    forever = F.lit("9999-12-31 00:00:00").cast("timestamp")
    stop = F.greatest(F.coalesce("stopped_ts", forever), "started_ts")
    before = Window.partitionBy("topic").orderBy("started_ts").rowsBetween(Window.unboundedPreceding, -1)
    opened = runs.withColumn("gap_from", F.max(stop).over(before)).select("topic", "gap_from", F.col("started_ts").alias("gap_to"))
    between = opened.where(F.col("gap_from").isNull() | (F.col("gap_from") < F.col("gap_to")))
    last = runs.groupBy("topic").agg(F.max(stop).alias("gap_from")).where(F.col("gap_from") < forever)
    return between.unionByName(last.withColumn("gap_to", F.lit(None).cast("timestamp")))


class Backfill(IngestStream):
    """Lands the messages of the gaps, each once, in the workspace for its next batch cycle.

    The stream keeps its own checkpoint and message index, so a second run lands
    only what has been missed since.  It numbers its micro-batches itself: give it
    a workspace that no other stream writes to.
    """

    def __init__(self, workspace: Workspace, launches: DataFrame, clock: MicroBatchClock = DEFAULT_CLOCK):
        # One row per launch and topic.
        self.gaps = reading_gaps(launches).cache()
        topics = [r["topic"] for r in self.gaps.select("topic").distinct().collect()]
        super().__init__(workspace, topics, clock, name="backfill")

    def records(self, messages: DataFrame) -> DataFrame:
        gaps = broadcast_if_small(self.gaps.withColumnRenamed("topic", "gap_topic"), self.gaps.count())
        arrival = F.col("arrival_ts")
        within = (arrival >= F.coalesce("gap_from", arrival)) & (F.col("gap_to").isNull() | (arrival < F.col("gap_to")))
        missed = messages.join(gaps, (F.col("topic") == F.col("gap_topic")) & within)
        return super().records(missed.select(messages.columns))


def outage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the records that no launch read, and return their number and total per key."""
    workspace = Workspace.fresh(spark, "outage_backfill")
    backfill = Backfill(workspace, read_table(spark, data_dir, "app_launches"))
    backfill.run_available(message_table_stream(spark, table_path(data_dir, "topic_messages")))
    return read_landing(spark, workspace).groupBy("key").agg(
        F.count(F.lit(1)).alias("missed_records"), F.sum(F.col("value").cast("bigint")).alias("missed_total")
    )
