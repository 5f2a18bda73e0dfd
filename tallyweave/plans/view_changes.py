"""The batch view published as changes, so that a cycle costs what it changes and not the whole view.

``ChangeFeed`` follows the increments that the ingest stream stores.  A run takes
the cycles completed since the last run and writes, under its first cycle,

* ``view-changes/first_cycle=F``: a row for each cycle and key whose total is new or differs, and
* ``view-buckets/first_cycle=F/bucket=B``: the totals of every bucket of keys that changed,

and then logs the newest cycle together with the run that holds each bucket.
Untouched buckets stay where they are.  Readers go by the log, so they see a
run as a whole or not at all, and a run that failed is replaced by the next.
Increments that land after their cycle was published count in the next run's
first cycle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType

from tallyweave.operators.archive import accepted_lines
from tallyweave.operators.history import running_sums
from tallyweave.operators.signals import NUMBERING_BLOCK, cuts_of, cycle_bounds, cycles_before, signal_cycles, tag_epochs
from tallyweave.sources.streams import message_table_stream
from tallyweave.sources.tables import read_parquet_or_empty, read_table, read_table_or_empty, table_path
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import IngestStream, read_deltas

CHANGE_SCHEMA = StructType([
    StructField("cycle", LongType()),
    StructField("key", StringType()),
    StructField("previous_total", LongType()),
    StructField("total", LongType()),
    StructField("first_cycle", LongType()),
])

BUCKET_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("total", LongType()),
    StructField("first_cycle", LongType()),
    StructField("bucket", IntegerType()),
])

FEED_LOG_SCHEMA = StructType([
    StructField("first_cycle", LongType()),
    StructField("cycle", LongType()),
    StructField("cut_batch_id", LongType()),
    StructField("landed_through", LongType()),
    StructField("buckets", IntegerType()),
    StructField("held_by", MapType(IntegerType(), LongType())),
])

# Buckets of a new feed; choose so many that one of them holds some hundred megabytes at most.
BUCKETS = 64


class ChangeFeed:
    """Publishes the batch view of a workspace and a text archive as changes; one writer at a time."""

    def __init__(self, spark: SparkSession, workspace: Workspace, archive: DataFrame, buckets: int = BUCKETS):
        self.spark = spark
        self.workspace = workspace
        self.archive = archive
        self.changes_root, self.buckets_root, self.log_root = (
            workspace.output(name) for name in ("view-changes", "view-buckets", "view-feed-log")
        )
        newest = self.latest()
        # Keys stay in the buckets that the feed began with.
        self.buckets = newest["buckets"] if newest else buckets

    def latest(self) -> Row | None:
        """The newest logged run."""
        log = read_parquet_or_empty(self.spark, self.log_root, FEED_LOG_SCHEMA)
        return log.agg(F.max_by(F.struct(*FEED_LOG_SCHEMA.names), "cycle")).first()[0]

    def run(self, cycles: DataFrame, upto_cycle: int | None = None) -> None:
        """Publish the changes of the cycles after the last run, up to ``upto_cycle`` (default: the last)."""
        done, bounds = self.latest(), cycle_bounds(cycles)
        last = cycles_before(cycles, done["cut_batch_id"] + 1) if done else 0
        upto = bounds.count if upto_cycle is None else upto_cycle
        if upto <= last:
            return
        first, cut, after = last + 1, cuts_of(cycles, [upto])[upto], done and done["cut_batch_id"]
        landed = read_deltas(self.spark, self.workspace).agg(F.max("spark_batch")).first()[0]
        landed = -1 if landed is None else landed
        new = read_deltas(self.spark, self.workspace, after, done and done["landed_through"]).where(
            (F.col("batch_id") <= cut) & (F.col("spark_batch") <= landed)
        )
        cycle = F.greatest(F.col("epoch") + 1, F.lit(first)).cast("bigint").alias("cycle")
        records = tag_epochs(new, cycles, bounds).select("key", F.col("total").alias("value"), cycle)
        if done is None:
            lines = accepted_lines(self.archive).select("key", F.col("value").cast("bigint").alias("value"))
            records = records.unionByName(lines.withColumn("cycle", F.lit(1).cast("bigint")))
        bucket = F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int").alias("bucket")
        gained = records.groupBy(bucket, "key", "cycle").agg(F.sum("value").alias("change"))
        gained = gained.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r["bucket"] for r in gained.select("bucket").distinct().collect()]
            held_by = dict(done["held_by"]) if done else {}
            before = self._totals({b: held_by[b] for b in touched if b in held_by})
            _changes(gained, before).write.mode("overwrite").parquet(f"{self.changes_root}/first_cycle={first}")
            # One shuffle serves both the sums and the files, one for each bucket.
            both = before.unionByName(gained.select("bucket", "key", F.col("change").alias("total"))).repartition("bucket")
            totals = both.groupBy("bucket", "key").agg(F.sum("total").alias("total"))
            totals.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.buckets_root}/first_cycle={first}")
        finally:
            gained.unpersist()
        held_by.update(dict.fromkeys(touched, first))
        entry = self.spark.createDataFrame([(first, upto, cut, landed, self.buckets, held_by)], FEED_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_root)

    def _totals(self, held_by: dict[int, int]) -> DataFrame:
        """``bucket, key, total`` of the given buckets, each from the run that holds it."""
        paths = [f"{self.buckets_root}/first_cycle={first}/bucket={bucket}" for bucket, first in held_by.items()]
        if not paths:
            return self.spark.createDataFrame([], "bucket int, key string, total bigint")
        stored = self.spark.read.schema(BUCKET_SCHEMA).option("basePath", self.buckets_root).parquet(*paths)
        return stored.select("bucket", "key", "total")

    # -- readers -------------------------------------------------------
    def changes(self) -> DataFrame:
        """``cycle, key, previous_total, total`` of every logged cycle."""
        newest = self.latest()
        rows = read_parquet_or_empty(self.spark, self.changes_root, CHANGE_SCHEMA)
        return rows.where(F.col("first_cycle") <= F.lit(newest["first_cycle"] if newest else 0)).drop("first_cycle")

    def view(self) -> DataFrame:
        """``key, total`` as of the newest logged cycle."""
        newest = self.latest()
        return self._totals(newest["held_by"] if newest else {}).select("key", "total")

    def view_at(self, cycle: int) -> DataFrame:
        """``key, total`` as of any logged cycle: the newest change of each key up to it."""
        upto = self.changes().where(F.col("cycle") <= cycle)
        return upto.groupBy("key").agg(F.max_by("total", "cycle").alias("total"))


def _changes(gained: DataFrame, before: DataFrame) -> DataFrame:
    """The changed totals by cycle, from what each key gained in it and the totals before the first."""
    steps = gained.withColumns({"grown": F.col("change"), "step": F.lit(1).cast("bigint")})
    steps = running_sums(steps, ["bucket", "key"], ["cycle"], ["grown", "step"], NUMBERING_BLOCK)
    met = steps.join(before.withColumnRenamed("total", "start"), ["bucket", "key"], "left")
    new = F.col("start").isNull() & (F.col("step") == 1)
    total = F.coalesce("start", F.lit(0)) + F.col("grown")
    return met.where(new | (F.col("change") != 0)).select(
        "cycle", "key", F.when(~new, total - F.col("change")).alias("previous_total"), total.alias("total")
    )


def batch_view_changes(spark: SparkSession, data_dir: str, first_run: int = 100) -> DataFrame:
    """Every change of the batch view by cycle, published in two runs: up to cycle ``first_run``, then the rest."""
    workspace = Workspace.fresh(spark, "batch_view_changes")
    IngestStream(workspace).run_available(message_table_stream(spark, table_path(data_dir, "topic_messages")))
    cycles = signal_cycles(read_table(spark, data_dir, "batch_signals"))
    feed = ChangeFeed(spark, workspace, read_table_or_empty(spark, data_dir, "archive_lines"))
    count = cycle_bounds(cycles).count
    for cycle in sorted({min(first_run, count), count}):
        feed.run(cycles, cycle)
    return feed.changes()
