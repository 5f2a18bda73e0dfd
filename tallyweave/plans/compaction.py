"""The master dataset in hourly files, merged while it is read.

Every write puts its files into a folder of its own, ``master-files/commit=N``,
split by hour, and then adds rows to the log ``master-files-log``: for each hour,
the commit that now holds rows of it, and the commits that it replaces.  The log
rows of a commit appear together, as one file.  Readers take only what is live by
the log, so they see an hour before or after a merge, never in between, and what
a failed write left behind is not read but replaced by the next write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tallyweave.functions.parsing import STRICT_INTEGER_PATTERN, archive_fields, archive_value
from tallyweave.model import DEFAULT_CLOCK, MicroBatchClock
from tallyweave.operators.signals import cycle_bounds, signal_cycles
from tallyweave.sources.streams import message_table_stream
from tallyweave.sources.tables import read_parquet_or_empty, read_table, read_table_or_empty, table_path
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import IngestStream, read_landing

HOUR_MS = 3_600_000
# Milliseconds up to the year 9999; a directory name beyond them is no write time.
LAST_MS = 253_402_300_799_999

LINE_ORIGIN = ["zone", "dir_name", "file_name", "line_no", "line"]
RECORD_ORIGIN = ["topic", "partition", "offset", "batch_id", "key", "value"]

FILE_SCHEMA = StructType([
    StructField("zone", StringType()),
    StructField("dir_name", StringType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("batch_id", LongType()),
    StructField("key", StringType()),
    StructField("value", IntegerType()),
    StructField("commit", LongType()),
    StructField("hour", StringType()),
])

LOG_SCHEMA = StructType([
    StructField("commit", LongType()),
    StructField("hour", StringType()),
    StructField("holder", LongType()),
    StructField("live", BooleanType()),
    StructField("merged", BooleanType()),
    StructField("row_count", LongType()),
])

# The hour of lines whose directory name is no time.
NO_HOUR = "none"
# Rows of a merged file: some hundred megabytes of short records.
ROWS_PER_FILE = 10_000_000


def lines_by_hour(archive: DataFrame) -> DataFrame:
    """Archive lines, rejected ones included, with the hour in which their directory was written."""
    named = F.when(F.col("dir_name").rlike(STRICT_INTEGER_PATTERN), F.col("dir_name").try_cast("bigint"))
    hour = F.when(F.abs(named) <= LAST_MS, F.floor(named / F.lit(HOUR_MS)).cast("string"))
    return archive.select(*LINE_ORIGIN, F.coalesce(hour, F.lit(NO_HOUR)).alias("hour"))


def records_by_hour(records: DataFrame, clock: MicroBatchClock = DEFAULT_CLOCK) -> DataFrame:
    """Records with the hour in which their micro-batch began."""
    began = F.lit(clock.origin_micros) + F.col("batch_id") * F.lit(clock.interval_micros)
    return records.select(*RECORD_ORIGIN, F.floor(began / F.lit(HOUR_MS * 1000)).cast("string").alias("hour"))


class MasterFiles:
    """The master's files and the log of live ones; one writer at a time, any number of readers."""

    def __init__(self, spark: SparkSession, workspace: Workspace, rows_per_file: int = ROWS_PER_FILE):
        self.spark = spark
        self.root, self.log_root = workspace.output("master-files"), workspace.output("master-files-log")
        self.rows_per_file = rows_per_file

    def log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.log_root, LOG_SCHEMA)

    def live(self) -> DataFrame:
        """``hour, holder, merged, row_count`` of the folders that make up the master now."""
        newest = F.max_by(F.struct("live", "merged", "row_count"), "commit").alias("state")
        states = self.log().groupBy("hour", "holder").agg(newest)
        return states.where("state.live").select("hour", "holder", "state.merged", "state.row_count")

    def expired(self) -> DataFrame:
        """``folder`` of everything replaced, free to be removed once no reader still uses it."""
        replaced = self.log().where(~F.col("live")).select("hour", "holder").distinct()
        return replaced.select(F.format_string(f"{self.root}/commit=%d/hour=%s", "holder", "hour").alias("folder"))

    def read(self, folders: DataFrame | None = None) -> DataFrame:
        """Every row of the master once (or of the given live folders), with its hour."""
        # One folder for each hour and write since the last merge.
        held = (self.live() if folders is None else folders).select("hour", "holder").collect()
        if not held:
            return self.spark.createDataFrame([], FILE_SCHEMA).drop("commit")
        paths = [f"{self.root}/commit={r['holder']}/hour={r['hour']}" for r in held]
        return self.spark.read.schema(FILE_SCHEMA).option("basePath", self.root).parquet(*paths).drop("commit")

    def append(self, rows: DataFrame) -> None:
        """Add lines or records, given with their ``hour``, as they come: in as many files as there are tasks."""
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in FILE_SCHEMA if f.name not in (*rows.columns, "commit")]
        self._commit(rows.select("*", *missing), merged=False)

    def compact(self) -> int:
        """Merge the files of every hour that was written to since its last merge; returns the number of such hours."""
        live = self.live()
        sizes = live.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.bool_and("merged").alias("done"), F.sum("row_count").alias("size"))
        open_hours = sizes.where((F.col("n") > 1) | ~F.col("done")).select("hour", "size")
        count = open_hours.count()
        if count:
            replaced = live.join(open_hours.select("hour"), "hour", "left_semi")
            # A busy hour is spread over as many tasks as it gets files.  There is one row for each hour.
            files = F.ceil(F.col("size") / F.lit(self.rows_per_file))
            place = F.pmod(F.xxhash64(*LINE_ORIGIN[:4], *RECORD_ORIGIN[:3]), files)
            placed = self.read(replaced).join(F.broadcast(open_hours), "hour").withColumn("place", place)
            self._commit(placed.repartition("hour", "place").drop("size", "place"), merged=True, replaced=replaced)
        return count

    def _commit(self, rows: DataFrame, merged: bool, replaced: DataFrame | None = None) -> None:
        number = (self.log().agg(F.max("commit")).first()[0] or 0) + 1
        folder = f"{self.root}/commit={number}"
        rows.write.mode("overwrite").partitionBy("hour").parquet(folder)
        written = self.spark.read.schema(FILE_SCHEMA).parquet(folder).groupBy("hour").agg(F.count(F.lit(1)).alias("row_count"))

        def entries(of: DataFrame, holder: Column, live: bool) -> DataFrame:
            return of.select(
                F.lit(number).cast("bigint").alias("commit"), "hour", holder.cast("bigint").alias("holder"),
                F.lit(live).alias("live"), F.lit(merged).alias("merged"), "row_count",
            )

        news = entries(written, F.lit(number), True)
        if replaced is not None:
            news = news.unionByName(entries(replaced, F.col("holder"), False))
        news.coalesce(1).write.mode("append").parquet(self.log_root)


def hourly_content(master: DataFrame) -> DataFrame:
    """Per hour, the master's lines and records and the total of their values; rejected lines add nothing."""
    is_line = F.col("topic").isNull()
    value = F.when(is_line, archive_value(archive_fields(F.col("line")))).otherwise(F.col("value")).cast("bigint")
    start = F.timestamp_millis(F.col("hour").try_cast("bigint") * F.lit(HOUR_MS))
    return master.groupBy("hour").agg(
        F.count_if(is_line).alias("lines"), F.count_if(~is_line).alias("records"), F.coalesce(F.sum(value), F.lit(0)).alias("total")
    ).withColumn("hour", start)


def master_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive and the landed records up to the last cut, merge their files, and report the master by hour."""
    workspace = Workspace.fresh(spark, "master_compaction")
    IngestStream(workspace).run_available(message_table_stream(spark, table_path(data_dir, "topic_messages")))
    cut = cycle_bounds(signal_cycles(read_table(spark, data_dir, "batch_signals"))).last_cut
    files = MasterFiles(spark, workspace)
    files.append(lines_by_hour(read_table_or_empty(spark, data_dir, "archive_lines")))
    if cut is not None:
        files.append(records_by_hour(read_landing(spark, workspace).where(F.col("batch_id") <= cut)))
    files.compact()
    return hourly_content(files.read())
