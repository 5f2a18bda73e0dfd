"""Declared schemas and readers for the input tables.

Every read declares its schema, so no job depends on inference and a missing
optional input can be replaced by an empty table of the right shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.errors import AnalysisException

TOPIC_MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("event_ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

BATCH_SIGNALS = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

ARCHIVE_LINES = StructType([
    StructField("zone", StringType()),
    StructField("dir_name", StringType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

STORE_DUMP = StructType([
    StructField("redis_key", StringType()),
    StructField("redis_value", StringType()),
    StructField("dumped_ts", TimestampType()),
])

LOOKUP_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("asked_ts", TimestampType()),
    StructField("client", StringType()),
    StructField("redis_key", StringType()),
])

APP_LAUNCHES = StructType([
    StructField("launch_id", LongType()),
    StructField("started_ts", TimestampType()),
    StructField("stopped_ts", TimestampType()),
    StructField("args", ArrayType(StringType())),
])

SCHEMAS: dict[str, StructType] = {
    "topic_messages": TOPIC_MESSAGES,
    "batch_signals": BATCH_SIGNALS,
    "archive_lines": ARCHIVE_LINES,
    "store_dump": STORE_DUMP,
    "lookup_requests": LOOKUP_REQUESTS,
    "app_launches": APP_LAUNCHES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but an empty table when the input is missing."""
    return read_parquet_or_empty(spark, table_path(data_dir, name), SCHEMAS[name])


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType, base: str | None = None) -> DataFrame:
    """Read a parquet folder, or an empty table of ``schema`` when the folder is missing.

    With ``base``, folder names between it and ``path`` are read as columns.
    """
    reader = spark.read.schema(schema)
    try:
        with _listing_by_slots(spark):
            return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


# Tasks that list a table's folders when there are many; by default each folder gets its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _listing_by_slots(spark: SparkSession) -> Iterator[None]:
    """While a table is opened, let no more tasks list its folders than run at once."""
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS) if before is None else spark.conf.set(LISTING_TASKS, before)
