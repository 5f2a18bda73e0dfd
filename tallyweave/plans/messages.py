"""Reports over the message log: cleaning, parsing, keyed sums, epochs and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweave.functions.parsing import caseless
from tallyweave.operators.records import MESSAGE_ID, keyed_messages, parsed_messages, sum_by_key, to_records
from tallyweave.operators.signals import signal_cycles, tag_epochs
from tallyweave.sources.tables import read_table

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS


def filter_nonempty_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message of any topic whose key is non-empty, key and value as sent."""
    return keyed_messages(read_table(spark, data_dir, "topic_messages"))


def parse_value_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct keyed message with its value parsed as a strict 32-bit integer, else 1."""
    return parsed_messages(read_table(spark, data_dir, "topic_messages"))


def batch_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per key over all records of the data topics, as one batch job."""
    return sum_by_key(to_records(read_table(spark, data_dir, "topic_messages"), batch_ids=False))


def signal_epoch_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its micro-batch and epoch (signal micro-batches strictly before it)."""
    records = to_records(read_table(spark, data_dir, "topic_messages")).select(
        "topic", "partition", "offset", "batch_id"
    )
    cycles = signal_cycles(read_table(spark, data_dir, "batch_signals"))
    return tag_epochs(records, cycles).select("topic", "partition", "offset", "batch_id", "epoch")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far message arrival trails the producer's own time, per topic and arrival hour.

    Nothing in the tallies uses producer times, but their spread shows how
    late and how bunched deliveries are, which a reader of producer times must
    expect.  Each message counts once; hours are
    whole UTC hours of arrival.
    """
    messages = read_table(spark, data_dir, "topic_messages").select(*MESSAGE_ID, "arrival_ts", "event_ts").distinct()
    arrival = F.unix_micros("arrival_ts")
    lateness = arrival - F.unix_micros("event_ts")
    hour = F.timestamp_micros(arrival - F.pmod(arrival, F.lit(HOUR_MICROS)))
    return messages.groupBy("topic", hour.alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("event_ts").isNull()).alias("without_event_ts"),
        F.count_if(lateness < 0).alias("ahead_of_arrival"),
        F.count_if(lateness > 60 * SECOND_MICROS).alias("late_over_1m"),
        F.count_if(lateness > 600 * SECOND_MICROS).alias("late_over_10m"),
        F.count_if(lateness > 3600 * SECOND_MICROS).alias("late_over_1h"),
        (F.max(lateness) / F.lit(float(SECOND_MICROS))).alias("max_lateness_seconds"),
    )


# Keys reported per topic by the hot-key report.
HOT_KEYS_PER_TOPIC = 10


def hot_keys(spark: SparkSession, data_dir: str, top: int = HOT_KEYS_PER_TOPIC) -> DataFrame:
    """The ``top`` keys of each data topic by number of records, with their share and total.

    A few keys dominate the tallies; they decide how per-key shuffles and
    joins behave.  Counts come from one partially aggregated shuffle on
    (topic, key); the per-topic ranking keeps only candidate rows in each
    partition before its own shuffle, so no task receives all keys of a topic.
    Ties rank by key.
    """
    records = to_records(read_table(spark, data_dir, "topic_messages"), batch_ids=False)
    per_key = records.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("value").cast("bigint")).alias("total")
    )
    per_topic = per_key.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    order = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key"))
    ranked = per_key.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    # One row per data topic.
    return ranked.join(F.broadcast(per_topic), "topic").select(
        "topic", "rank", "key", "records", (F.col("records") / F.col("topic_records")).alias("share"), "total"
    )


def key_variant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that are one word in several spellings, by case or Unicode form, with their combined total.

    Records are summed per key first, so only distinct keys are folded.  A group
    is named by the key with the largest total of its own, of equals the first.
    """
    totals = batch_sum_by_key(spark, data_dir)
    plain = F.octet_length("key") == F.length("key")
    folded = totals.where(plain).withColumn("word", F.lower("key")).unionByName(totals.where(~plain).withColumn("word", caseless(F.col("key"))))
    main = F.min(F.struct((-F.col("total").cast("decimal(20, 0)")).alias("falling"), "key", "total")).alias("main")
    groups = folded.groupBy("word").agg(F.count(F.lit(1)).alias("variants"), main, F.sum("total").alias("total"))
    return groups.where("variants > 1").select(
        F.col("main.key").alias("main_key"), "variants", F.col("main.total").alias("main_total"), "total"
    )
