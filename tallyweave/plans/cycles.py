"""Reports over the completion signals: the cycle log, the view rotation timeline and
what each cycle promotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.records import to_records
from tallyweave.operators.signals import cycle_bounds, signal_cycles, tag_epochs
from tallyweave.operators.views import view_timeline
from tallyweave.sources.tables import read_table


def cycle_log_from_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch cycle: its number, cut, signal count and first signal time."""
    return signal_cycles(read_table(spark, data_dir, "batch_signals"))


def view_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation state of each real-time view after every number of signal micro-batches."""
    return view_timeline(signal_cycles(read_table(spark, data_dir, "batch_signals")))


def cycle_promotion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batch cycle promotes, for watching the batch layer.

    One row per cycle: the micro-batch range it covers (after the previous
    cut, up to its own), the records, distinct keys and value sum it moves into
    the master, and the seconds between the previous cycle's first signal and
    its own.  Records are tagged with their cycle by the epoch calendar (an
    equi-join), per-cycle counts use map-side partial aggregation, so a hot
    key or a burst in one cycle is combined before the shuffle, and the
    previous cycle is found by an equi-join on its number.
    """
    cycles = signal_cycles(read_table(spark, data_dir, "batch_signals"))
    bounds = cycle_bounds(cycles)
    records = to_records(read_table(spark, data_dir, "topic_messages"))
    promoted = tag_epochs(records, cycles, bounds).where(F.col("epoch") < F.lit(bounds.count))
    per_cycle = promoted.groupBy((F.col("epoch") + 1).alias("cycle")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.sum(F.col("value").cast("bigint")).alias("value_total"),
    )
    previous = cycles.select(
        (F.col("cycle") + 1).alias("cycle"),
        F.col("cut_batch_id").alias("previous_cut_batch_id"),
        F.col("first_signal_ts").alias("previous_signal_ts"),
    )
    timeline = cycles.join(previous, "cycle", "left").select(
        "cycle",
        "previous_cut_batch_id",
        "cut_batch_id",
        (
            (F.unix_micros("first_signal_ts") - F.unix_micros("previous_signal_ts")) / F.lit(1_000_000.0)
        ).alias("seconds_since_previous"),
    )
    return timeline.join(per_cycle, "cycle", "left").select(
        "cycle",
        "previous_cut_batch_id",
        "cut_batch_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("value_total", F.lit(0)).cast("bigint").alias("value_total"),
        "seconds_since_previous",
    )
