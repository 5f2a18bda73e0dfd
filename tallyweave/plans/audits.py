"""Audits comparing the layers' answers and the old store's limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.functions.parsing import micro_batch_id, wrap_int32
from tallyweave.functions.rotation import since_epoch
from tallyweave.model import BATCH_VIEW, REAL_TIME_VIEWS
from tallyweave.operators.archive import accepted_lines
from tallyweave.operators.history import sums_before
from tallyweave.operators.records import sum_by_key, to_records
from tallyweave.operators.signals import cycle_bounds, signal_cycles, tag_epochs
from tallyweave.operators.store import split_requests
from tallyweave.operators.views import rotation_windows
from tallyweave.sources.tables import read_table

INT32_MIN = -(1 << 31)
INT32_MAX = (1 << 31) - 1


def batch_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose all-history total leaves the 32-bit range, with the value a 32-bit sum shows."""
    lines = accepted_lines(read_table(spark, data_dir, "archive_lines"))
    records = to_records(read_table(spark, data_dir, "topic_messages"), batch_ids=False).select("key", "value")
    totals = sum_by_key(lines.unionByName(records))
    return totals.where((F.col("total") < INT32_MIN) | (F.col("total") > INT32_MAX)).select(
        "key", "total", wrap_int32(F.col("total")).alias("wrapped_total")
    )


def layer_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the correct merged total against batch view plus active real-time views.

    ``batch_total``: archive lines plus records up to the last cut.
    ``merged_total``: archive lines plus all records.  ``naive_total``: the
    batch total plus every active view, which counts records twice or misses
    them depending on where the views were last emptied.  One aggregation
    computes all of them.
    """
    cycles = signal_cycles(read_table(spark, data_dir, "batch_signals"))
    bounds = cycle_bounds(cycles)
    windows = rotation_windows(cycles, bounds)
    lines = accepted_lines(read_table(spark, data_dir, "archive_lines")).select(
        "key", "value", F.lit(None).cast("bigint").alias("batch_id")
    )
    records = to_records(read_table(spark, data_dir, "topic_messages")).select("key", "value", "batch_id")
    b = F.col("batch_id")
    v = F.col("value").cast("bigint")
    in_batch = b.isNull() if bounds.last_cut is None else b.isNull() | (b <= F.lit(bounds.last_cut))
    active = [w for w in windows if w.active]
    per_key = lines.unionByName(records).groupBy("key").agg(
        F.sum(F.when(in_batch, v)).alias("batch_total"),
        F.sum(v).alias("merged_total"),
        *[F.sum(F.when(b.isNotNull() & w.predicate(b), v)).alias(f"view_{i}") for i, w in enumerate(active)],
    )
    naive = F.coalesce(F.col("batch_total"), F.lit(0))
    for i in range(len(active)):
        naive = naive + F.coalesce(F.col(f"view_{i}"), F.lit(0))
    return per_key.select(
        "key",
        "batch_total",
        "merged_total",
        naive.alias("naive_total"),
        (naive != F.col("merged_total")).alias("differs"),
    )


# The archive lines' place in time: before every micro-batch.
ARCHIVED = -(2**40)


def lookup_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lookup request, what the old store answered when asked against the serving merge at that time.

    The batch view held the archive and the records up to the last cut, a
    real-time view those since it was last emptied.  Both are differences of
    prefix sums per key, taken at two micro-batches for each request; requests
    for the same key and time share them.  Where nothing had contributed, the
    answer is null.
    """
    cycles = signal_cycles(read_table(spark, data_dir, "batch_signals"))
    requests = read_table(spark, data_dir, "lookup_requests")
    asked = requests.select("request_id", micro_batch_id(F.col("asked_ts")).alias("batch_id")).join(split_requests(requests), "request_id")
    s = F.col("epoch")
    number = F.when(F.col("view") == BATCH_VIEW, s)
    for view in REAL_TIME_VIEWS:
        number = number.when(F.col("view") == view.name, since_epoch(s, view))
    cuts = cycles.select(F.col("cycle").alias("number"), (F.col("cut_batch_id") + 1).alias("after"))
    asked = tag_epochs(asked, cycles).withColumn("number", number).join(cuts, "number", "left")
    asked = asked.withColumn("after", F.coalesce("after", F.lit(ARCHIVED + 1)))

    value, one, none = F.col("value").cast("bigint"), F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    lines = accepted_lines(read_table(spark, data_dir, "archive_lines")).select(
        "key", F.lit(ARCHIVED).alias("batch_id"), none.alias("total"), none.alias("n"), value.alias("line_total"), one.alias("line_n")
    )
    records = to_records(read_table(spark, data_dir, "topic_messages")).select(
        "key", "batch_id", value.alias("total"), one.alias("n"), none.alias("line_total"), none.alias("line_n")
    )
    points = asked.where("key is not null").select("key", F.explode(F.array("batch_id", "after")).alias("before"))
    sums = sums_before(lines.unionByName(records), points, ["total", "n", "line_total", "line_n"])
    then = sums.select("key", F.col("before").alias("batch_id"), F.struct("total", "n", "line_total", "line_n").alias("then"))
    cut = sums.select("key", F.col("before").alias("after"), F.struct("total", "n", "line_total", "line_n").alias("cut"))

    def with_lines(at: str):
        return F.when(F.col(f"{at}.n") + F.col(f"{at}.line_n") > 0, F.col(f"{at}.total") + F.col(f"{at}.line_total"))

    since = F.when(F.col("then.n") > F.col("cut.n"), F.col("then.total") - F.col("cut.total"))
    old = F.when(F.col("view") == BATCH_VIEW, with_lines("cut")).when(F.col("view").isin([v.name for v in REAL_TIME_VIEWS]), since)
    answered = asked.join(then, ["key", "batch_id"], "left").join(cut, ["key", "after"], "left")
    answered = answered.select("request_id", old.alias("old_answer"), with_lines("then").alias("merged_answer"))
    return answered.withColumn("differs", ~F.col("old_answer").eqNullSafe(F.col("merged_answer")))
