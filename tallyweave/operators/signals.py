"""Completion signals: batch cycles, their cuts and the epochs they delimit.

A signal micro-batch holds at least one completion signal; several signals
in one micro-batch count once.  Cycle ``c`` is the c-th signal micro-batch and
its cut is that micro-batch's number.  The epoch of micro-batch ``b`` is the
number of cuts strictly below ``b``, so data sharing a micro-batch with a
signal belongs to the old epoch.

The cycle table has at most one row per micro-batch, so its size is bounded by
elapsed time (17,280 rows per day at 5 s), not by data volume.  Even so, no
task orders the whole history: cycles are numbered inside day-sized blocks of
micro-batch ids plus each block's offset, and neighbouring cycles are found by
an equi-join on the cycle number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.parsing import micro_batch_id
from tallyweave.model import DEFAULT_CLOCK, MicroBatchClock
from tallyweave.operators.sizing import broadcast_if_small
from tallyweave.sources.workspace import context_checkpoint_dir


# Micro-batch ids per numbering block: one day of 5-second micro-batches.
NUMBERING_BLOCK = 17_280


def number_in_order(df: DataFrame, column: str, name: str, block: int = NUMBERING_BLOCK) -> DataFrame:
    """Add ``name`` = 1, 2, ... in increasing order of the distinct values of ``column``.

    Rows are numbered within blocks of ``block`` consecutive values, each
    block's offset being the row count of the blocks before it; only the block
    sizes (one row per block) are ordered globally.
    """
    blocked = df.withColumn("_block", F.floor(F.col(column) / F.lit(block)))
    sizes = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy(column)
    # One row per block of a day's micro-batches: small for any history length.
    return (
        blocked.join(F.broadcast(offsets), "_block")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_block", "_offset")
    )


def signal_cycles(signals: DataFrame, clock: MicroBatchClock = DEFAULT_CLOCK) -> DataFrame:
    """One row per signal micro-batch: ``cycle, cut_batch_id, signal_rows, first_signal_ts``.

    Every signal row counts whatever its key or value.
    """
    per_batch = signals.groupBy(micro_batch_id(F.col("arrival_ts"), clock).alias("cut_batch_id")).agg(
        F.count(F.lit(1)).alias("signal_rows"),
        F.min("arrival_ts").alias("first_signal_ts"),
    )
    # Small (one row per signal micro-batch) and used several times per report, so it is kept in the shared
    # checkpoint folder, in at most one file per task slot.
    context_checkpoint_dir(signals.sparkSession)
    slots = signals.sparkSession.sparkContext.defaultParallelism
    numbered = number_in_order(per_batch, "cut_batch_id", "cycle")
    return numbered.select("cycle", "cut_batch_id", "signal_rows", "first_signal_ts").coalesce(slots).checkpoint()


def with_neighbour(cycles: DataFrame, step: int, column: str, alias: str, how: str = "inner") -> DataFrame:
    """Join each cycle to ``column`` of cycle ``cycle + step``, as ``alias``."""
    other = cycles.select((F.col("cycle") - F.lit(step)).alias("cycle"), F.col(column).alias(alias))
    return cycles.join(other, "cycle", how)


@dataclass(frozen=True)
class CycleBounds:
    """Number of cycles and the first and last cut (None without cycles)."""

    count: int
    first_cut: int | None
    last_cut: int | None


def cycle_bounds(cycles: DataFrame) -> CycleBounds:
    row = cycles.agg(
        F.count(F.lit(1)).alias("n"), F.min("cut_batch_id").alias("lo"), F.max("cut_batch_id").alias("hi")
    ).first()
    return CycleBounds(int(row["n"]), row["lo"], row["hi"])


def cycles_before(cycles: DataFrame, batch_id: int) -> int:
    """Number of cycles whose cut lies strictly before micro-batch ``batch_id``."""
    return cycles.where(F.col("cut_batch_id") < F.lit(batch_id)).count()


def cuts_of(cycles: DataFrame, numbers: list[int]) -> dict[int, int]:
    """Cut micro-batch of each requested cycle number."""
    wanted = sorted({n for n in numbers if n >= 1})
    if not wanted:
        return {}
    rows = cycles.where(F.col("cycle").isin(wanted)).select("cycle", "cut_batch_id").collect()
    return {int(r["cycle"]): int(r["cut_batch_id"]) for r in rows}


def epoch_calendar(cycles: DataFrame, after: int | None = None, upto: int | None = None) -> DataFrame:
    """``batch_id, epoch`` for every micro-batch after the first cut up to the last,
    optionally limited to ``after < batch_id <= upto``.

    Micro-batches in (cut_k, cut_k+1] have epoch k.  Those up to the first cut
    have epoch 0 and those after the last have the cycle count; callers add
    these two open ends, so the calendar stays bounded by the signals' span,
    or by the requested range.
    """
    spans = with_neighbour(cycles.select("cycle", "cut_batch_id"), 1, "cut_batch_id", "next_cut")
    start = F.col("cut_batch_id") + 1
    stop = F.col("next_cut")
    if after is not None:
        spans = spans.where(F.col("next_cut") > F.lit(after))
        start = F.greatest(start, F.lit(after + 1))
    if upto is not None:
        spans = spans.where(F.col("cut_batch_id") < F.lit(upto))
        stop = F.least(stop, F.lit(upto))
    return spans.select(F.explode(F.sequence(start, stop)).alias("batch_id"), F.col("cycle").alias("epoch"))


def tag_epochs(
    records: DataFrame,
    cycles: DataFrame,
    bounds: CycleBounds | None = None,
    after: int | None = None,
    upto: int | None = None,
) -> DataFrame:
    """Add ``epoch`` to rows with a ``batch_id`` by an equi-join on the calendar.

    When the rows are known to lie in ``after < batch_id <= upto`` (for
    example one promotion's range), only that part of the calendar is built.
    """
    bounds = bounds or cycle_bounds(cycles)
    if bounds.count == 0:
        return records.withColumn("epoch", F.lit(0).cast("bigint"))
    lo = bounds.first_cut if after is None else max(after, bounds.first_cut)
    hi = bounds.last_cut if upto is None else min(upto, bounds.last_cut)
    calendar = broadcast_if_small(epoch_calendar(cycles, after, upto), max(hi - lo, 0))
    b = F.col("batch_id")
    open_ends = F.when(b <= F.lit(bounds.first_cut), F.lit(0)).otherwise(F.lit(bounds.count))
    return (
        records.join(calendar, "batch_id", "left")
        .withColumn("epoch", F.coalesce(F.col("epoch"), open_ends).cast("bigint"))
    )
