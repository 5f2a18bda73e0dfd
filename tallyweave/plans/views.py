"""Reports of the views and of the store's shared key space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.model import BATCH_VIEW, REAL_TIME_VIEWS
from tallyweave.operators.archive import MASTER_ZONE, accepted_lines
from tallyweave.operators.records import to_records
from tallyweave.operators.signals import cuts_of, cycle_bounds, signal_cycles
from tallyweave.operators.store import (
    import_store_dump,
    lookup,
    namespaced,
    quarantined_entries,
    requested_keys,
    restrict_to_keys,
    view_entries,
)
from tallyweave.operators.views import rotation_windows, sum_views, with_active_flags
from tallyweave.sources.tables import read_table
from tallyweave.sources.workspace import Workspace

# The 100th signal micro-batch is the reset point of the reset report.
RESET_CYCLE = 100


def _records(spark: SparkSession, data_dir: str, batch_ids: bool = True) -> DataFrame:
    return to_records(read_table(spark, data_dir, "topic_messages"), batch_ids=batch_ids)


def speed_view_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record fed to both real-time views, with no resets: identical totals per view."""
    return sum_views(_records(spark, data_dir, batch_ids=False), [(v.name, F.lit(True)) for v in REAL_TIME_VIEWS])


def speed_view_reset(spark: SparkSession, data_dir: str, reset_cycle: int = RESET_CYCLE) -> DataFrame:
    """RTView1 emptied after the ``reset_cycle``-th signal micro-batch; RTView2 never emptied."""
    cycles = signal_cycles(read_table(spark, data_dir, "batch_signals"))
    cut = cuts_of(cycles, [reset_cycle]).get(reset_cycle)
    after_reset = F.lit(True) if cut is None else F.col("batch_id") > F.lit(cut)
    first, second = REAL_TIME_VIEWS
    return sum_views(_records(spark, data_dir), [(first.name, after_reset), (second.name, F.lit(True))])


def speed_view_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both real-time views after all signals under the staggered rotation, with active flags."""
    cycles = signal_cycles(read_table(spark, data_dir, "batch_signals"))
    windows = rotation_windows(cycles, cycle_bounds(cycles))
    rows = sum_views(_records(spark, data_dir), [(w.view, w.predicate(F.col("batch_id"))) for w in windows])
    return with_active_flags(rows, windows)


def _namespace_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = accepted_lines(read_table(spark, data_dir, "archive_lines"), [MASTER_ZONE]).select(
        "key", "value", F.lit(True).alias("from_archive")
    )
    records = _records(spark, data_dir, batch_ids=False).select("key", "value", F.lit(False).alias("from_archive"))
    return lines.unionByName(records)


def _namespace_views() -> list[tuple[str, F.Column]]:
    archive = F.col("from_archive")
    return [(BATCH_VIEW, archive)] + [(v.name, ~archive) for v in REAL_TIME_VIEWS]


def view_key_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch view (master archive) and both real-time views (all records) in one key space."""
    return namespaced(sum_views(_namespace_contributions(spark, data_dir), _namespace_views()))


def view_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every '<view>::<key>' read in one job; absent keys give null.

    Only requested keys are summed: a semi join drops every other contribution
    before the totals are shuffled.
    """
    requests = read_table(spark, data_dir, "lookup_requests")
    contributions = restrict_to_keys(_namespace_contributions(spark, data_dir), requested_keys(requests))
    views = sum_views(contributions, _namespace_views())
    return lookup(requests, views)


def view_prefix_scan(spark: SparkSession, data_dir: str, view: str = "RTView1") -> DataFrame:
    """Every store entry of one view, selected by its exact '<view>::' prefix."""
    return view_entries(read_table(spark, data_dir, "store_dump"), view)


def store_dump_import(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """View rows and active markers from a dump of the old store.

    Entries that are not view totals (foreign prefixes, non-integer values) are
    written with their reason to ``quarantine_dir`` (by default a fresh folder
    under the checkpoint folder); foreign entries get no view row.
    """
    dump = read_table(spark, data_dir, "store_dump")
    quarantined_entries(dump).write.mode("overwrite").parquet(
        quarantine_dir or Workspace.fresh(spark, "store_import").path("quarantine")
    )
    return import_store_dump(dump)
