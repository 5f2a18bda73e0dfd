"""Every report of the library by name: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweave.plans.archive import (
    archive_duplicate_dirs,
    archive_repair,
    archive_sum_by_key,
    master_scan,
    text_archive_key_loss,
    tuple_text_export,
    tuple_text_import,
)
from tallyweave.plans.audits import batch_overflow_audit, layer_consistency_check, lookup_answer_audit
from tallyweave.plans.batch_layer import batch_layer_cycle, batch_view_publish, landing_promote, serving_as_of
from tallyweave.plans.compaction import master_compaction
from tallyweave.plans.cycles import cycle_log_from_signals, cycle_promotion_stats, view_state_timeline
from tallyweave.plans.launches import app_entry_args
from tallyweave.plans.messages import (
    batch_sum_by_key,
    filter_nonempty_key,
    hot_keys,
    key_variant_totals,
    late_arrival_profile,
    parse_value_default,
    signal_epoch_tag,
)
from tallyweave.plans.views import (
    speed_view_fanout,
    speed_view_reset,
    speed_view_rotation,
    store_dump_import,
    view_key_namespace,
    view_lookup,
    view_prefix_scan,
)
from tallyweave.plans.view_changes import batch_view_changes
from tallyweave.streaming.app import live_signal_cycles
from tallyweave.streaming.backfill import outage_backfill
from tallyweave.streaming.hourly import hourly_event_totals, live_heavy_hitters
from tallyweave.streaming.jobs import kv_stream_source, landing_append, micro_batch_deltas, speed_running_sum
from tallyweave.streaming.quarantine import ingest_quarantine
from tallyweave.streaming.replay import layered_app, restart_resume, serving_merge, speed_layer_job, store_export

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    f.__name__: f
    for f in (
        filter_nonempty_key, parse_value_default, kv_stream_source, landing_append, micro_batch_deltas,
        speed_running_sum, batch_sum_by_key, signal_epoch_tag, cycle_log_from_signals, cycle_promotion_stats,
        view_state_timeline, speed_view_fanout, speed_view_reset, speed_view_rotation, speed_layer_job,
        restart_resume, landing_promote, batch_view_publish, batch_layer_cycle, layered_app, serving_merge, master_scan,
        tuple_text_import, tuple_text_export, archive_sum_by_key, archive_duplicate_dirs, text_archive_key_loss,
        batch_overflow_audit, layer_consistency_check, app_entry_args, store_dump_import, view_prefix_scan,
        view_key_namespace, view_lookup, store_export, late_arrival_profile, hot_keys,
        live_signal_cycles, lookup_answer_audit, outage_backfill, archive_repair, key_variant_totals, serving_as_of,
        ingest_quarantine, batch_view_changes, hourly_event_totals, live_heavy_hitters,
        master_compaction,
    )
}
