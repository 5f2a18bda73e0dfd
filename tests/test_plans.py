"""Physical plans: filters and column pruning reach the scan, no Python runs per row,
and the views of one report share one shuffle."""

import contextlib
import io

from tallyweave.plans.archive import archive_duplicate_dirs
from tallyweave.plans.messages import batch_sum_by_key
from tallyweave.plans.views import speed_view_rotation, view_prefix_scan


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_sum_plan_pushes_filters_and_prunes_columns(spark, data_root):
    plan = plan_text(batch_sum_by_key(spark, f"{data_root}/sf0.001"))
    assert "In(topic, [page_hits,sensor_ticks,word_tally])" in plan.split("PushedFilters")[1]
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,key:string,value:string>" in plan
    assert "partial_sum" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_rotation_views_share_one_shuffle_on_key(spark, data_root):
    plan = plan_text(speed_view_rotation(spark, f"{data_root}/sf0.001"))
    # one exchange removes repeated deliveries, one groups by key for every view at once
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Generate inline" in plan


def test_prefix_scan_reaches_the_file(spark, data_root):
    plan = plan_text(view_prefix_scan(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(redis_key,RTView1::)" in plan


def test_duplicate_directories_use_hash_aggregates_only(spark, data_root):
    plan = plan_text(archive_duplicate_dirs(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reads_after_a_cut_prune_older_folders(spark, scratch):
    from tallyweave.operators.records import to_records
    from tallyweave.sources.workspace import Workspace
    from tallyweave.streaming.ingest import IngestStream, read_deltas
    from tests.builders import messages

    ws = Workspace(scratch)
    ingest = IngestStream(ws)
    for spark_batch, batch in enumerate((1, 4, 9)):
        ingest.write_micro_batch(to_records(messages(spark, [("word_tally", 0, batch, batch, "k", "1")])), spark_batch)
    after = read_deltas(spark, ws, 4)
    plan = plan_text(after)
    assert "PartitionFilters: [isnotnull(through_batch" in plan and "(through_batch#" in plan
    assert [r["batch_id"] for r in after.collect()] == [9]
