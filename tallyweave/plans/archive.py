"""Reports over the '(key,value)' text archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.model import DATA_TOPICS
from tallyweave.operators.archive import (
    MASTER_ZONE,
    accepted_lines,
    duplicate_directories,
    export_lines,
    key_loss,
    mark_copies,
    master_lines,
    parse_lines,
    rejected_lines,
    write_text_archive,
)
from tallyweave.operators.records import has_key, subscribed, sum_by_key, to_records
from tallyweave.sources.tables import ARCHIVE_LINES, read_parquet_or_empty, read_table, table_path
from tallyweave.sources.workspace import Workspace, context_checkpoint_dir


EXPORT_MANIFEST = "topic string, partition int, offset bigint, line string"


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_or_empty(spark, table_path(data_dir, "archive_lines"), ARCHIVE_LINES)


def master_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master dataset's lines, unparsed; empty (not an error) when there is no archive."""
    return master_lines(_archive(spark, data_dir))


def tuple_text_import(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Every archive line with its key and value, or flagged ``rejected`` at its location.

    Rejected lines are also written, with their location, to ``rejects_dir``
    (by default a fresh folder under the checkpoint folder).
    """
    archive = _archive(spark, data_dir)
    rejects_dir = rejects_dir or Workspace.fresh(spark, "archive_import").rejects
    rejected_lines(archive).write.mode("overwrite").parquet(rejects_dir)
    return parse_lines(archive)


def tuple_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record as a '(key,value)' text line and return the lines with their message.

    The lines are computed once and kept as a Parquet manifest with their
    message identity (``out_dir/manifest``); the text part files
    (``out_dir/text``) are written from it, and the manifest is returned.
    ``out_dir`` defaults to a fresh folder under the session's checkpoint folder.
    """
    out_dir = out_dir or Workspace.fresh(spark, "text_export").output("lines")
    lines = export_lines(to_records(read_table(spark, data_dir, "topic_messages"), batch_ids=False))
    lines.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    manifest = spark.read.schema(EXPORT_MANIFEST).parquet(f"{out_dir}/manifest")
    write_text_archive(manifest, f"{out_dir}/text")
    return manifest


def archive_sum_by_key(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Batch view recomputed from the master text archive alone.

    Lines that do not parse are written to ``rejects_dir`` (by default a fresh
    folder under the checkpoint folder) and left out of the sums.
    """
    master = _archive(spark, data_dir).where(F.col("zone") == MASTER_ZONE)
    rejected_lines(master).write.mode("overwrite").parquet(
        rejects_dir or Workspace.fresh(spark, "archive_rejects").rejects
    )
    return sum_by_key(accepted_lines(master))


def archive_duplicate_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive directories that repeat the content of a directory with a smaller name."""
    return duplicate_directories(_archive(spark, data_dir))


def text_archive_key_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys that do not survive a write to and read from the text archive."""
    messages = subscribed(read_table(spark, data_dir, "topic_messages"), DATA_TOPICS)
    keys = messages.where(has_key(F.col("key"))).select("key").distinct()
    return key_loss(keys)


def archive_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the master without directories that both real-time views archived; show what the copies added.

    ``out_dir`` (by default a fresh folder under the checkpoint folder) gets the
    remaining lines of both zones as ``master`` and those of them that do not
    parse as ``rejects``; the archive itself stays as it is.  One row per key:
    its total with and without the copies, and the number of its copied lines.
    """
    root = out_dir or Workspace.fresh(spark, "archive_repair").root
    archive = _archive(spark, data_dir)
    context_checkpoint_dir(spark)
    marked = mark_copies(archive).checkpoint()
    repaired = marked.where(~F.col("copied")).select(archive.columns)
    repaired.write.mode("overwrite").parquet(f"{root}/master")
    rejected_lines(repaired).write.mode("overwrite").parquet(f"{root}/rejects")
    value = F.col("value").cast("bigint")
    return accepted_lines(marked, keep=["copied"]).groupBy("key").agg(
        F.sum(value).alias("archived_total"),
        F.coalesce(F.sum(F.when(~F.col("copied"), value)), F.lit(0)).alias("repaired_total"),
        F.count_if("copied").alias("copied_lines"),
    )
