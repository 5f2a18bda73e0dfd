"""The '(key,value)' text archive: reading, parsing, writing and auditing it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.parsing import STRICT_INTEGER_PATTERN, archive_fields, archive_key, archive_value, strict_int, tuple_line
from tallyweave.operators.sizing import broadcast_if_small
from tallyweave.sources.workspace import context_checkpoint_dir

MASTER_ZONE = "raw"
LANDING_ZONE = "new"
LINE_LOCATION = ["zone", "dir_name", "file_name", "line_no"]


def master_lines(archive: DataFrame) -> DataFrame:
    """Lines of the master dataset (zone 'raw'), unparsed; landed lines are left out."""
    return archive.where(F.col("zone") == MASTER_ZONE).select("dir_name", "file_name", "line_no", "line")


def parse_lines(archive: DataFrame) -> DataFrame:
    """Every line with its parse: key and value, or ``rejected`` with both null."""
    fields = archive_fields(F.col("line"))
    parsed = archive.select(
        *LINE_LOCATION, "line", archive_key(fields).alias("key"), archive_value(fields).alias("value")
    )
    return parsed.withColumn("rejected", F.col("value").isNull())


def _read_lines(archive: DataFrame, keep: Iterable[str]) -> DataFrame:
    """``key, value`` and the columns ``keep`` of every line; a line that does not parse has no value.

    A line is split below a generator and its value read inside it, so that neither
    is worked out again for a filter on the value.
    """
    split = archive.select(archive_fields(F.col("line")).alias("line_fields"), *keep)
    value = F.when(F.size("line_fields") == 2, strict_int(F.get("line_fields", 1)))
    return split.select(F.inline(F.array(F.struct(F.get("line_fields", 0).alias("key"), value.alias("value")))), *keep)


def accepted_lines(archive: DataFrame, zones: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """``key, value`` and the columns ``keep`` of every line that parses, in the given zones (all by default)."""
    if zones is not None:
        archive = archive.where(F.col("zone").isin(list(zones)))
    return _read_lines(archive, keep).where(F.col("value").isNotNull())


def rejected_lines(archive: DataFrame) -> DataFrame:
    """Lines that do not parse, with their location, for quarantine."""
    columns = [*LINE_LOCATION, "line"]
    return _read_lines(archive, columns).where(F.col("value").isNull()).select(*columns)


def export_lines(records: DataFrame) -> DataFrame:
    """One '(key,value)' line per record, keys written as they are."""
    return records.select("topic", "partition", "offset", tuple_line(F.col("key"), F.col("value")).alias("line"))


def write_text_archive(lines: DataFrame, path: str) -> None:
    """Write the lines as text part files, replacing what was at ``path``."""
    lines.select("line").write.mode("overwrite").text(path)


def key_loss(keys: DataFrame) -> DataFrame:
    """Keys that the text archive cannot carry intact.

    Each key is written as '(key,1)' and read back.  ``split``: the key holds a
    line break, so the line falls apart.  ``rejected``: the line no longer has
    exactly two fields.  ``changed``: it reloads under another key.  Keys that
    survive get no row.

    Only a key holding a parenthesis, a comma or a line break can fail, so a
    cheap character test selects the candidates first (it may run before the
    keys are de-duplicated) and the full reload runs on those alone.
    """
    key = F.col("key")
    fields = archive_fields(tuple_line(key, F.lit(1)))
    reloaded = archive_key(fields)
    breaks = (F.instr(key, "\n") > 0) | (F.instr(key, "\r") > 0)
    outcome = (
        F.when(breaks, F.lit("split"))
        .when(reloaded.isNull(), F.lit("rejected"))
        .when(reloaded != key, F.lit("changed"))
    )
    at_risk = F.length(F.translate(key, "(),\n\r", "")) < F.length(key)
    return (
        keys.where(at_risk)
        .select("key", outcome.alias("outcome"), reloaded.alias("reloaded"))
        .where(F.col("outcome").isNotNull())
        .select("key", "outcome", F.when(F.col("outcome") == "changed", F.col("reloaded")).alias("roundtrip_key"))
    )


def duplicate_directories(archive: DataFrame) -> DataFrame:
    """Directories whose content repeats a directory with a smaller name.

    A directory's content is the multiset of (file_name, line_no, line).  Each
    directory first gets an order-independent fingerprint (row count and sums
    of two independent row hashes) from one aggregation.  Within a fingerprint
    group the directory with the smallest numeric name leads, and every other
    member is checked row by row against its leader only, so the answer is
    exact and no group is expanded into all its pairs.

    The fingerprint table has one row per directory (directories are written per
    micro-batch, so it grows with time); it is checkpointed to the shared
    checkpoint folder so the archive is scanned once for fingerprints and once
    for the row check, which reads leaders and members in the same pass.
    """
    row_hash = F.xxhash64("file_name", "line_no", "line")
    alt_hash = F.hash("line", "file_name", "line_no").cast("bigint")
    mask = F.lit(0xFFFFFFFF)
    signature = ["line_rows", "h_lo", "h_hi", "h_alt"]
    dirs = (
        archive.groupBy("zone", "dir_name")
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.sum(row_hash.bitwiseAND(mask)).alias("h_lo"),
            F.sum(F.shiftrightunsigned(row_hash, 32)).alias("h_hi"),
            F.sum(alt_hash.bitwiseAND(mask)).alias("h_alt"),
        )
        .withColumn("dir_order", F.col("dir_name").try_cast("bigint"))
        .where(F.col("dir_order").isNotNull())
    )
    context_checkpoint_dir(archive.sparkSession)
    dirs = dirs.checkpoint()
    # The smallest name is an aggregate, so a group of any size is never ordered; only equal numbers are.
    placed = dirs.join(dirs.groupBy(*signature).agg(F.min("dir_order").alias("lead_order")), signature)
    equal_names = Window.partitionBy(*signature, "dir_order").orderBy("dir_name", "zone")
    leads = placed.where(F.col("dir_order") == F.col("lead_order")).withColumn("place", F.row_number().over(equal_names))
    leads = leads.where("place = 1").select(*signature, F.col("zone").alias("lead_zone"), F.col("dir_name").alias("lead_dir"))
    candidates = placed.where(F.col("dir_order") > F.col("lead_order")).join(leads, signature).select(
        "zone", "dir_name", "line_rows", "lead_zone", "lead_dir"
    )
    n_candidates = candidates.count()

    roles = candidates.select("zone", "dir_name", "lead_zone", "lead_dir").unionByName(
        candidates.select(
            F.col("lead_zone").alias("zone"), F.col("lead_dir").alias("dir_name"), "lead_zone", "lead_dir"
        ).distinct()
    )
    content = ["file_name", "line_no", "line"]
    counted = (
        archive.join(broadcast_if_small(roles, 2 * n_candidates), ["zone", "dir_name"])
        .groupBy("lead_zone", "lead_dir", "zone", "dir_name", *content)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    is_lead = (F.col("zone") == F.col("lead_zone")) & (F.col("dir_name") == F.col("lead_dir"))
    lead_rows = counted.where(is_lead).select("lead_zone", "lead_dir", *content, F.col("n").alias("n_lead"))
    confirmed = (
        counted.where(~is_lead)
        .join(lead_rows, ["lead_zone", "lead_dir", *content], "left")
        .groupBy("zone", "dir_name")
        .agg(F.bool_and(F.coalesce(F.col("n_lead") == F.col("n"), F.lit(False))).alias("same"))
        .where("same")
    )
    return confirmed.join(candidates, ["zone", "dir_name"]).select(
        "zone", "dir_name", F.col("lead_dir").alias("copy_of"), "line_rows"
    )


# Two real-time views that archived one micro-batch wrote it within this many milliseconds.
COPY_SPAN_MS = 5000


def copied_directories(archive: DataFrame, span: int = COPY_SPAN_MS) -> DataFrame:
    """``zone, dir_name`` of directories that repeat one written less than ``span`` milliseconds before.

    Directories are alike when their files, line numbers and lines are; sums of
    SHA-256 pieces over the lines, with their number, tell that without ordering
    them.  Names are write times.  Alike directories are grouped by time steps of
    ``span``: an earlier one within reach lies in the same step or is the last
    of the step before, so a group is never ordered or paired, however large.
    """
    digest = F.sha2(F.to_json(F.struct("file_name", "line_no", "line")), 256)
    pieces = [F.sum(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")).alias(f"d{i}") for i in range(4)]
    content = ["n", *[f"d{i}" for i in range(4)]]
    dirs = archive.groupBy("zone", "dir_name").agg(F.count(F.lit(1)).alias("n"), *pieces)
    at = F.when(F.col("dir_name").rlike(STRICT_INTEGER_PATTERN), F.col("dir_name").try_cast("bigint"))
    dirs = dirs.withColumn("at", at).where("at is not null").withColumn("step", F.floor(F.col("at") / F.lit(span)))
    steps = dirs.groupBy(*content, "step").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = steps.select(*content, (F.col("step") + 1).alias("step"), F.col("last").alias("last_before"))
    near = steps.select(*content, "step", "first").join(before, [*content, "step"], "left")
    repeats = (F.col("first") < F.col("at")) | (F.col("at") - F.col("last_before") < span)
    return dirs.join(near, [*content, "step"]).where(repeats).select("zone", "dir_name")


def mark_copies(archive: DataFrame, span: int = COPY_SPAN_MS) -> DataFrame:
    """Every archive line with ``copied``: whether it lies in a repeated directory."""
    copies = copied_directories(archive, span).withColumn("copied", F.lit(True))
    marked = archive.join(copies, ["zone", "dir_name"], "left")
    return marked.select(*archive.columns, F.coalesce("copied", F.lit(False)).alias("copied"))
