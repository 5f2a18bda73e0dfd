"""Exact de-duplication by a stateful stream over document digests.

Digests arrive as a stream.  Its state, kept on disk by RocksDB and never
expired, holds for every digest the number of texts seen, the largest
identifier and the locator (file and row) of that document's content.  Digests
met more than once are hits: their full texts are read again and compared, so
two different texts never count as equal, whatever the digest.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyweave.llm.text import as_files, scratch_folder, stored, text_of, with_locator
from tallyweave.llm.workers import ship_package

# State on disk, without room set aside for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased, in Arrow batches; null counts as empty."""
    return arrow_udf(lambda texts: pc.ascii_lower(texts), "string")(text_of(text))


def digest_groups(digests: DataFrame, folder: str, bytes_per_trigger: int = 64 * 2**30) -> DataFrame:
    """Per digest: ``group_size`` and ``keeper``, the largest (id, locator).

    ``digests`` holds ``digest, id, locator``.  They are appended to
    ``folder/arrivals`` and streamed from there; the state lies in
    ``folder/state``.  A later call with the same folder adds its documents to
    those already known, and an interrupted one resumes where it stopped.
    """
    spark = digests.sparkSession
    digests.write.mode("append").parquet(f"{folder}/arrivals")
    arrivals = (
        spark.readStream.schema(digests.schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(f"{folder}/arrivals")
    )
    state = arrivals.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(F.struct("id", "locator")).alias("keeper")
    )

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # A digest is published again whenever it grows, so its largest row is the current one.
    changes = spark.read.schema(state.schema).parquet(f"{folder}/groups")
    return changes.groupBy("digest").agg(F.max(F.struct("group_size", "keeper")).alias("now")).select("digest", "now.*")


def find_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """One row per document: ``locator``, key, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when they are identical after lower-casing A-Z.  Of equal
    texts the row with the largest key stays, and of rows repeating that key the
    last in the stored files.  Null text counts as empty, a null key as smaller
    than any other; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession.sparkContext)
    located = with_locator(docs)
    content, row = normalised(F.col("document")[text]), F.struct(F.col("document")[key].alias("id"), "locator")
    folder = scratch_folder(docs.sparkSession, "exact-dedup")
    known = located.select(digest(content).alias("digest"), row.alias("row")).select("digest", "row.*")
    groups = digest_groups(known, folder)
    known = docs.sparkSession.read.schema(known.schema).parquet(f"{folder}/arrivals")

    # The hits' bytes: copies of one text meet in a partial aggregate before they are exchanged.
    hits = groups.where("group_size > 1").select("digest")
    texts = located.select(digest(content).alias("digest"), content.alias("content"), row.alias("row"))
    different = (
        texts.select("digest", "content").join(hits, "digest", "left_semi")
        .groupBy("content").agg(F.first("digest").alias("digest"))
        .groupBy("digest").count().where("count > 1").select("digest")
    )
    different = stored(different, "digest-collisions")

    def rows(members: DataFrame) -> DataFrame:
        return members.select(
            "locator",
            F.col("id").alias(key),
            "digest",
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
        )

    if different.isEmpty():
        return rows(known.join(groups, "digest"))
    # Equal digests of different texts: these documents are grouped by the text itself.
    apart = texts.join(different, "digest", "left_semi")
    by_text = apart.groupBy("content").agg(F.count("*").alias("group_size"), F.max("row").alias("keeper"))
    apart = apart.join(by_text, "content").select("row.*", "digest", "group_size", "keeper")
    return rows(known.join(groups, "digest").join(different, "digest", "left_anti")).unionByName(rows(apart))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with their own columns, that stay when equal texts are reduced to one."""
    docs = as_files(docs)
    located = with_locator(docs)
    dropped = find_copies(docs, key, text).where(~F.col("kept")).select("locator")
    return located.join(dropped, "locator", "left_anti").select("document.*")
