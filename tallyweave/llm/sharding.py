"""Stable sharding of documents by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no ring
table is kept, and appending a shard moves only the keys that the new shard
takes, one in ``shards + 1`` of them.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.text import text_of

# Multiplier of the 64-bit linear congruential generator that draws a key's jumps.
MULTIPLIER = 2862933555777941757


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key of any type; null keys share one shard.

    The generator's unsigned 64-bit state is kept as a decimal, whose product
    cannot overflow.  A key makes about ln(shards) jumps, so a short loop serves
    nearly all rows and only the rest pay for one over every shard.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    two_64 = F.lit(Decimal(2**64))
    hashed = F.xxhash64(key).cast("decimal(20,0)")

    def step(state: Column, _: Column) -> Column:
        drawn = ((state["draw"] * F.lit(MULTIPLIER).cast("decimal(19,0)") + 1) % two_64).cast("decimal(20,0)")
        top_bits = F.floor(drawn / F.lit(2**33)).cast("double")
        landed = F.floor((state["next"] + 1) * (F.lit(float(2**31)) / (top_bits + 1))).cast("long")
        moved = F.struct(drawn.alias("draw"), state["next"].alias("shard"), landed.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def run(state: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, step)

    start = F.struct(
        F.when(hashed < 0, hashed + two_64).otherwise(hashed).cast("decimal(20,0)").alias("draw"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )
    short = min(shards, 8 + 2 * math.ceil(math.log(shards) if shards > 1 else 1))
    few = run(start, short)
    if short == shards:
        return few["shard"].cast("int")
    return F.when(few["next"] >= shards, few["shard"]).otherwise(run(start, shards)["shard"]).cast("int")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row per document: key, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one, ``grown_shard`` the shard once
    one more is appended.  ``slot`` numbers a shard's documents from 0 without
    gaps.  Slots are counted within pieces of the input, whose sizes are then
    summed up, so neither a shard nor a repeated key has to fit in one task.

    Null text counts as empty, null keys share a shard, repeated rows each get a
    slot of their own; an empty table gives an empty result.
    """
    content = text_of(docs[text])
    placed = docs.select(
        docs[key],
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        jump_shard(docs[key], shards).alias("shard"),
        jump_shard(docs[key], shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("piece"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()  # pieces and rows must not change between the count and the numbering
    pieces = placed.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("shard", "piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "piece").orderBy("row")
    return placed.join(offsets, ["shard", "piece"]).select(
        key,
        "size",
        "text_crc32",
        "shard",
        (F.col("offset") + F.row_number().over(within) - 1).cast("long").alias("slot"),
        "grown_shard",
    )


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id") -> None:
    """Write the documents with all their columns to ``folder/shard=N/``; the folder must not exist."""
    docs.withColumn("shard", jump_shard(docs[key], shards)).write.partitionBy("shard").parquet(folder)
