"""Hard negatives: for each anchor, rows of other labels that score nearly as high as its positives.

Both searches are threshold joins of a block of anchors with all rows.  The
dimensions are taken in order of weight.  Those of the tail whose norms cannot
carry a pair to its threshold are left out of the index: a pair is scored on the
others first, and the tail is added only for pairs that it could still bring
there.  A search begins with a high threshold, estimated on a bounded sample, and
lowers it for the windows that have not filled; a worker raises its own threshold
once it holds enough rows for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.text import scratch_folder
from tallyweave.llm.vectors import is_finite, matrix
from tallyweave.llm.workers import ship_package

# Anchors searched for at a time, rows scored at a time, and rows that thresholds are estimated on.
ANCHORS, ROWS, SAMPLE = 8192, 1024, 1024
# A first threshold is the sample's best score, the next its 16th best, the last the window's own end.
SAMPLE_RANKS = (1, 16)
# Doubles hold products exactly up to here.
EXACT = 2.0**53
FOUND = "anchor long, slot long, other long, score long"


@dataclass
class Search:
    """Windows of scores to fill: row ``a`` of ``low`` and ``high`` holds those of anchor ``a``.

    Slots without a window have ``low > high``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    size: int

    def eligible(self, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        same = self.labels[:, None] == labels
        return same & (self.ids[:, None] != ids) if self.same_label else ~same


def whole(vectors: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """Components as whole numbers: ``floor(scale * x)``."""
    return np.floor(scale * matrix(vectors, width))


def _indexed(search: Search, sample: np.ndarray) -> tuple[np.ndarray, int]:
    """Dimensions by falling weight, and how many to index so that the rest seldom decides."""
    order = np.argsort(-(sample**2).sum(0), kind="stable")
    bounds = np.where(search.low <= search.high, search.low, np.inf).min(1)
    bounds = bounds[np.isfinite(bounds)]
    usual = np.median(bounds) if len(bounds) else 0.0
    for n in range(0, len(order), 8):
        tails = [np.linalg.norm(x[:, order[n:]], axis=1).mean() for x in (search.vectors, sample)]
        if tails[0] * tails[1] <= usual / 2:
            return order, n
    return order, len(order)


def _scores(anchors: np.ndarray, rows: np.ndarray, indexed: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that score ``least`` of their anchor or more: anchor, row, score."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] >= EXACT:
        exact = anchors.astype(np.int64) @ rows.astype(np.int64).T
        a, r = np.nonzero(exact >= least[:, None])
        return a, r, exact[a, r]
    head = anchors[:, :indexed] @ rows[:, :indexed].T
    tails = [np.linalg.norm(x[:, indexed:], axis=1) * (1 + 1e-9) for x in (anchors, rows)]
    a, r = np.nonzero(head + np.outer(*tails) >= least[:, None])
    scores = head[a, r] + np.einsum("ij,ij->i", anchors[a, indexed:], rows[r, indexed:])
    enough = scores >= least[a]
    return a[enough], r[enough], scores[enough].astype(np.int64)


def _best(found: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` of each window: rows ``anchor, slot, other, score`` by falling score, then id."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    new = np.concatenate([[True], (found[:2, 1:] != found[:2, :-1]).any(0)])[: found.shape[1]]
    rank = np.arange(found.shape[1]) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return found[:, rank < size]


def _filler(search: Search, scale: int, order: np.ndarray, indexed: int):
    """Finds each window's best rows among those of a task."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low = search.vectors[:, order], search.low.copy()
        best = np.zeros((4, 0), np.int64)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            labels = np.array(batch.column("label").to_pylist(), search.labels.dtype)
            rows = whole(batch.column("vector"), scale, len(order))[:, : len(order)][:, order]
            for start in range(0, len(ids), ROWS):
                part = slice(start, start + ROWS)
                least = np.where(low <= search.high, low, np.inf).min(1)
                a, r, scores = _scores(anchors, rows[part], indexed, least)
                same = search.labels[a] == labels[part][r]
                fits = same & (search.ids[a] != ids[part][r]) if search.same_label else ~same
                a, r, scores = a[fits], r[fits], scores[fits]
                within = (low[a] <= scores[:, None]) & (scores[:, None] <= search.high[a])
                pair, slot = np.nonzero(within)
                if len(pair):
                    new = np.stack([a[pair], slot, ids[part][r[pair]], scores[pair]])
                    best = _best(np.concatenate([best, new], 1), search.size)
                    # The last of a full window is the worker's own threshold; ties with it may still win by id.
                    full = best[:, search.size - 1 :]
                    full = full[:, (full[:2] == best[:2, : full.shape[1]]).all(0)]
                    low[full[0], full[1]] = full[3]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], names=["anchor", "slot", "other", "score"])

    return fill


def _thresholds(search: Search, sample: pa.Table, scale: int) -> Iterator[np.ndarray]:
    """Falling lower ends of the windows."""
    if sample.num_rows:
        ids, labels = sample.column("id").to_numpy(), np.array(sample.column("label").to_pylist(), search.labels.dtype)
        width = search.vectors.shape[1]
        scores = search.vectors @ whole(sample.column("vector"), scale, width)[:, :width].T
        scores[~search.eligible(ids, labels)] = -np.inf
        for rank in SAMPLE_RANKS:
            low = np.empty_like(search.low)
            for slot in range(low.shape[1]):
                inside = np.where(scores <= search.high[:, slot, None], scores, -np.inf)
                low[:, slot] = -np.partition(-inside, min(rank, inside.shape[1]) - 1, axis=1)[:, min(rank, inside.shape[1]) - 1]
            yield np.maximum(low, search.low)
    yield search.low


def _fill_windows(rows: DataFrame, search: Search, sample: pa.Table, scale: int, folder: str) -> DataFrame:
    """Each window's first ``size`` rows: ``anchor, slot, other, score, rank``; ``anchor`` is the number in the block."""
    spark = rows.sparkSession
    order, indexed = _indexed(search, whole(sample.column("vector"), scale, search.vectors.shape[1])[:, : search.vectors.shape[1]])
    open_windows = search.low <= search.high
    in_order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "other")
    for turn, low in enumerate(_thresholds(search, sample, scale)):
        now = replace(search, low=np.where(open_windows, low, np.inf))
        found = rows.mapInArrow(_filler(now, scale, order, indexed), FOUND)
        best = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= search.size)
        best.write.parquet(f"{folder}/turn={turn}")
        counts = spark.read.parquet(f"{folder}/turn={turn}").groupBy("anchor", "slot").count().toArrow()
        full = counts.filter(pc.equal(counts.column("count"), search.size))
        open_windows[full.column("anchor").to_numpy(), full.column("slot").to_numpy()] = False
        open_windows &= low > search.low
        if not open_windows.any():
            break
    # A later turn has found all that an earlier one found for the window, and more.
    turns = spark.read.parquet(folder)
    last = turns.groupBy("anchor", "slot").agg(F.max("turn").alias("turn"))
    return turns.join(last, ["anchor", "slot", "turn"]).drop("turn")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components are taken as
    ``floor(scale * x)``; higher ones come first, ties by key.  An anchor's
    positives are its first ``positives`` other rows of the same label.  For each,
    the first ``negatives`` rows of other labels are returned whose scores lie
    between the percentages ``window`` of the positive's score.

    Rows take no part whose key, label or vector is null or whose vector holds a
    null or non-finite component; a shorter vector counts as filled up with
    zeros.  Rows repeating a key count each; an anchor is none of its own
    positives.  Scores must fit 64 bits.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    ship_package(spark.sparkContext)
    named = rows.select(rows[key].cast("long").alias("id"), rows[label].alias("label"), rows[vector].alias("vector"), is_anchor.alias("anchor"))
    named = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    plain = named.select("id", "label", "vector")
    anchors = named.where("anchor").select("id", "label", "vector")
    sample = plain.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    folder = scratch_folder(spark, "hard-negatives")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{folder}/pairs")

    blocks = -(-anchors.count() // ANCHORS)
    widest = rows.select(F.max(F.size(rows[vector]))).first()[0] if blocks else 0
    for block in range(blocks):
        ours = anchors.where(F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)) == block).toArrow()
        if not ours.num_rows:
            continue
        ids, vectors = ours.column("id").to_numpy(), whole(ours.column("vector"), scale, widest)
        kind = "U" if pa.types.is_string(ours.schema.field("label").type) else None
        labels = np.array(ours.column("label").to_pylist(), kind and object)
        all_scores = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
        search = Search(ids, labels, vectors, *all_scores, True, positives)
        near = _fill_windows(plain, search, sample, scale, f"{folder}/positives-{block}").toArrow()
        anchor, rank = near.column("anchor").to_numpy(), near.column("rank").to_numpy() - 1
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        score = near.column("score").to_numpy()
        low[anchor, rank], high[anchor, rank] = -(-window[0] * score // 100), window[1] * score // 100
        search = Search(ids, labels, vectors, low, high, False, negatives)
        far = _fill_windows(plain, search, sample, scale, f"{folder}/negatives-{block}")
        names = pa.table({"anchor": np.arange(len(ids)), "anchor_id": ids})
        found = spark.createDataFrame(near.select(["anchor", "rank", "other", "score"]).rename_columns(["anchor", "slot", "positive_id", "positive_score"]))
        pairs = far.join(found.withColumn("slot", F.col("slot") - 1), ["anchor", "slot"]).join(spark.createDataFrame(names), "anchor")
        pairs = pairs.select("anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        pairs.write.mode("append").parquet(f"{folder}/pairs")
    return spark.read.schema(result).parquet(f"{folder}/pairs")
