"""Near-duplicate vectors by a dual traversal of cover trees.

The upper levels of the tree are shared: each label's vectors are dealt to their
nearest of a few centres, and a cell's covering radius is the largest distance of
its vectors.  Pairs of cells that lie too far apart for their radii are pruned;
the others are compared in blocks of bounded size, each on any worker.

There the tree goes on in nested levels of halving radii.  Two nodes whose balls
are too far apart are pruned, two whose balls lie within the threshold are linked
as wholes without looking at their vectors, and only the rest is split further.
So a group of copies costs little however large it is, and the links found are
exactly those at or above the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.components import connected_components
from tallyweave.llm.text import stored
from tallyweave.llm.vectors import is_finite, matrix
from tallyweave.llm.workers import ship_package

# Vectors compared with one another at a time, and the centres of all labels together.
BLOCK_ROWS, CENTRES = 4096, 2048
# Copies of one vector meet their result in so many places.
SALTS = 64
# Covering radii of the nested levels; at the last, every vector is its own node.
RADII = (2.0, 1.0, 0.5, 0.25, 0.125, 0.0625, 0.0)
# Pairs of nodes compared at a time.
PAIRS = 200_000
# Room for rounding where a bound decides.
MARGIN = 1e-6


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Distance of two unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * np.asarray(cosine), 0))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the number of its centre; centres are points, and within ``radius`` of theirs."""
    least, owner, open_points = 1 - radius**2 / 2 - 1e-12, np.zeros(len(points), np.int64), np.arange(len(points))
    while len(open_points):
        batch = open_points[:256]
        near = points[batch] @ points[batch].T >= least
        free, centres = np.ones(len(batch), bool), []
        for i in range(len(batch)):
            if free[i]:
                centres.append(i)
                free &= ~near[i]
                free[i] = False
        cosines = points[open_points] @ points[batch[centres]].T
        best = cosines.argmax(1)
        inside = cosines[np.arange(len(best)), best] >= least
        inside[centres], best[centres] = True, np.arange(len(centres))
        owner[open_points[inside]] = batch[centres][best[inside]]
        open_points = open_points[~inside]
    return owner


class CoverTree:
    """Unit vectors in an order in which every node of every level is a range.

    ``starts[l]`` holds where the nodes of level ``l`` begin, and the end; the
    first vector of a node is its centre, and ``radii[l]`` are the nodes' covering radii.
    """

    def __init__(self, points: np.ndarray):
        order, starts = np.arange(len(points)), np.array([0, len(points)])
        self.starts, self.radii = [], []
        for radius in RADII:
            if radius == 0:
                starts = np.arange(len(points) + 1)
            elif radius < 2:
                bounds = []
                for begin, end in zip(starts, starts[1:]):
                    bounds.append(begin)
                    if end - begin > 1:
                        members = order[begin:end]
                        owner = net(points[members], radius)
                        place = np.lexsort((owner != np.arange(len(owner)), owner))
                        order[begin:end], owner = members[place], owner[place]
                        bounds += (begin + 1 + np.flatnonzero(owner[1:] != owner[:-1])).tolist()
                starts = np.array([*bounds, len(points)])
            sizes = np.diff(starts)
            centres = np.repeat(order[starts[:-1]], sizes)
            away = distance(np.einsum("ij,ij->i", points[order], points[centres]))
            self.starts.append(starts)
            self.radii.append(np.where(sizes > 1, np.maximum.reduceat(away, starts[:-1]), 0.0))
        self.order, self.points = order, points[order]

    def children(self, level: int) -> np.ndarray:
        """Where among the next level's nodes those of each node of ``level`` begin, and their end."""
        return np.searchsorted(self.starts[level + 1], self.starts[level])


def _met(one: CoverTree, other: CoverTree, level: int, a: np.ndarray, b: np.ndarray, reach: float):
    """Children ``i, j`` of the node pairs ``a, b`` that may hold links, with their centres' cosine."""
    first, second = one.children(level), other.children(level)
    centres = one.points[one.starts[level + 1][:-1]], other.points[other.starts[level + 1][:-1]]
    radii = one.radii[level + 1], other.radii[level + 1]
    nearest = lambda i, j: 1 - np.minimum(reach + MARGIN + i + j, 2) ** 2 / 2
    if len(a) > 1:
        width = np.diff(second)[b]
        sizes = np.diff(first)[a] * width
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        i, j = np.repeat(first[a], sizes) + place // np.repeat(width, sizes), np.repeat(second[b], sizes) + place % np.repeat(width, sizes)
        cosines = np.einsum("ij,ij->i", centres[0][i], centres[1][j])
        near = cosines >= nearest(radii[0][i], radii[1][j])
        yield i[near], j[near], cosines[near]
        return
    # One pair with many children: single vectors apart from wider nodes, which would widen every bound.
    parts = [[], []]
    for part, begin, end, radius in ((parts[0], first[a[0]], first[a[0] + 1], radii[0]), (parts[1], second[b[0]], second[b[0] + 1], radii[1])):
        nodes = np.arange(begin, end)
        for members in (nodes[radius[nodes] == 0], nodes[radius[nodes] > 0]):
            part += [members[k : k + 1024] for k in range(0, len(members), 1024)]
    for left in parts[0]:
        for right in parts[1]:
            cosines = centres[0][left] @ centres[1][right].T
            i, j = np.nonzero(cosines >= nearest(radii[0][left].max(), radii[1][right].max()))
            cosines, i, j = cosines[i, j], left[i], right[j]
            near = cosines >= nearest(radii[0][i], radii[1][j])
            yield i[near], j[near], cosines[near]


def linked_nodes(one: CoverTree, other: CoverTree, cosine: float):
    """Arrays ``begin, end`` of ranges in ``one`` and in ``other`` whose vectors are all linked.

    No pair of vectors is in two of them.
    """
    reach = float(distance(cosine))
    pending = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while pending:
        level, a, b = pending.pop()
        if len(a) > 1 and (np.diff(one.children(level))[a] * np.diff(other.children(level))[b]).sum() > PAIRS:
            half = len(a) // 2
            pending += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        for i, j, cosines in _met(one, other, level, a, b, reach):
            slack = one.radii[level + 1][i] + other.radii[level + 1][j]
            whole = np.where(slack == 0, cosines >= cosine, distance(cosines) + slack <= reach - MARGIN)
            if whole.any():
                starts, ends = one.starts[level + 1], other.starts[level + 1]
                yield starts[i[whole]], starts[i[whole] + 1], ends[j[whole]], ends[j[whole] + 1]
            open_pairs = ~whole & (slack > 0)
            if open_pairs.any():
                pending.append((level + 1, i[open_pairs], j[open_pairs]))


def _components(size: int, edges: list[np.ndarray], glued: np.ndarray) -> np.ndarray:
    """The least position linked to each; ``glued`` marks positions linked to the next."""
    joined = np.flatnonzero(glued)
    pairs = np.concatenate([*edges, np.stack([joined, joined + 1], 1)])
    root = np.arange(size)
    while True:
        low = root[pairs].min(1)
        before = root.copy()
        for end in (0, 1):
            np.minimum.at(root, root[pairs[:, end]], low)
            np.minimum.at(root, pairs[:, end], low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(cosine: float):
    def compare(block: pa.Table) -> pa.Table:
        """Links among one block's vectors, or between those of two blocks."""
        nodes, sides = block.column("node").to_pylist(), block.column("second").to_numpy()
        copies, points = block.column("copies").to_numpy(), unit(matrix(block.column("vector")))
        trees, places = [], []
        for side in np.unique(sides):
            rows = np.flatnonzero(sides == side)
            trees.append(CoverTree(points[rows]))
            places.append(rows[trees[-1].order])
        place = np.concatenate(places)
        shift = len(places[0]) if len(trees) > 1 else 0
        within = block.column("within")[0].as_py()
        links, glue, edges = np.zeros(len(place) + 1, np.int64), np.zeros(len(place) + 1, np.int64), []
        if within or shift:
            before = np.concatenate([[0], np.cumsum(copies[place])])
            for a, b, c, d in linked_nodes(trees[0], trees[-1], cosine):
                c, d = c + shift, d + shift
                edges.append(np.stack([a, c], 1))
                for begin, end, count in ((a, b, before[d] - before[c]), (c, d, before[b] - before[a]))[: 1 if within else 2]:
                    np.add.at(links, begin, count)
                    np.add.at(links, end, -count)
                for begin, end in ((a, b), (c, d)):
                    np.add.at(glue, begin, 1)
                    np.add.at(glue, end - 1, -1)
        links = np.cumsum(links)[:-1] - (copies[place] if within else 0)
        root = _components(len(place), edges, np.cumsum(glue)[:-1] > 0)
        found = np.flatnonzero((links > 0) | (root != np.arange(len(place))))
        name = lambda at: pa.array([nodes[i] for i in place[at]], pa.string())
        return pa.table({"node": name(found), "links": links[found], "root": name(root[found])})

    return compare


def _nearest(centres: dict):
    """The nearest centre of a vector's label, and the distance to it."""

    def nearest(batches):
        for batch in batches:
            labels, points = np.array(batch.column("label").to_pylist(), object), unit(matrix(batch.column("vector")))
            cell, away = np.zeros(len(labels), np.int64), np.full(len(labels), 2.0)
            for label in set(labels) & centres.keys():
                rows = np.flatnonzero(labels == label)
                heart = matrix(pa.array(centres[label]), points.shape[1])
                cosines = matrix(batch.column("vector").take(pa.array(rows)), heart.shape[1])
                cosines = unit(cosines) @ unit(heart).T
                cell[rows] = cosines.argmax(1)
                away[rows] = distance(cosines.max(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    return nearest


def _blocks(nodes: DataFrame, cosine: float) -> DataFrame:
    """Every node under each pair of blocks (``low, high``) in which it is to be compared."""
    spark = nodes.sparkSession
    large = nodes.groupBy("label").count().where(F.col("count") > BLOCK_ROWS)
    # As many centres as a label's vectors fill blocks, fewer where that is too many in all; picked by hash.
    rows = large.agg(F.sum("count")).first()[0] or 0
    share = 1 / max(BLOCK_ROWS, rows / CENTRES)
    chance = F.pmod(F.xxhash64("node", F.lit("centre")), F.lit(2**40)) / 2**40
    picked = nodes.join(large.select("label"), "label", "left_semi").where(chance < share).select("label", "vector").limit(2 * CENTRES)
    centres: dict = {}
    for row in picked.toArrow().to_pylist() if rows else []:
        centres.setdefault(row["label"], []).append(row["vector"])
    schema = nodes.select("*", F.lit(0).cast("long").alias("cell"), F.lit(0.0).alias("away")).schema
    placed = stored(nodes.mapInArrow(_nearest(centres), schema), "placed-vectors")

    cells = placed.groupBy("label", "cell").agg(F.count("*").alias("size"), F.max("away").alias("radius"))
    hearts = [(label, i, [float(x) for x in v]) for label, vectors in centres.items() for i, v in enumerate(vectors)]
    hearts = spark.createDataFrame(hearts, f"label {nodes.schema['label'].dataType.simpleString()}, cell long, heart array<double>")
    parts = F.ceil(F.col("size") / BLOCK_ROWS)
    cells = stored(cells.join(hearts, ["label", "cell"], "left").withColumn("parts", parts), "cells")
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda a, b: F.coalesce(a, F.lit(0.0)) * F.coalesce(b, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)
    mine, theirs = F.col("heart"), F.col("other_heart")
    away = F.sqrt(F.greatest(2 - 2 * dot(mine, theirs) / F.sqrt(dot(mine, mine) * dot(theirs, theirs)), F.lit(0.0)))
    near = (F.col("cell") == F.col("other")) | (away <= F.col("radius") + F.col("other_radius") + float(distance(cosine)) + MARGIN)
    others = cells.select("label", F.col("cell").alias("other"), F.col("radius").alias("other_radius"), F.col("heart").alias("other_heart"), F.col("parts").alias("other_parts"))
    partners = cells.join(others, "label").where(near).groupBy("label", "cell", "parts").agg(F.collect_list(F.struct("other", "other_parts")).alias("partners"))

    # A block is a cell's slice; its number orders the two of a pair.
    number = lambda cell, part: cell * 2**32 + part
    every = F.flatten(F.transform("partners", lambda p: F.transform(F.sequence(F.lit(0).cast("long"), p["other_parts"] - 1), lambda i: number(p["other"], i))))
    own = number(F.col("cell"), F.pmod(F.xxhash64("node"), F.col("parts")))
    spread = placed.join(partners, ["label", "cell"]).select("label", "node", "copies", "vector", own.alias("own"), F.explode(every).alias("partner"))
    return spread.select(
        "label", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"),
        (F.col("own") > F.col("partner")).alias("second"), (F.col("own") == F.col("partner")).alias("within"), "node", "copies", "vector",
    )


def near_vectors(vectors: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked when their cosine, in double precision, is
    ``cosine`` or more.  ``n_links`` counts the others linked directly, copies
    included; ``component_id`` is the least key that links lead to.  Without a
    label, or with a vector that is null, empty, zero or holds null or non-finite
    components, a row is linked with nothing.  A shorter vector counts as filled up
    with zeros.  Rows that repeat a key are vectors of their own, and a null key
    is nobody's least.  An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession.sparkContext)
    rows = vectors.select(vectors[key].alias("id"), vectors[label].alias("label"), vectors[vector].alias("vector"))
    usable = F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    # Equal vectors of a label are one node, known by a digest of its text form.
    node = F.when(usable, F.md5(F.to_json(F.struct("label", "vector")).cast("binary")))
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")
    marked = rows.select("id", "label", "vector", node.alias("node"), salt)
    groups = marked.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
        F.min("id").alias("least"), F.collect_set("salt").alias("salts"),
    )
    nodes = stored(groups, "vector-nodes")
    compared = _blocks(nodes.select("node", "label", "vector", "copies"), cosine).groupBy("label", "low", "high")
    found = stored(compared.applyInArrow(_compare(cosine), "node string, links long, root string"), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select("node", "copies", "least", "salts").join(links, "node", "left").join(roots, "node", "left")
    placed = stored(placed.withColumn("root", F.coalesce("root", "node")), "vector-components")
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    answers = placed.join(least, "root").select(
        "node", F.explode("salts").alias("salt"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    answered = marked.where("node is not null").drop("vector", "label").join(answers, ["node", "salt"])
    alone = marked.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = answered.select("id", "n_links", "component_id").unionByName(alone)
    return result.select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
