"""Near-duplicate vectors against all pairs; the vectors are made up for the test."""

import numpy as np
import pytest

from tallyweave.llm import embedding_dedup as module
from tallyweave.llm.embedding_dedup import CoverTree, linked_nodes, near_vectors, unit

SCHEMA = "vec_id long, embedding array<float>, label int, node string, copies int"


def clustered(seed, n, width=8):
    draw = np.random.default_rng(seed)
    hearts = draw.normal(size=(n // 12, width))
    spread = draw.choice([0.0, 0.01, 0.1, 0.3], (n, 1))
    return (hearts[draw.integers(0, len(hearts), n)] + spread * draw.normal(size=(n, width))).astype(np.float32)


def brute_force(rows, cosine):
    sound = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max(len(rows[i][1]) for i in sound)
    points = unit(np.array([list(rows[i][1]) + [0] * (width - len(rows[i][1])) for i in sound], float))
    labels = np.array([rows[i][2] for i in sound])
    linked = (points @ points.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([rows[i][0] for i in sound])
    component = ids.copy()
    while True:
        least = np.minimum(component, np.where(linked, component, 2**60).min(1))
        if (least == component).all():
            break
        component = least
    answer = {i: (i, 0, i, True) for i, _, _ in rows}
    return answer | {int(i): (i, n, c, i == c) for i, n, c in zip(ids, linked.sum(1), component)}


@pytest.mark.parametrize("block", [40, module.BLOCK_ROWS])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    points = clustered(1, 500)
    rows = [(i, [float(x) for x in p], int(i % 7 == 0)) for i, p in enumerate(points)]
    rows += [(1000 + i, rows[3][1], 0) for i in range(150)]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 8, 0), (2003, [float("nan")] * 8, 0), (2004, [None, 1.0], 0),
             (2005, rows[3][1], None), (2006, [float("inf"), 1.0], 1), (2007, [1.0, 2.0], 1), (2008, [2.0, 4.0], 1)]
    got = near_vectors(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)).collect()
    want = brute_force(rows, 0.93)
    assert len(got) == len(rows)
    assert {r["vec_id"]: tuple(r) for r in got} == want


def test_copies_are_linked_as_wholes():
    """Near copies of one vector: the pairs of nodes looked at grow no faster than the group."""
    draw = np.random.default_rng(3)
    looked = []
    for n in (500, 2000):
        tree = CoverTree(unit(np.ones(16) + draw.normal(scale=0.01, size=(n, 16))))
        ranges = list(linked_nodes(tree, tree, 0.93))
        assert sum(((b - a) * (d - c)).sum() for a, b, c, d in ranges) == n * n
        looked.append(sum(len(a) for a, *_ in ranges))
    assert looked[1] <= 4 * looked[0]


def test_null_and_repeated_keys(spark):
    one = [1.0, 0.0]
    rows = [(None, one, 1, "", 0), (7, one, 1, "", 0), (7, one, 1, "", 0), (None, None, 1, "", 0)]
    got = sorted((tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (None, 0, None, True)], key=str)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
