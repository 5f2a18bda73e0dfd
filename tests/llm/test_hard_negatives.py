"""Hard negatives against all pairs in whole numbers; the vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import hard_negatives as module
from tallyweave.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, anchor string"


def brute_force(rows):
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, label in sound:
        if i % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in sound if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(found)


def vectors(n, width=12):
    draw = np.random.default_rng(8)
    points = np.round(draw.normal(size=(n, width)) * draw.uniform(0.05, 0.6, width), 1)
    rows = [(i, [float(x) for x in np.float32(p)], int(i % 3), 0, "") for i, p in enumerate(points)]
    rows += [(n + i, rows[20][1], i % 2, 0, "") for i in range(120)]
    return rows + [(5000, None, 1, 0, ""), (5010, [float("nan")] * width, 1, 0, ""), (5020, [None] * width, 1, 0, ""),
                   (5030, rows[1][1], None, 0, ""), (None, rows[1][1], 1, 0, ""), (5040, [0.0] * width, 2, 0, ""), (5050, [1.0, 0.5], 0, 0, "")]


@pytest.mark.parametrize("anchors, sample", [(8192, 1024), (20, 8)])
def test_windows_match_all_pairs(spark, monkeypatch, anchors, sample):
    monkeypatch.setattr(module, "ANCHORS", anchors)
    monkeypatch.setattr(module, "SAMPLE", sample)
    rows = vectors(600)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in hard_negatives(docs, F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force(rows)


def test_scores_beyond_doubles(spark):
    """Components so large that a double cannot hold the scores."""
    rows = [(i, [3e6 + i, 1.0], i // 3, 0, "") for i in range(6)]
    got = sorted(tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force(rows)


def test_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(0, [1.0], 1, 0, "")]
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []
