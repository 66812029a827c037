"""Hard negatives against scores of every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bulkframe.llm import hard_negatives
from bulkframe.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_negatives(rows, anchors, positives=5, negatives=3, lowest=50, highest=95):
    clean = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label in rows
             if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)}
    out = []
    for anchor, (label, vector) in clean.items():
        if anchor % anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, of) for i, (of, other) in clean.items() if i != anchor)
        for score, i in [(-s, i) for s, i, of in ranked if of == label][:positives]:
            fits = [(j, -s) for s, j, of in ranked if of != label and lowest * score <= -100 * s <= highest * score]
            out += [(anchor, i, rank + 1, j, score, s) for rank, (j, s) in enumerate(fits[:negatives])]
    return sorted(out)


def mined(spark, rows, anchors):
    return sorted(map(tuple, mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % anchors == 0).collect()))


@pytest.mark.parametrize("width,scale", [(3, 0.02), (8, 1.0), (5, 3e4)])
def test_equal_to_all_pairs(spark, monkeypatch, width, scale):
    """Small shards and blocks of anchors; few distinct values give many ties."""
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    rows = [(i, [float(x) for x in (centres[i % 4] + rng.normal(size=width) * 0.7) * scale], int(rng.choice([i % 4, 5]))) for i in range(900)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(60)]
    want = plain_negatives(rows, 30)
    assert len(want) > 50
    assert mined(spark, rows, 30) == want


def test_odd_rows(spark):
    one = [1.0, 0.5]
    rows = [(0, one, 1), (2, one, 1), (2, one, 1), (3, [0.75, 0.5], 2), (4, None, 2), (5, one, None), (None, one, 2), (6, [math.nan, 1.0], 2),
            (7, [0.9, None], 2), (8, [math.inf, 0.0], 2), (9, [0.7], 3), (10, [0.0, 0.0], 1), (20, [], 4), (30, [-1.0, -1.0], 5), (40, [-1.5, -0.9], 5)]
    got = mined(spark, rows, 10)
    padded = [(i, v + [0.0] * (2 - len(v)) if v is not None else v, label) for i, v, label in rows]
    assert got == plain_negatives(padded, 10) and got
    assert mined(spark, [], 10) == []
    extra = spark.createDataFrame(rows, SCHEMA).withColumn("part", F.lit("x")).withColumn("vector", F.lit(1)).withColumn("asked", F.lit(None))
    assert sorted(map(tuple, mine_hard_negatives(extra, F.col("vec_id") % 10 == 0).collect())) == got
