"""Joins by name keep the left columns in order and lose no row of a frequent key."""

from __future__ import annotations

from collections import Counter

import pytest

from bulkframe.operators.skew import keyed_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_rows_and_column_order(spark, how):
    left = [(i, "hot" if i % 3 else f"k{i % 17}") for i in range(3000)] + [(-1, None)]
    right = {"hot": [1], "k1": [2, 3], "nomatch": [4]}
    got = keyed_join(spark.createDataFrame(left, "id int, k string"),
                     spark.createDataFrame([(k, v) for k, vs in right.items() for v in vs] + [(None, 5)], "k string, v int"), ["k"], how)
    matches = [(row, right.get(row[1], [])) for row in left]
    want = {"inner": [(*r, v) for r, vs in matches for v in vs], "left": [(*r, v) for r, vs in matches for v in vs or [None]],
            "left_semi": [r for r, vs in matches if vs], "left_anti": [r for r, vs in matches if not vs]}
    assert Counter(map(tuple, got.collect())) == Counter(want[how])
    assert got.columns == ["id", "k", "v"][:2 + (how in ("inner", "left"))]
