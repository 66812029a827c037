"""Distributed positions and batches against a sequential count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bulkframe.operators import positions
from bulkframe.operators.positions import batch_number, batch_ranges, batch_starts, with_batches, with_positions


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_positions_match_a_sequential_count(spark, partitions):
    # One hot group holds most rows; groups include NULL and an empty string.
    rows = [("hot", i) for i in range(0, 3000, 2)] + [("cold", i) for i in range(50)] + [(None, 5), (None, 1), ("", 9)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(7)
    got = {(r["g"], r["k"]): r["position"] for r in
           with_positions(df, ["k"], ["g"], num_partitions=partitions).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g), start=1):
            want[(g, k)] = i
    assert got == want


def test_positions_without_groups_and_identical_copies(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "k int, v string")
    got = sorted((r["k"], r["position"]) for r in with_positions(df, ["k"], num_partitions=4).collect())
    assert got == [(1, 1), (2, 2), (2, 3), (3, 4)]


def test_a_key_with_many_copies_is_split_over_partitions(spark):
    # One (group, key) holds 6,000 identical copies, far more than any other key.
    copies = spark.range(6000).select(F.lit("hot").alias("g"), F.lit(7).alias("k"), F.lit("same").alias("v"))
    others = spark.createDataFrame([("hot", 1, "a"), ("hot", 100, "b")], "g string, k int, v string")
    df = copies.unionByName(others).repartition(5)
    stats: dict = {}
    out = with_positions(df, ["k"], ["g"], num_partitions=8, stats=stats)
    got = sorted((r["k"], r["position"]) for r in out.collect())
    assert got == [(1, 1)] + [(7, p) for p in range(2, 6002)] + [(100, 6002)]
    # The copies spread over several range partitions, so no task holds all of them; without
    # the split there would be at most three runs, one per distinct key.
    assert stats["runs"] >= 6


@pytest.mark.parametrize("rows,size,batches", [
    (0, 3, 0), (1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 3, 2), (6, 3, 2), (7, 3, 3),
    (1000, 1000, 1), (1001, 1000, 2), (2500, 1000, 3), (20000, 777, 26)])
def test_batch_counts(spark, rows, size, batches):
    counts = spark.createDataFrame([("r", rows)], "g string, n long")
    got = batch_ranges(counts, "n", size, ["g"]).collect()
    assert len(got) == batches
    assert sum(r["rows"] for r in got) == rows
    assert all(r["rows"] == size for r in got[:-1])
    df = spark.range(1, rows + 1).select(batch_number(F.col("id"), size).alias("b"))
    assert (df.agg(F.countDistinct("b")).collect()[0][0] or 0) == batches


@pytest.mark.parametrize("most_broadcast", [positions.MAX_BROADCAST_RUNS, 0])
def test_batches_found_by_range_equal_those_of_positions(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(positions, "MAX_BROADCAST_RUNS", most_broadcast)
    # Dense, sparse and far-off sequence numbers.
    seqs = {"a": [*range(0, 500), *range(10_000, 900_000, 7_777), 2 ** 40], "b": [-5, 3], "c": [*range(7)]}
    rows = spark.createDataFrame([(g, k) for g, ks in seqs.items() for k in ks], "g string, k bigint").repartition(5)
    got = {(r["g"], r["k"]): r["batch_no"] for r in with_batches(rows, batch_starts(rows, "k", ["g"], 7), "k", ["g"]).collect()}
    assert got == {(g, k): i // 7 + 1 for g, ks in seqs.items() for i, k in enumerate(ks)}


def test_a_huge_group_lists_its_batches(spark, monkeypatch):
    monkeypatch.setattr(positions, "BATCHES_PER_ROW", 1000)
    counts = spark.createDataFrame([("huge", 3 * 10 ** 15 + 1), ("small", 5), ("none", 0)], "g string, n bigint")
    found = batch_ranges(counts, "n", 10 ** 11, ["g"])
    got = {r["g"]: tuple(r)[1:] for r in found.groupBy("g").agg(F.count("*"), F.countDistinct("batch_no"), F.sum("rows"), F.max("last_position")).collect()}
    assert got == {"huge": (30_001, 30_001, 3 * 10 ** 15 + 1, 3 * 10 ** 15 + 1), "small": (1, 1, 5, 5)}
