"""Sketch-based estimates stay within their stated error."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bulkframe.plans.lookups import approx_distinct_lookup_keys
from bulkframe.plans.runlog import approx_call_duration_quantiles, call_duration_trend
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir


def test_distinct_skus_per_route(spark):
    folder = data_dir("sf0.1")
    keys = read_table(spark, folder, "lookup_keys")
    exact = {r["route"]: (r["n"], r["rows"]) for r in keys.groupBy("route").agg(
        F.countDistinct("sku").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    got = {r["route"]: (r["approx_distinct_skus"], r["rows"]) for r in approx_distinct_lookup_keys(spark, folder).collect()}
    assert set(got) == set(exact)
    within = 0
    for route, (n, rows) in exact.items():
        est, got_rows = got[route]
        assert got_rows == rows
        if n == 0:
            assert est == 0
            within += 1
            continue
        assert abs(est - n) <= 0.10 * n
        within += abs(est - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


def test_duration_quantiles_are_near_their_rank(spark):
    folder = data_dir("sf0.1")
    calls = read_table(spark, folder, "bulk_calls").dropDuplicates(["call_id"]).where(F.col("duration_ms").isNotNull())
    values = {}
    for r in calls.select("operation", "outcome", "duration_ms").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in approx_call_duration_quantiles(spark, folder).collect():
        v = sorted(values[(r["operation"], r["outcome"])])
        n = len(v)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder,days", [("odd", 3), ("sf0.1", 28)])
def test_duration_trend_is_near_the_ranks_of_all_durations(spark, folder, days):
    calls = read_table(spark, data_dir(folder), "bulk_calls").dropDuplicates(["call_id"]).where("outcome = 'success' AND duration_ms IS NOT NULL AND NOT isnan(duration_ms)")
    by_day = defaultdict(list)
    for operation, micros, duration in calls.select("operation", F.unix_micros("started_at"), "duration_ms").collect():
        by_day[operation, dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)].append(duration)

    def check(n, estimates, values):
        assert n == len(values)
        for q, estimate in zip((0.5, 0.95), estimates):
            if not n:
                assert estimate is None
                continue
            assert estimate in values
            assert sum(v < estimate for v in values) < (q + 0.01) * n and sum(v <= estimate for v in values) >= (q - 0.01) * n

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = call_duration_trend(spark, data_dir(folder), days).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(r["operation"], r["day"]) for r in rows} == set(by_day) and len(rows) == len(by_day)
    for r in rows:
        check(r["n"], (r["p50"], r["p95"]), by_day[r["operation"], r["day"]])
        before = [v for back in range(1, days + 1) for v in by_day.get((r["operation"], r["day"] - dt.timedelta(days=back)), [])]
        check(r["base_n"], (r["base_p50"], r["base_p95"]), before)
