"""Loads that succeed: a feed cleaned of every violation is written whole, route by route."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bulkframe.operators.runlog import RUN_LOG_CONF, read_run_log
from bulkframe.plans import feed as feed_jobs
from bulkframe.plans import loads
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir

OTHER_TABLES = ("tenant_routes", "makers", "product_store", "lookup_keys", "load_manifest", "copy_files", "bulk_calls")


def clean_feed_folder(spark, source):
    """A data folder whose feed keeps only enabled routes' rows that break no rule."""
    enabled = read_table(spark, source, "tenant_routes").where(F.col("enabled")).select("route")
    feed = read_table(spark, source, "product_feed").join(enabled, "route", "left_semi")
    for _ in range(10):
        folder = work_dir(spark, "clean-feed")
        feed.write.parquet(f"{folder}/product_feed.parquet")
        for name in OTHER_TABLES:
            read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
        bad = feed_jobs.feed_violation_report(spark, folder).select("route", "feed_seq").distinct()
        if bad.count() == 0:
            return folder
        feed = read_table(spark, folder, "product_feed").join(bad, ["route", "feed_seq"], "left_anti")
    raise AssertionError("the feed did not come clean")


@pytest.fixture(scope="module")
def clean(spark):
    return clean_feed_folder(spark, data_dir("odd"))


def test_one_route_loads_every_row(spark, clean):
    root = work_dir(spark, "clean-store")
    n = read_table(spark, clean, "product_feed").where(F.col("route") == "north-shop").count()
    assert n > 3
    got = loads.import_products(spark, clean, route="north-shop", batch_size=3, load_id="clean-1",
                                store_root=root).collect()
    assert [tuple(r) for r in got] == [("north-shop", "north_shop", "success", n, math.ceil(n / 3), None)]
    stored = loads.store_table(spark, root).read()
    mapped = feed_jobs.map_feed_to_rows(spark, clean, batch_size=3)
    assert stored.count() == n
    assert sorted(r["sku"] for r in stored.collect()) == sorted(r["sku"] for r in mapped.collect())
    assert {r["batch_no"] for r in stored.collect()} == set(range(1, math.ceil(n / 3) + 1))
    assert all(r["id"] == r["id"].lower() and r["load_id"] == "clean-1" for r in stored.collect())


def test_all_routes_load_together_and_log_batches_per_route(spark, clean):
    root, log = work_dir(spark, "clean-store"), work_dir(spark, "clean-log")
    per_route = {r["route"]: r["count"] for r in read_table(spark, clean, "product_feed").groupBy("route").count().collect()}
    spark.conf.set(RUN_LOG_CONF, log)
    try:
        got = loads.import_products_all_routes(spark, clean, batch_size=3, store_root=root).collect()
    finally:
        spark.conf.unset(RUN_LOG_CONF)
    assert {r["route"]: (r["outcome"], r["affected_rows"], r["batches"]) for r in got} == {
        route: ("success", n, math.ceil(n / 3)) for route, n in per_route.items()}
    logged = [r for r in read_run_log(spark, log).collect() if r["operation"] == "insert"]
    assert [(r["outcome"], r["rows"], r["batches"]) for r in logged] == [
        ("success", sum(per_route.values()), sum(math.ceil(n / 3) for n in per_route.values()))]


def test_a_copy_that_opens_a_batch_leaves_the_batch_before_it_whole(spark, clean):
    """Made-up redelivery: the fourth record comes twice, so its copy is the first bad record, at position 5."""
    folder, root = work_dir(spark, "copied-feed"), work_dir(spark, "copied-store")
    feed = read_table(spark, clean, "product_feed").where("route = 'north-shop'").orderBy("feed_seq").limit(9)
    seqs = [r[0] for r in feed.select("feed_seq").collect()]
    feed.unionByName(feed.where(F.col("feed_seq") == seqs[3])).write.parquet(f"{folder}/product_feed.parquet")
    for name in OTHER_TABLES:
        read_table(spark, clean, name).write.parquet(f"{folder}/{name}.parquet")
    got = loads.import_products_per_batch(spark, folder, batch_size=2, store_root=root).first()
    assert tuple(got) == ("north-shop", "north_shop", "error", 4, 2, 3)
    skus = feed.where(F.col("feed_seq").isin(seqs[:4])).select("record.sku").collect()
    stored = loads.store_table(spark, root).read().select("sku", "batch_no").collect()
    assert sorted(r["sku"] for r in stored) == sorted(r["sku"] for r in skus)
    assert sorted(r["batch_no"] for r in stored) == [1, 1, 2, 2]
