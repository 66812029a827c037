"""A refreshed store is a fixed point, and the current store stays as it is."""

from __future__ import annotations

from bulkframe.plans.refresh import refresh_product_store
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir, spark_rows


def test_a_second_refresh_changes_nothing(spark):
    d, folder = data_dir("odd"), work_dir(spark, "refreshed")
    once = refresh_product_store(spark, d, "first")
    assert once.where("load_id = 'first'").count() > 0
    for name in ("product_feed", "tenant_routes", "makers"):
        read_table(spark, d, name).write.parquet(f"{folder}/{name}.parquet")
    once.write.parquet(f"{folder}/product_store.parquet")
    twice = refresh_product_store(spark, folder, "second")
    assert spark_rows(twice) == spark_rows(once)
