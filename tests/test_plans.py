"""Physical plans: filters and columns reach the scan, and no row runs through Python."""

from __future__ import annotations

from bulkframe.plans import exports, feed, lookups
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_stays_in_the_jvm(spark):
    p = plan(exports.copy_lines(spark.read.parquet(data_dir("sf0.01") + "/product_store.parquet")))
    assert "WholeStageCodegen" in p or "*(" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_in_list_lookup_pushes_its_filters(spark):
    p = plan(lookups.lookup_products_in_list(spark, data_dir("sf0.01"), skus=["A", "B"]))
    assert "PushedFilters" in p and "target_schema" in p and "In(sku" in p


def test_nested_fields_are_pruned(spark):
    p = plan(feed.project_foreign_key(spark, data_dir("sf0.01")))
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "maker" in read_schema and "description" not in read_schema
