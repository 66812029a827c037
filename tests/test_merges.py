"""Repeatable imports: a second run appends nothing, and a broken load changes nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bulkframe.plans import merges
from bulkframe.plans.loads import store_table
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir, spark_rows


def test_second_import_of_new_products_appends_nothing(spark):
    d, root, aside = data_dir("odd"), work_dir(spark, "store"), work_dir(spark, "aside")
    first = Counter(r["outcome"] for r in merges.import_new_products(spark, d, store_root=root, quarantine=aside).collect())
    added = store_table(spark, root).read()
    assert added.count() == first["appended"] > 0
    assert added.where("id IS NULL OR id <> lower(id) OR load_id IS NULL OR batch_no IS NULL").count() == 0
    assert added.select("target_schema", "id").distinct().count() == added.select("target_schema", "sku").distinct().count() == first["appended"]
    again = Counter(r["outcome"] for r in merges.import_new_products(spark, d, store_root=root).collect())
    assert again == {"stored": first["stored"] + first["appended"], "rejected": first["rejected"]}
    assert store_table(spark, root).read().count() == first["appended"]


def test_quarantine_names_the_rule_of_each_message_set_aside(spark):
    d, aside = data_dir("odd"), work_dir(spark, "aside")
    judged = merges.import_new_products(spark, d, quarantine=aside)
    kept = spark.read.parquet(aside)
    rejected = judged.where("outcome = 'rejected'").select("route", "feed_seq")
    assert rejected.join(kept, ["route", "feed_seq"], "left_anti").count() == 0
    feed = read_table(spark, d, "product_feed")
    no_record = feed.where("record IS NULL").select("feed_seq").distinct()
    assert no_record.count() > 0 and no_record.join(kept, "feed_seq", "left_anti").count() == 0
    paused = feed.where("route = 'paused-shop' OR route IS NULL").select("feed_seq").distinct()
    assert paused.join(kept.where("rule = 'route'"), "feed_seq", "left_anti").count() == 0


def test_second_merge_appends_nothing(spark):
    d, root = data_dir("sf0.01"), work_dir(spark, "store")
    first = {r["id"]: r["outcome"] for r in merges.merge_tenant_schemas(spark, d, store_root=root, load_id="merge-a").collect()}
    added = store_table(spark, root).read()
    source = read_table(spark, d, "product_store").where("target_schema = 'lake_market'")
    same = [c for c in added.columns if c not in ("target_schema", "load_id", "batch_no")]
    wanted = source.where(F.col("id").isin([i for i, o in first.items() if o == "appended"]))
    assert spark_rows(added.select(*same)) == spark_rows(wanted.select(*same))
    assert {(r[0], r[1]) for r in added.select("target_schema", "load_id").distinct().collect()} == {("north_shop", "merge-a")}
    again = {r["id"]: r["outcome"] for r in merges.merge_tenant_schemas(spark, d, store_root=root).collect()}
    assert again == {i: "present" if o == "appended" else o for i, o in first.items()}
    assert store_table(spark, root).read().count() == wanted.count()


def test_suppliers_continue_the_makers_ids_once(spark):
    d, root = data_dir("sf0.01"), work_dir(spark, "makers")
    before = read_table(spark, d, "makers")
    last = before.agg(F.max("maker_id")).collect()[0][0]
    after = merges.import_suppliers_as_makers(spark, d, makers_root=root)
    new = after.where(F.col("maker_id") > last).orderBy("maker_id").collect()
    suppliers = read_table(spark, d, "supplier").join(read_table(spark, d, "nation"), F.expr("s_nationkey = n_nationkey"), "left").orderBy("s_suppkey").collect()
    assert [(r["maker_id"], r["maker_code"], r["maker_name"], r["country"]) for r in new] == [
        (last + i, f"SUP-{s['s_suppkey']}", s["s_name"], s["n_name"]) for i, s in enumerate(suppliers, 1)]
    assert len({r["created_at"] for r in new}) == 1
    assert spark_rows(after.where(F.col("maker_id") <= last)) == spark_rows(before)
    # The codes exist now, so a second load is refused whole.
    assert spark_rows(merges.import_suppliers_as_makers(spark, d, makers_root=root)) == spark_rows(after)


def test_a_supplier_without_name_stops_the_whole_load(spark):
    d = work_dir(spark, "tables")
    spark.createDataFrame([(7, "MK-7", "Old Works", None, None)], merges.MAKER_SCHEMA).write.parquet(f"{d}/makers.parquet")
    spark.createDataFrame([(1, "Bright Mill", 3), (2, None, 3)], "s_suppkey bigint, s_name string, s_nationkey int").write.parquet(f"{d}/supplier.parquet")
    spark.createDataFrame([(3, "NORWAY")], "n_nationkey int, n_name string").write.parquet(f"{d}/nation.parquet")
    assert [r["maker_id"] for r in merges.import_suppliers_as_makers(spark, d).collect()] == [7]
