"""The key table of a store follows its writes and is joined without moving stored keys."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from bulkframe.plans import loads
from bulkframe.plans import products as P
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir, spark_rows
from tests.test_clean_loads import clean_feed_folder


def test_a_second_load_into_the_same_store_finds_every_key(spark):
    d, root = clean_feed_folder(spark, data_dir("odd")), work_dir(spark, "lasting-store")
    first = loads.import_products(spark, d, store_root=root).first()
    assert first["outcome"] == "success" and first["affected_rows"] > 0
    again = loads.import_products(spark, d, store_root=root).first()
    assert (again["outcome"], again["first_bad_position"]) == ("error", 1)
    table = loads.store_table(spark, root)
    keys = loads.stored_keys(spark, d, table, lasting=True)
    plain = loads.stored_keys(spark, d, table, lasting=False)
    assert spark_rows(keys.drop("write_id").distinct()) == spark_rows(plain.distinct())


def test_stored_keys_are_not_shuffled(spark):
    d, root = data_dir("odd"), work_dir(spark, "lasting-store")
    stored = loads.stored_keys(spark, d, loads.store_table(spark, root), lasting=True)
    new = P.unique_keys(read_table(spark, d, "product_store").where("sku > 'M'"), "target_schema")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = new.join(stored.select("target_schema", "kind", "key", F.lit(True).alias("stored")), ["target_schema", "kind", "key"], "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where("stored IS NULL").count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(line for line in plan.splitlines() if "bulkframe_keys" in line)
    above = plan[:plan.index(scan)].splitlines()[1:]
    # Operators on the path from the join to the stored keys are indented less and less going up.
    depth, path = scan.index("FileScan"), []
    for line in reversed(above):
        at = re.search(r"[A-Za-z*]", line).start()
        if at < depth:
            path.append(line)
            depth = at
        if "Join" in line:
            break
    assert "Join" in path[-1] and not any("Exchange" in line for line in path), plan
    assert plan.count("Exchange") == 1
