"""Purchase orders are stored whole or not at all, and a failed load leaves nothing to read."""

from __future__ import annotations

from bulkframe.plans.orders import OrderTables, import_purchase_orders
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir


def test_stored_orders_and_lines(spark):
    d, output = data_dir("odd"), work_dir(spark, "orders")
    result = {r["order_id"]: r for r in import_purchase_orders(spark, d, output).collect()}
    tables = OrderTables(spark, output)
    loaded = {i for i, r in result.items() if r["outcome"] == "loaded"}
    assert {r["order_id"] for r in tables.read("orders").collect()} == loaded
    sent = {r["order_id"]: r["lines"] for r in read_table(spark, d, "purchase_orders").collect()}
    want = sorted((i, n + 1, result[i]["product_ids"][n], str(line["quantity"]), str(line["unit_price"]))
                  for i in loaded for n, line in enumerate(sent[i] or []))
    assert sorted((r["order_id"], r["line_no"], r["product_id"], str(r["quantity"]), str(r["unit_price"])) for r in tables.read("lines").collect()) == want
    assert spark.read.parquet(f"{output}/quarantine").count() == len(result) - len(loaded) > 0
    # A load that stopped before its lines were written.
    tables.read("orders").limit(3).drop("load_id").selectExpr("*", "'broken' AS load_id").write.mode("append").parquet(f"{output}/orders")
    assert tables.read("orders").count() == len(loaded)
