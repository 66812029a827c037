"""Orders: nested purchase orders imported with their lines, and orders traced by the parts they hold."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.operators.lookup import bulk_lookup
from bulkframe.operators.runlog import CallTimer
from bulkframe.plans import products as P
from bulkframe.session import materialize, work_dir
from bulkframe.sources.tables import path_exists, read_table

PARTS = ["l_partkey", "l_suppkey"]


class OrderTables:
    """An orders and a lines table below one folder, which gain the rows of a load together or not at all.

    Each load writes its rows under its own id and is then listed in ``loads``. Rows of a load that isn't
    listed, since it failed before, are not read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def append(self, load_id: str, orders: DataFrame, lines: DataFrame) -> None:
        orders.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(f"{self.root}/orders")
        lines.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(f"{self.root}/lines")
        self.spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def read(self, table: str) -> DataFrame:
        """The ``orders`` or ``lines`` of all finished loads."""
        rows = self.spark.read.parquet(f"{self.root}/{table}")
        if not path_exists(self.spark, f"{self.root}/loads"):
            return rows.where("false")
        return rows.join(self.spark.read.parquet(f"{self.root}/loads"), "load_id", "left_semi")


def import_purchase_orders(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Import purchase orders into an orders and a lines table, each order with all its lines or not at all.

    A line's sku is looked up among the products of the order's schema; the smallest id stands where it is
    stored twice. Returns each order's outcome; rejected orders also go to ``output/quarantine``.
    """
    output, timer, load_id = output or work_dir(spark, "purchase-orders"), CallTimer(spark, "insert"), uuid.uuid4().hex
    received = read_table(spark, data_dir, "purchase_orders").dropDuplicates(["order_id"])
    routed = received.join(P.small_dimension(P.tenant_routes(spark, data_dir)), "route", "left")
    routed = materialize(routed.withColumn("open", F.coalesce("enabled", F.lit(False))), "routed-orders")
    lines = routed.where("open").select("order_id", "target_schema", F.posexplode("lines").alias("at", "line")).select(
        "order_id", "target_schema", (F.col("at") + 1).alias("line_no"), "line.*")
    stored = read_table(spark, data_dir, "product_store").groupBy("target_schema", "sku").agg(F.min("id").alias("product_id"))
    lines = materialize(lines.join(stored, ["target_schema", "sku"], "left"), "order-lines")
    # An order's lines came in one row, so they fit into one again.
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "product_id")))
    judged = lines.groupBy("order_id").agg(F.min(F.when(F.col("product_id").isNull(), F.col("line_no"))).alias("bad_line"),
                                           F.transform(in_order, lambda line: line["product_id"]).alias("found"))
    outcome = F.when(~F.col("open"), "bad_route").when(F.col("bad_line").isNotNull(), "bad_line").otherwise("loaded")
    result = materialize(routed.drop("lines").join(judged, "order_id", "left").withColumn("outcome", outcome), "order-outcomes")

    loaded = result.where("outcome = 'loaded'")
    OrderTables(spark, output).append(load_id, loaded.select("order_id", "target_schema", "ordered_at"),
                                      lines.join(loaded, "order_id", "left_semi").select("order_id", "line_no", "product_id", "quantity", "unit_price"))
    result.where("outcome <> 'loaded'").select("order_id", "outcome", "bad_line").write.mode("append").parquet(f"{output}/quarantine")
    rows = loaded.count()
    timer.record("success", rows=rows, batches=min(rows, 1))
    ids = F.when(F.col("outcome") == "loaded", F.coalesce("found", F.array().cast("array<string>")))
    return result.select("order_id", "target_schema", "outcome", F.col("bad_line").cast("int"), ids.alias("product_ids"))


def trace_returned_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that hold a part from the same supplier as a returned one, with the customer to warn.

    The pairs of part and supplier on returned lines are the keys of a lookup among all other lines.
    """
    lines = read_table(spark, data_dir, "lineitem")
    returned = F.col("l_returnflag").eqNullSafe("R")
    keys = lines.where(returned).select(*PARTS).dropna()
    affected = bulk_lookup(lines.where(~returned), keys, PARTS, checked=True)
    orders = affected.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").cast("double").alias("quantity"),
                                                F.max("l_shipdate").cast("timestamp_ntz").alias("last_shipped"))
    placed = orders.join(read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
    named = placed.join(read_table(spark, data_dir, "customer").select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"), "left")
    return named.select(F.col("l_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"), F.col("c_name").alias("customer_name"),
                        "lines", "quantity", "last_shipped")
