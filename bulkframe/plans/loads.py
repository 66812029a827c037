"""Bulk load jobs into the tenant product store: copies, feed imports, and all-route imports.

The given product store is read as the rows already stored. New rows are appended to a
tenant-partitioned table (``store_root``, by default a fresh folder under the shared root),
and later checks of the same table see both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.operators.load import write_counted
from bulkframe.operators.lookup import bulk_lookup
from bulkframe.operators.positions import batch_number, batch_starts, with_batches, with_positions
from bulkframe.operators.runlog import CallTimer
from bulkframe.plans import products as P
from bulkframe.session import materialize, work_dir
from bulkframe.sources.keys import KeyTable
from bulkframe.sources.store import PartitionedTable
from bulkframe.sources.tables import read_table, table_path
from bulkframe.spec import BulkError, TableName, WriteResult

STORE_TABLE = TableName("product_store")

IMPORT_RESULT = ("route string, target_schema string, outcome string, affected_rows bigint, batches bigint, "
                 "first_bad_position bigint")
PER_BATCH_RESULT = ("route string, target_schema string, outcome string, affected_rows bigint, batches bigint, "
                    "failed_batch bigint")
ALL_ROUTES_RESULT = "route string, target_schema string, outcome string, affected_rows bigint, batches bigint"


def store_table(spark: SparkSession, store_root: str | None = None) -> PartitionedTable:
    """The appendable product store table at ``store_root`` (a fresh folder when None)."""
    return PartitionedTable(spark, store_root or work_dir(spark, "product-store"), P.STORE_SCHEMA)


def stored_rows(spark: SparkSession, data_dir: str, table: PartitionedTable) -> DataFrame:
    """Rows already stored: the given product store plus everything appended to ``table``."""
    return read_table(spark, data_dir, "product_store").select(*P.STORE_COLUMNS).unionByName(table.read())


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex[:16]}"


def append_numbered(table: PartitionedTable, rows: DataFrame, order_by: list[str], load_id: str, batch_size: int,
                    target: str) -> WriteResult:
    """Append store rows under the schema ``target`` as one load, in batches cut in ``order_by`` order."""
    stats: dict = {}
    numbered = with_positions(rows, order_by, stats=stats)
    stamped = numbered.select(
        *[F.lit(target).alias(c) if c == "target_schema" else
          F.lit(load_id).alias(c) if c == "load_id" else
          batch_number("position", batch_size).cast("int").alias(c) if c == "batch_no" else F.col(c)
          for c in P.STORE_COLUMNS])
    return write_counted(table, stamped, stats["rows"], -(-stats["rows"] // batch_size))


def bulk_insert_tenant_copy(spark: SparkSession, data_dir: str, source: str = "lake_market",
                            target: str = "tenant_copy", batch_size: int = 1000, load_id: str = "tenant-copy-1",
                            store_root: str | None = None) -> DataFrame:
    """Append one schema's stored products into another schema unchanged, in sku order.

    A plain bulk insert: no de-duplication and no checks. Batch numbers follow the position
    of each row in sku order. An empty source writes nothing and leaves the target absent.
    Returns the rows stored under the target afterwards.
    """
    STORE_TABLE.with_target(target)
    table = store_table(spark, store_root)
    load_id = load_id or new_load_id()
    timer = CallTimer(spark, "insert", target)
    src = read_table(spark, data_dir, "product_store").where(F.col("target_schema") == F.lit(source))
    result = append_numbered(table, src, ["sku"], load_id, batch_size, target)
    timer.record("success", rows=result.affected_rows, batches=result.batches)
    return table.read().where(F.col("target_schema") == F.lit(target))


# The key given in the flagship lookup that no tenant stores.
MISSING_SKU = "NO-SUCH-SKU"


def entry_load_then_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy one tenant's products into a new schema, then look them up there by repeated keys.

    The copy is written before the lookup reads it; the keys (every sku the tenant's route
    asked for, each given twice, plus one missing sku) are checked for NULL before the join.
    """
    target = "tenant_copy"
    copied = bulk_insert_tenant_copy(spark, data_dir, "lake_market", target)
    asked = read_table(spark, data_dir, "lookup_keys").where(
        (F.col("route") == F.lit("lake-market")) & F.col("sku").isNotNull()).select("sku")
    keys = asked.unionByName(asked).unionByName(spark.createDataFrame([(MISSING_SKU,)], "sku string"))
    return bulk_lookup(copied, keys, ["sku"], unique_target_key=True)


def routed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of enabled routes with their target schema.

    The files are listed once, so the rows that a load checks are the rows it writes.
    """
    feed = read_table(spark, data_dir, "product_feed")
    return feed.join(P.enabled_routes(spark, data_dir), "route").select("route", "target_schema", "feed_seq", "record")


def stored_keys(spark: SparkSession, data_dir: str, table: PartitionedTable, lasting: bool) -> DataFrame:
    """The skus and ids stored under each schema.

    A ``lasting`` store, which takes many loads, keeps them in a key table; a fresh one isn't worth it.
    """
    if not lasting:
        return P.unique_keys(stored_rows(spark, data_dir, table).select("target_schema", "sku", "id"), "target_schema")
    given = read_table(spark, data_dir, "product_store").select("target_schema", "sku", "id")
    return product_keys(table).read(given, table_path(data_dir, "product_store"))


def product_keys(table: PartitionedTable) -> KeyTable:
    """The key table of a product store."""
    return KeyTable(table, lambda rows: P.unique_keys(rows, "target_schema", "write_id"))


def store_records(placed: DataFrame, load_id: str) -> DataFrame:
    """Store rows of the feed records in ``placed``, which has their ``batch_no``; missing ids are generated."""
    values = P.mapped_columns(placed)
    values["id"] = F.coalesce(values["id"], F.uuid())
    values |= {"target_schema": F.col("target_schema"), "load_id": F.lit(load_id), "batch_no": F.col("batch_no").cast("int")}
    return placed.select(*[values[c].alias(c) for c in P.STORE_COLUMNS])


def import_feed(spark: SparkSession, data_dir: str, route: str, batch_size: int, load_id: str | None,
                store_root: str | None, mode: str):
    """Load one route's feed into its schema; returns (target_schema, outcome, result, error).

    ``atomic``: one bad record and nothing is written. ``per_batch``: the batches before its own are.
    """
    table = store_table(spark, store_root)
    load_id = load_id or new_load_id()
    found = P.route_rows(spark, data_dir, route)
    known = found[0]["target_schema"] if found else None
    timer = CallTimer(spark, "insert", known)
    try:
        schema = P.resolve_route(spark, data_dir, route, found)
    except BulkError as err:
        timer.record("error")
        return known, "error", None, err
    feed = routed_feed(spark, data_dir).where(F.col("route") == F.lit(route))
    outcome = P.route_outcomes(spark, data_dir, feed, stored_keys(spark, data_dir, table, bool(store_root))).first()
    records, bad, error = outcome["records"] if outcome else 0, outcome and outcome["first_bad"], None
    kept = records
    if bad:
        position = feed.where(F.col("feed_seq") < bad["feed_seq"]).count() + bad["copies"] + 1
        batch = (position - 1) // batch_size + 1
        error = BulkError(f"load rejected at position {position} (batch {batch})", position=position, batch=batch)
        kept = 0 if mode == "atomic" else (batch - 1) * batch_size
    result = None
    if kept:
        starts = batch_starts(feed, "feed_seq", ["route"], batch_size)
        placed = with_batches(feed, starts, "feed_seq", ["route"])
        if bad:
            placed = placed.where(F.col("batch_no") < batch)
            if bad["copies"] and position == kept + 1:
                # The bad record opens a batch and is a copy of the record that ends the batch before it.
                last = feed.where(F.col("feed_seq") == bad["feed_seq"]).limit(1)
                placed = placed.unionByName(last.withColumn("batch_no", F.lit(batch - 1).cast("bigint")))
        result = write_counted(table, store_records(placed, load_id), kept, -(-kept // batch_size))
    elif not bad or mode == "per_batch":
        result = WriteResult(0, 0)
    if error:
        timer.record("error")
        return schema, "error", result, error
    timer.record("success", rows=result.affected_rows, batches=result.batches)
    return schema, "success", result, None


def import_products(spark: SparkSession, data_dir: str, route: str = "north-shop", batch_size: int = 1000,
                    load_id: str | None = None, store_root: str | None = None) -> DataFrame:
    """Atomic bulk load of one route's feed into its tenant schema: all rows or none."""
    schema, outcome, result, err = import_feed(spark, data_dir, route, batch_size, load_id, store_root, "atomic")
    rows = result.affected_rows if result and outcome == "success" else 0
    batches = result.batches if result and outcome == "success" else 0
    first_bad = err.position if err is not None else None
    return spark.createDataFrame([(route, schema, outcome, rows, batches, first_bad)], IMPORT_RESULT)


def import_products_per_batch(spark: SparkSession, data_dir: str, route: str = "north-shop",
                              batch_size: int = 1000, load_id: str | None = None,
                              store_root: str | None = None) -> DataFrame:
    """Bulk load committing batch by batch: batches before the first bad one stay."""
    schema, outcome, result, err = import_feed(spark, data_dir, route, batch_size, load_id, store_root,
                                               "per_batch")
    rows = result.affected_rows if result else 0
    batches = result.batches if result else 0
    failed = err.batch if err is not None else None
    return spark.createDataFrame([(route, schema, outcome, rows, batches, failed)], PER_BATCH_RESULT)


def import_products_all_routes(spark: SparkSession, data_dir: str, batch_size: int = 1000,
                               load_id: str | None = None, store_root: str | None = None) -> DataFrame:
    """Load the whole feed into every route's schema as one all-or-nothing write.

    An unknown or disabled route value anywhere in the feed rejects everything before any
    row is checked; one violation in any route also rejects everything.
    """
    table = store_table(spark, store_root)
    load_id = load_id or new_load_id()
    timer = CallTimer(spark, "insert")
    feed = read_table(spark, data_dir, "product_feed")
    per_value = feed.groupBy("route").agg(F.count(F.lit(1)).alias("n"))
    routes = P.small_dimension(P.tenant_routes(spark, data_dir))
    status = per_value.join(routes, "route", "left").select("route", "target_schema", "enabled", "n")

    def report(outcome: str, written: DataFrame | None = None) -> DataFrame:
        if written is None:
            return status.select("route", "target_schema", F.lit(outcome).alias("outcome"),
                                 F.lit(0).cast("bigint").alias("affected_rows"),
                                 F.lit(0).cast("bigint").alias("batches"))
        n = F.coalesce(F.col("written"), F.lit(0)).cast("bigint")
        return status.join(written, "route", "left").select(
            "route", "target_schema", F.lit(outcome).alias("outcome"), n.alias("affected_rows"),
            F.ceil(n / F.lit(batch_size)).cast("bigint").alias("batches"))

    if status.where(~F.coalesce(F.col("enabled"), F.lit(False))).limit(1).count():
        timer.record("error")
        return report("error")
    routed = routed_feed(spark, data_dir)
    outcomes = materialize(P.route_outcomes(spark, data_dir, routed, stored_keys(spark, data_dir, table, bool(store_root))), "route-outcomes")
    if outcomes.where(F.col("first_bad").isNotNull()).limit(1).count():
        timer.record("error")
        return report("error")
    totals = outcomes.agg(F.sum("records").alias("rows"), F.sum(F.ceil(F.col("records") / batch_size)).alias("batches")).first()
    if totals["rows"]:
        placed = with_batches(routed, batch_starts(routed, "feed_seq", ["route"], batch_size), "feed_seq", ["route"])
        write_counted(table, store_records(placed, load_id), totals["rows"], totals["batches"])
    timer.record("success", rows=totals["rows"] or 0, batches=totals["batches"] or 0)
    return report("success", outcomes.select("route", F.col("records").alias("written")))
