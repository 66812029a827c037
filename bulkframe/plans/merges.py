"""Imports that compare what arrives with what is stored, so that repeating them is safe.

A bulk load only appends. These jobs first find out which products a tenant already has, append
the missing ones in one write, and report what became of every candidate.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkframe.functions.values import generated_uuid
from bulkframe.operators import checks
from bulkframe.operators.load import bulk_insert, write_counted
from bulkframe.operators.positions import batch_number, with_positions
from bulkframe.operators.runlog import CallTimer
from bulkframe.operators.skew import keyed_join
from bulkframe.plans import products as P
from bulkframe.plans.loads import append_numbered, new_load_id, store_table, stored_rows
from bulkframe.session import materialize, work_dir
from bulkframe.sources.store import PartitionedTable
from bulkframe.sources.tables import read_table
from bulkframe.spec import BulkError

log = logging.getLogger(__name__)

COMPARED_COLUMNS = ["category", "name", "description", "price", "currency", "status", "priority", "shipping_city",
                    "shipping_geo_latitude", "shipping_geo_longitude", "maker_id", "stock", "weight_kg", "thumbnail",
                    "available_from"]
MAKER_SCHEMA = T.StructType([
    T.StructField("maker_id", T.LongType()),
    T.StructField("maker_code", T.StringType()),
    T.StructField("maker_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])


def newest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``route, target_schema, feed_seq, position, record``: each enabled route's newest record of a sku.

    Partial aggregation keeps one record per sku and task, so a sku that fills the feed, such as
    the placeholder, moves no more rows than any other. ``position`` counts from 1, as loads do.
    """
    feed = read_table(spark, data_dir, "product_feed").where(F.col("record.sku").isNotNull())
    newest = feed.join(P.enabled_routes(spark, data_dir), "route").groupBy("route", "target_schema", F.col("record.sku").alias("sku")).agg(
        F.max("feed_seq").alias("feed_seq"), F.max_by(F.col("record").dropFields("tags"), "feed_seq").alias("record"))
    return newest.select("route", "target_schema", "feed_seq", (F.col("feed_seq") + 1).alias("position"), "record")


def compare_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns in which a stored product differs from its newest feed record.

    One row per stored row and column. NULL equals only NULL, NaN equals NaN; text compares exactly.
    """
    fresh = P.map_rows(newest_records(spark, data_dir), 1).select(
        "route", "target_schema", "sku", "feed_seq", F.struct(*COMPARED_COLUMNS).alias("_bf_new"))
    stored = read_table(spark, data_dir, "product_store").select("target_schema", "sku", "id", *COMPARED_COLUMNS)
    both = stored.join(fresh, ["target_schema", "sku"])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_bf_new").getField(c)), F.lit(c)) for c in COMPARED_COLUMNS]))
    return both.select("route", "id", "sku", "feed_seq", F.explode(changed).alias("column"))


def unusable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that name no product of an enabled route, with the rule they break."""
    routes = P.enabled_routes(spark, data_dir).select("route", F.lit(True).alias("_bf_open"))
    feed = read_table(spark, data_dir, "product_feed").select(
        "route", "feed_seq", F.col("record").isNull().alias("_bf_null"), F.col("record.sku").isNull().alias("_bf_nameless"))
    rule = (F.when(F.col("_bf_open").isNull(), F.lit("route")).when(F.col("_bf_null"), F.lit("null_record"))
            .when(F.col("_bf_nameless"), F.lit("not_null")))
    column = F.when(rule == "route", F.lit("route")).when(rule == "not_null", F.lit("sku"))
    return feed.join(routes, "route", "left").select(
        "route", "feed_seq", column.alias("column"), rule.alias("rule")).where(F.col("rule").isNotNull()).distinct()


def import_new_products(spark: SparkSession, data_dir: str, batch_size: int = 1000, load_id: str | None = None,
                        store_root: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Append every tenant's new products from the feed; return what became of each candidate.

    Candidates are the newest records per route and sku. ``stored``: the tenant has the sku
    already. ``rejected``: the record breaks a type, NOT NULL, CHECK or reference rule, or its id
    belongs to a stored row or an earlier candidate. All others are ``appended``, in one write for
    all schemas; a missing id is generated. Broken rules, and messages that name no product of an
    enabled route, are appended to ``quarantine`` (a fresh folder by default) under the load's id.
    """
    table = store_table(spark, store_root)
    load_id = load_id or new_load_id()
    timer = CallTimer(spark, "insert")
    newest = materialize(newest_records(spark, data_dir), "newest-records")
    rows = P.map_rows(newest, 1)
    stored = stored_rows(spark, data_dir, table).join(P.enabled_routes(spark, data_dir), "target_schema")
    broken = P.feed_violations(spark, data_dir, newest, rows, rules=("type", "not_null", "check", "foreign_key")).unionByName(
        checks.repeat_violations(rows, P.VIOLATION_CONTEXT, ["route"], F.col("id"), "id", "position",
                                 existing=stored.select("route", F.lower("id").alias("_bf_key"))))
    broken = materialize(broken.select("route", "feed_seq", "column", "rule"), "broken-rules")

    held = stored.select("route", "sku", F.lit(True).alias("_bf_held")).distinct()
    bad = broken.select("route", "feed_seq", F.lit(True).alias("_bf_bad")).distinct()
    outcome = F.when(F.col("_bf_held"), F.lit("stored")).when(F.col("_bf_bad"), F.lit("rejected")).otherwise(F.lit("appended"))
    judged = keyed_join(keyed_join(rows.select("route", "sku", "feed_seq"), held, ["route", "sku"], "left"), bad, ["route", "feed_seq"], "left")
    judged = materialize(judged.select("route", "sku", "feed_seq", outcome.alias("outcome")), "new-products")

    rejected = judged.where(F.col("outcome") == "rejected").select("route", "feed_seq")
    aside = keyed_join(broken, rejected, ["route", "feed_seq"], "left_semi").unionByName(unusable_messages(spark, data_dir))
    aside.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(quarantine or work_dir(spark, "feed-quarantine"))

    fresh = keyed_join(rows.drop("position", "batch_no"), judged.where(F.col("outcome") == "appended").select("route", "feed_seq"),
                       ["route", "feed_seq"], "left_semi")
    stats: dict = {}
    numbered = with_positions(fresh, ["feed_seq"], ["route"], stats=stats)
    new_id = generated_uuid(F.lit(uuid.uuid4().hex), F.col("route"), F.col("feed_seq"))  # random, but fixed for this load
    stamped = numbered.select(
        *[F.coalesce("id", new_id).alias(c) if c == "id" else
          F.lit(load_id).alias(c) if c == "load_id" else
          batch_number("position", batch_size).cast("int").alias(c) if c == "batch_no" else F.col(c)
          for c in P.STORE_COLUMNS])
    batches = stamped.select("target_schema", "batch_no").distinct().count()
    try:
        result = write_counted(table, stamped, stats["rows"], batches)
    except Exception:
        timer.record("error")
        raise
    timer.record("success", rows=result.affected_rows, batches=result.batches)
    return judged


def merge_tenant_schemas(spark: SparkSession, data_dir: str, source: str = "lake_market", target: str = "north_shop",
                         batch_size: int = 1000, load_id: str | None = None, store_root: str | None = None) -> DataFrame:
    """Append one schema's products that another lacks; return what became of each source row.

    ``present``: the target holds a row with this id and sku. ``id_taken`` and ``sku_taken``: it
    holds only one of them. ``appended``: neither, so the row is added. A second run appends nothing.
    """
    table = store_table(spark, store_root)
    timer = CallTimer(spark, "insert", target)
    stored = stored_rows(spark, data_dir, table)
    rows = stored.where(F.col("target_schema") == F.lit(source))
    held = stored.where(F.col("target_schema") == F.lit(target)).select("id", "sku")
    judged = rows.select("id", "sku")
    for flag, on in (("_bf_row", ["id", "sku"]), ("_bf_id", ["id"]), ("_bf_sku", ["sku"])):
        judged = keyed_join(judged, held.select(*on).distinct().withColumn(flag, F.lit(True)), on, "left")
    outcome = (F.when(F.col("_bf_row"), F.lit("present")).when(F.col("_bf_id"), F.lit("id_taken"))
               .when(F.col("_bf_sku"), F.lit("sku_taken")).otherwise(F.lit("appended")))
    judged = materialize(judged.select("id", "sku", outcome.alias("outcome")), "schema-merge")
    missing = judged.where(F.col("outcome") == "appended").select(F.col("id").alias("_bf_i"), F.col("sku").alias("_bf_s"))
    new = rows.join(missing, F.col("id").eqNullSafe(F.col("_bf_i")) & F.col("sku").eqNullSafe(F.col("_bf_s")), "left_semi")
    try:
        result = append_numbered(table, new, ["sku", "id"], load_id or new_load_id(), batch_size, target)
    except Exception:
        timer.record("error")
        raise
    timer.record("success", rows=result.affected_rows, batches=result.batches)
    return judged


def import_suppliers_as_makers(spark: SparkSession, data_dir: str, makers_root: str | None = None,
                               batch_size: int = 1000) -> DataFrame:
    """Load all suppliers as makers, all or none, and return the whole makers table afterwards.

    The load gives code, name and country; the table fills what it omits: ids go on from the
    largest stored one in supplier order, and the creation time is that of the load. A missing name
    or a repeated code, within the load or among stored makers, leaves the table as it was.
    ``makers_root`` holds the makers appended so far (a fresh folder by default).
    """
    table = PartitionedTable(spark, makers_root or work_dir(spark, "makers"), MAKER_SCHEMA, ())

    def makers() -> DataFrame:
        return read_table(spark, data_dir, "makers").select(*MAKER_SCHEMA.fieldNames()).unionByName(table.read())

    timer = CallTimer(spark, "insert", "makers")
    stats: dict = {}
    suppliers = with_positions(read_table(spark, data_dir, "supplier").select("s_suppkey", "s_name", "s_nationkey"), ["s_suppkey"], stats=stats)
    nations = P.small_dimension(read_table(spark, data_dir, "nation").select(F.col("n_nationkey").alias("s_nationkey"), "n_name"))
    last_id = makers().agg(F.max("maker_id")).collect()[0][0] or 0
    rows = suppliers.join(nations, "s_nationkey", "left").select(
        "position", batch_number("position", batch_size).alias("batch_no"), (F.col("position") + last_id).alias("maker_id"),
        F.concat(F.lit("SUP-"), F.col("s_suppkey").cast("string")).alias("maker_code"), F.col("s_name").alias("maker_name"),
        F.col("n_name").alias("country"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("created_at"))
    broken = checks.row_rule_violations(rows, ["position"], checks.not_null_rules(["maker_name"])).unionByName(
        checks.repeat_violations(rows, ["position"], [], F.col("maker_code"), "maker_code", "position",
                                 existing=makers().select(F.col("maker_code").alias("_bf_key"))))
    try:
        result = bulk_insert(table, rows, broken, batch_size=batch_size, positioned=stats["rows"])
    except BulkError as err:
        log.warning("no supplier was imported: %s", err)
        timer.record("error")
    else:
        timer.record("success", rows=result.affected_rows, batches=result.batches)
    return makers()
