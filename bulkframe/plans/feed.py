"""Jobs over the product feed: mapping, the checks a load runs, and load batch planning."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions.values import code_of, enum_ordinal, enum_valid, generated_uuid
from bulkframe.operators.mapping import leaves_frame, resolve_leaves
from bulkframe.operators.positions import batch_ranges
from bulkframe.plans import products as P
from bulkframe.sources.tables import read_table


def distinct_records(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """``columns`` of one feed row per feed_seq with a non-NULL record.

    Redelivered copies are identical, so any copy stands. The columns are projected before
    de-duplicating, so the scan reads only the nested fields they use.
    """
    feed = read_table(spark, data_dir, "product_feed")
    return feed.where(F.col("record").isNotNull()).select("feed_seq", *columns).dropDuplicates(["feed_seq"])


def map_feed_to_rows(spark: SparkSession, data_dir: str, route: str = "north-shop",
                     batch_size: int = 1000) -> DataFrame:
    """Flatten one route's nested feed records into typed store rows with positions and batches."""
    positioned = P.positioned_feed(spark, data_dir, route)
    return P.map_rows(positioned, batch_size).drop("route")


def feed_violation_report(spark: SparkSession, data_dir: str, rules=P.ALL_RULES) -> DataFrame:
    """Every violation each enabled route's load would hit, by position, column and rule."""
    positioned = P.positioned_feed(spark, data_dir, for_checks=True)
    rows = P.map_rows(positioned, 1000)
    return P.feed_violations(spark, data_dir, positioned, rows, rules=rules)


def check_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL input records by route and position (a record of NULL fields is not one)."""
    return feed_violation_report(spark, data_dir, rules=["null_record"])


def check_mixed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the first record whose id choice differs from the first record's."""
    return feed_violation_report(spark, data_dir, rules=["mixed_ids"])


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed UUIDs and enum names outside their declared value lists."""
    return feed_violation_report(spark, data_dir, rules=["type"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the columns the store declares NOT NULL."""
    return feed_violation_report(spark, data_dir, rules=["not_null"])


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the store's CHECK rules (negative price or stock)."""
    return feed_violation_report(spark, data_dir, rules=["check"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated sku or id within each route's load and against the route's stored rows."""
    return feed_violation_report(spark, data_dir, rules=["unique"])


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maker references that point to no maker."""
    return feed_violation_report(spark, data_dir, rules=["foreign_key"])


def first_violation_by_route(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """What each route's atomic load would report: rows, violations, first bad position and batch."""
    violations = feed_violation_report(spark, data_dir)
    per_route = violations.groupBy("route").agg(
        F.count(F.lit(1)).alias("violations"), F.min("position").alias("first_bad_position"))
    feed = read_table(spark, data_dir, "product_feed")
    rows = feed.groupBy("route").agg(F.count(F.lit(1)).alias("rows"))
    routes = P.enabled_routes(spark, data_dir).select("route")
    out = routes.join(rows, "route", "left").join(per_route, "route", "left")
    first = F.col("first_bad_position")
    return out.select(
        "route", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        first.cast("bigint").alias("first_bad_position"),
        (F.floor((first - 1) / batch_size) + 1).cast("bigint").alias("first_bad_batch"))


def unknown_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every feed route value as enabled, disabled or unknown (exact match)."""
    feed = read_table(spark, data_dir, "product_feed")
    per_value = feed.groupBy("route").agg(F.count(F.lit(1)).alias("rows"),
                                          F.min("feed_seq").alias("first_feed_seq"))
    routes = P.small_dimension(P.tenant_routes(spark, data_dir))
    joined = per_value.join(routes, "route", "left")
    status = (F.when(F.col("enabled").isNull(), F.lit("unknown"))
              .when(F.col("enabled"), F.lit("enabled")).otherwise(F.lit("disabled")))
    return joined.select("route", status.alias("status"), "target_schema",
                         F.col("rows").cast("bigint"), F.col("first_feed_seq").cast("bigint"))


def id_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled route: keep caller-assigned ids, or omit the id column to generate them.

    The first non-NULL record in feed_seq order decides; found by a partial aggregation.
    """
    feed = read_table(spark, data_dir, "product_feed").where(F.col("record").isNotNull())
    rid = F.col("record").getField("id")
    stats = feed.groupBy("route").agg(
        F.min(F.struct("feed_seq", rid.isNull().alias("generated"))).alias("_first"),
        F.count(F.lit(1)).alias("records"),
        F.count(rid).alias("with_id"))
    routes = P.enabled_routes(spark, data_dir).select("route")
    out = routes.join(stats, "route", "left")
    policy = (F.when(F.col("_first").isNull(), F.lit(None).cast("string"))
              .when(F.col("_first.generated"), F.lit("generated")).otherwise(F.lit("assigned")))
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    with_id = F.coalesce("with_id", F.lit(0)).cast("bigint")
    return out.select("route", policy.alias("policy"), policy.eqNullSafe("assigned").alias("keeps_id"),
                      records.alias("records"), with_id.alias("with_id"), (records - with_id).alias("without_id"))


def import_batch_manifest(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Every route value's feed cut into consecutive batches with position ranges and row counts.

    Positions are consecutive, so the batches follow from each route's row count.
    """
    feed = read_table(spark, data_dir, "product_feed")
    counts = feed.groupBy("route").agg(F.count(F.lit(1)).alias("n"))
    return batch_ranges(counts, "n", batch_size, ["route"])


def enum_to_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status stored by its constant name, flagged when outside the declared values."""
    status = F.col("status")
    return distinct_records(spark, data_dir, F.col("record").getField("status").alias("status")).select(
        "feed_seq", status, enum_valid(status, P.STATUS_VALUES).alias("valid"))


def enum_to_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status stored as its zero-based declared position; unknown names are flagged, not stored."""
    status = F.col("status")
    return distinct_records(spark, data_dir, F.col("record").getField("status").alias("status")).select(
        "feed_seq", enum_ordinal(status, P.STATUS_VALUES).alias("status_ordinal"),
        enum_valid(status, P.STATUS_VALUES).alias("valid"))


def convert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write converters: the money struct to amount and currency, priority names to codes."""
    rec = F.col("record")
    picked = distinct_records(spark, data_dir, rec.getField("price").alias("money"),
                              rec.getField("priority").alias("priority_name"))
    priority = F.col("priority_name")
    return picked.select(
        "feed_seq", F.col("money").getField("amount").alias("price"),
        F.col("money").getField("currency").alias("currency"),
        code_of(priority, P.PRIORITY_CODES).alias("priority"),
        (priority.isNull() | priority.isin(list(P.PRIORITY_CODES))).alias("priority_valid"))


def flatten_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded shipping address as prefixed flat columns; a NULL parent nulls its leaves."""
    ship = F.col("record").getField("shipping")
    point = ship.getField("point")
    return distinct_records(spark, data_dir, ship.getField("city").alias("shipping_city"),
                            point.getField("latitude").alias("shipping_geo_latitude"),
                            point.getField("longitude").alias("shipping_geo_longitude"))


def project_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The to-one maker reference replaced by its key; the parent table is not read."""
    return distinct_records(spark, data_dir, F.col("record").getField("maker").getField("id").alias("maker_id"))


def project_insertable(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each leaf field of the feed record is stored, resolved from the schema alone."""
    feed = read_table(spark, data_dir, "product_feed")
    leaves = resolve_leaves(feed.schema["record"].dataType, P.FEED_RENAMES, omit=P.FEED_OMIT)
    return leaves_frame(spark, leaves)


def fill_omitted_columns(spark: SparkSession, data_dir: str, route: str = "pine-outlet",
                         namespace: str | None = None) -> DataFrame:
    """Generated identifiers for records without an id; assigned ids are kept lower-cased.

    Generated ids are version-4 UUIDs that hold a random part drawn once for each call, so they
    differ from all stored ids and those of other calls, and a retried task gives the same value.
    A ``namespace`` takes the random part's place. Other columns are never filled in.
    """
    namespace = namespace or uuid.uuid4().hex
    P.resolve_route(spark, data_dir, route)
    feed = read_table(spark, data_dir, "product_feed").where(
        (F.col("route") == F.lit(route)) & F.col("record").isNotNull())
    rec = feed.select("feed_seq", F.col("record").getField("id").alias("raw_id")).dropDuplicates(["feed_seq"])
    rid = F.col("raw_id")
    return rec.select(
        "feed_seq",
        F.when(rid.isNull(), generated_uuid(F.lit(namespace), F.lit(route), F.col("feed_seq")))
        .otherwise(F.lower(rid)).alias("id"),
        rid.isNull().alias("id_generated"))
