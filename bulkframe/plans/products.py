"""The product catalogue: how feed records map onto the tenant product store, and its rules.

Feed records arrive nested (a money struct, an embedded shipping address, a to-one maker
reference, a tag collection). The store holds flat typed rows, one tenant schema per route.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkframe.functions.values import code_of, enum_valid, is_uuid
from bulkframe.operators import checks
from bulkframe.operators.mapping import flat_values, resolve_leaves
from bulkframe.operators.positions import batch_number, with_positions
from bulkframe.operators.skew import keyed_join
from bulkframe.session import materialize
from bulkframe.sources.tables import read_table
from bulkframe.spec import BulkError

# Declared status enum, in declaration order (ordinals 0, 1, 2).
STATUS_VALUES = ["ACTIVE", "DISABLED", "DISCONTINUED"]
# Stored codes of the priority enum.
PRIORITY_CODES = {"HIGH": 9, "MEDIUM": 5, "LOW": 1}
# The sku callers send when they have none yet; it is stored once per schema.
PLACEHOLDER_SKU = "TMP-000000000"

# Stored names of the nested feed fields that do not keep their own name.
FEED_RENAMES = {
    "price.amount": "price",
    "price.currency": "currency",
    "shipping.city": "shipping_city",
    "shipping.point.latitude": "shipping_geo_latitude",
    "shipping.point.longitude": "shipping_geo_longitude",
    "maker.id": "maker_id",
}
FEED_OMIT = ["tags"]

# Columns of the product store, in table order.
STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("target_schema", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(19, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("shipping_city", T.StringType()),
    T.StructField("shipping_geo_latitude", T.DoubleType()),
    T.StructField("shipping_geo_longitude", T.DoubleType()),
    T.StructField("maker_id", T.LongType()),
    T.StructField("stock", T.IntegerType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("thumbnail", T.BinaryType()),
    T.StructField("available_from", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
])
STORE_COLUMNS = STORE_SCHEMA.fieldNames()

# Fields of one COPY CSV record of the store, in order.
COPY_FIELDS = ["id", "sku", "category", "name", "price", "status", "priority", "shipping_city",
               "maker_id", "stock", "weight_kg", "thumbnail", "available_from", "updated_at"]

# Columns a mapped feed row carries, in order, after its feed_seq, position and batch_no.
ROW_COLUMNS = ["id", "target_schema", "sku", "category", "name", "description", "price", "currency",
               "status", "priority", "shipping_city", "shipping_geo_latitude", "shipping_geo_longitude",
               "maker_id", "stock", "weight_kg", "thumbnail", "available_from", "updated_at"]

# Columns a feed load must not leave NULL (the id may be generated instead).
FEED_NOT_NULL = ["sku", "category", "name", "price", "currency", "status"]

# Lookup tables whose planned size is at most this many bytes are broadcast.
MAX_DIMENSION_BYTES = 8 * 1024 * 1024


MAX_DIMENSION_ROWS = 100_000


def planned_size(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, from file sizes; no job runs."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def small_dimension(df: DataFrame, max_bytes: int = MAX_DIMENSION_BYTES) -> DataFrame:
    """Mark a lookup table for broadcast once its size is checked to be small.

    The planned size is used when the plan offers one; otherwise the rows are counted.
    """
    size = planned_size(df)
    if size is not None:
        return F.broadcast(df) if size <= max_bytes else df
    return F.broadcast(df) if df.limit(MAX_DIMENSION_ROWS + 1).count() <= MAX_DIMENSION_ROWS else df


def tenant_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tenant_routes").select("route", "target_schema", "enabled")


def enabled_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that may load and look up, checked small and marked for broadcast."""
    routes = tenant_routes(spark, data_dir).where(F.col("enabled")).select("route", "target_schema")
    return small_dimension(routes)


def route_rows(spark: SparkSession, data_dir: str, route: str) -> list:
    """The tenant_routes rows of ``route`` (at most two are read, enough to see a repeat)."""
    return tenant_routes(spark, data_dir).where(F.col("route") == F.lit(route)).limit(2).collect()


def resolve_route(spark: SparkSession, data_dir: str, route: str, found: list | None = None) -> str:
    """The target schema of an enabled route; unknown and disabled routes are errors.

    ``found`` takes rows already read by :func:`route_rows`, so that no second job runs.
    """
    if found is None:
        found = route_rows(spark, data_dir, route)
    if not found:
        raise BulkError("unknown route", rule="route")
    if len(found) > 1:
        raise BulkError("route is not unique", rule="route")
    if not found[0]["enabled"]:
        raise BulkError("route is disabled", rule="route")
    return found[0]["target_schema"]


def feed_leaves(feed: DataFrame):
    """The resolved mapping of the feed record onto stored columns."""
    record = feed.schema["record"].dataType
    return resolve_leaves(record, FEED_RENAMES, omit=FEED_OMIT)


def feed_converters() -> dict:
    return {"id": F.lower, "priority": lambda c: code_of(c, PRIORITY_CODES)}


def mapped_columns(feed: DataFrame) -> dict[str, Column]:
    """Stored column expressions over ``record``, by stored name."""
    return flat_values("record", feed_leaves(feed), feed_converters())


# Fields of a feed record that no rule looks at.
UNCHECKED_FIELDS = ("description", "shipping", "tags", "weight_kg", "thumbnail", "available_from", "updated_at")


def positioned_feed(spark: SparkSession, data_dir: str, route: str | None = None,
                    stats: dict | None = None, route_checked: bool = False, for_checks: bool = False) -> DataFrame:
    """Feed rows of enabled routes with their one-based position per route in feed_seq order.

    NULL records and redelivered copies take positions too. With ``route`` only that route
    is numbered; it must be enabled, which is checked here unless ``route_checked`` says the
    caller already did. ``stats["rows"]`` receives the number of rows numbered. ``for_checks``
    empties the fields of the record that no rule reads, so that they are neither read nor sorted.
    """
    feed = read_table(spark, data_dir, "product_feed")
    routes = enabled_routes(spark, data_dir)
    if route is not None:
        if not route_checked:
            resolve_route(spark, data_dir, route)
        feed = feed.where(F.col("route") == F.lit(route))
    if for_checks:
        fields = feed.schema["record"].dataType
        feed = feed.withColumn("record", reduce(
            lambda record, name: record.withField(name, F.lit(None).cast(fields[name].dataType)), UNCHECKED_FIELDS, F.col("record")))
    routed = feed.join(routes, "route", "inner").select("route", "target_schema", "feed_seq", "record")
    return with_positions(routed, ["feed_seq"], ["route"], stats=stats)


def map_rows(positioned: DataFrame, batch_size: int) -> DataFrame:
    """Flat typed rows of the non-NULL records, with position and batch number."""
    values = mapped_columns(positioned)
    return positioned.where(F.col("record").isNotNull()).select(
        "route", "feed_seq", "position", batch_number("position", batch_size).alias("batch_no"),
        *[F.col("target_schema") if c == "target_schema" else values[c].alias(c) for c in ROW_COLUMNS])


VIOLATION_CONTEXT = ["route", "position", "feed_seq"]
VIOLATION_COLUMNS = ["route", "position", "feed_seq", "column", "rule", "sqlstate"]


ALL_RULES = ("null_record", "mixed_ids", "type", "not_null", "check", "unique", "foreign_key")
ROW_RULES = ("null_record", "type", "not_null", "check")


def record_rules(feed: DataFrame) -> list:
    """The rules that each feed record must keep on its own, as ``(failed, column, rule, sqlstate)``."""
    record = F.col("record")
    valid = {
        "id": (record.getField("id"), is_uuid(record.getField("id"))),
        "status": (record.getField("status"), enum_valid(record.getField("status"), STATUS_VALUES)),
        "priority": (record.getField("priority"), enum_valid(record.getField("priority"), list(PRIORITY_CODES))),
    }
    mapped = mapped_columns(feed)
    per_record = checks.type_rules(valid) + [
        (mapped[c].isNull(), c, "not_null", checks.NOT_NULL) for c in FEED_NOT_NULL] + [
        (mapped["price"] < 0, "price", "check", checks.CHECK),
        (mapped["stock"] < 0, "stock", "check", checks.CHECK)]
    return [(record.isNull(), None, "null_record", None),
            *((record.isNotNull() & failed, column, rule, state) for failed, column, rule, state in per_record)]


def unique_keys(rows: DataFrame, group: str, *carried: str) -> DataFrame:
    """``group, *carried, kind, key``: the non-NULL sku and lower-cased id of each row, which must not repeat in the group."""
    kinds = F.array(F.struct(F.lit("sku").alias("kind"), F.col("sku").alias("key")),
                    F.struct(F.lit("id").alias("kind"), F.lower("id").alias("key")))
    return rows.select(group, *carried, F.explode(kinds).alias("_bf_key")).select(group, *carried, "_bf_key.*").where(F.col("key").isNotNull())


def route_outcomes(spark: SparkSession, data_dir: str, feed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """``route, records, first_bad`` for each route of a feed, without numbering or sorting its records.

    ``feed`` has ``route, target_schema, feed_seq, record``; ``stored_keys`` are the :func:`unique_keys` per
    ``target_schema`` of the rows already stored. ``first_bad`` is NULL, or the first record that breaks a
    rule as a struct ``feed_seq, copies``: ``copies`` is 1 if a copy of the same message before it broke none.
    """
    def first(seq) -> Column:
        return F.min(F.when(seq.isNotNull(), F.struct(seq.alias("feed_seq"), F.lit(0).alias("copies")))).alias("first_bad")

    seq, record = F.col("feed_seq"), F.col("record")
    broken = reduce(lambda any_so_far, rule: any_so_far | F.coalesce(rule[0], F.lit(False)), record_rules(feed), F.lit(False))
    counts = feed.groupBy("route").agg(
        F.count(F.lit(1)).alias("records"), F.min(F.when(broken, seq)).alias("broken"),
        F.min(F.when(record.isNotNull() & record["id"].isNull(), seq)).alias("generated"),
        F.min(F.when(record["id"].isNotNull(), seq)).alias("assigned"))
    # Of the records with and without an id, those that start later break the policy that the first one sets.
    mixed = F.when(F.col("generated").isNotNull() & F.col("assigned").isNotNull(), F.greatest("generated", "assigned"))
    counts = materialize(counts.select("route", "records", F.least("broken", mixed).alias("bad")), "route-counts")

    values = mapped_columns(feed)
    rows = feed.where(record.isNotNull()).select("route", "target_schema", "feed_seq", *[values[c].alias(c) for c in ("sku", "id", "maker_id")])
    keys = unique_keys(rows, "target_schema", "route", "feed_seq")
    key = ["target_schema", "kind", "key"]
    held = keys.groupBy("route", *key).agg(F.count(F.lit(1)).alias("n"), F.min("feed_seq").alias("first_seq"))
    taken = held.join(stored_keys.select(*key, F.lit(True).alias("stored")), key, "left").where(F.col("stored") | (F.col("n") > 1))
    taken = materialize(taken, "taken-keys")
    again = keys.join(taken.where("n > 1").select("route", *key, "first_seq"), ["route", *key])
    again = again.withColumn("rank", F.row_number().over(Window.partitionBy("route", *key).orderBy("feed_seq"))).where("rank = 2")
    repeated = again.groupBy("route").agg(F.min(F.struct("feed_seq", F.expr("int(feed_seq = first_seq)").alias("copies"))).alias("first_bad"))

    makers = read_table(spark, data_dir, "makers").select("maker_id").distinct()
    dangling = keyed_join(rows.where(F.col("maker_id").isNotNull()).select("route", "feed_seq", "maker_id"), makers, ["maker_id"], "left_anti")
    found = (counts.groupBy("route").agg(first(F.col("bad"))).unionByName(repeated)
             .unionByName(taken.where("stored").groupBy("route").agg(first(F.col("first_seq"))))
             .unionByName(dangling.groupBy("route").agg(first(seq))))
    return counts.select("route", "records").join(found.groupBy("route").agg(F.min("first_bad").alias("first_bad")), "route")


def feed_violations(spark: SparkSession, data_dir: str, positioned: DataFrame, rows: DataFrame,
                    stored: DataFrame | None = None, rules=ALL_RULES) -> DataFrame:
    """Every rule a load of each route would break, by route, position, column and rule.

    ``positioned`` holds all feed rows with positions (NULL records included), ``rows`` the
    mapped rows of the same feed, ``stored`` the rows already in the store. Only the named
    ``rules`` are evaluated.
    """
    rules = set(rules)
    parts = []
    if rules & set(ROW_RULES):
        row_rules = record_rules(positioned)
        row_rules = [r for r in row_rules if r[2] in rules]
        parts.append(checks.row_rule_violations(positioned, VIOLATION_CONTEXT, row_rules))

    if "mixed_ids" in rules:
        parts.append(checks.mixed_id_violations(rows, ["route"], F.col("id"), "position", extra=["feed_seq"]))

    if "unique" in rules:
        if stored is None:
            stored = read_table(spark, data_dir, "product_store")
        stored_keys = stored.join(enabled_routes(spark, data_dir), "target_schema", "inner")
        for column, key in (("sku", F.col("sku")), ("id", F.lower(F.col("id")))):
            existing = stored_keys.select("route", key.alias("_bf_key")).where(F.col("_bf_key").isNotNull())
            parts.append(checks.repeat_violations(rows, VIOLATION_CONTEXT, ["route"], key, column, "position",
                                                  existing=existing))

    if "foreign_key" in rules:
        makers = read_table(spark, data_dir, "makers")
        parts.append(checks.reference_violations(rows, VIOLATION_CONTEXT, "maker_id", makers, "maker_id"))

    out = parts[0].select(*VIOLATION_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*VIOLATION_COLUMNS))
    return out.select(F.col("route"), F.col("position").cast("bigint"), F.col("feed_seq").cast("bigint"),
                      "column", "rule", "sqlstate")
