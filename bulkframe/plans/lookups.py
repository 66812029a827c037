"""Lookup jobs: stored products of a caller's tenant schema fetched by key sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from bulkframe.functions.values import is_uuid, name_of
from bulkframe.operators.lookup import bulk_lookup, cast_keys, key_report, raise_null_key
from bulkframe.operators.mapping import struct_or_null
from bulkframe.operators.positions import with_positions
from bulkframe.operators.runlog import CallTimer
from bulkframe.operators.skew import keyed_join
from bulkframe.plans import products as P
from bulkframe.session import materialize
from bulkframe.sources.tables import read_table
from bulkframe.spec import BulkError


def _request(spark: SparkSession, data_dir: str, request_id: int | None):
    keys = read_table(spark, data_dir, "lookup_keys")
    if request_id is None:
        request_id = keys.agg(F.min("request_id")).collect()[0][0]
    return request_id, keys.where(F.col("request_id") == F.lit(request_id))


def _lookup_call(spark: SparkSession, data_dir: str, request_id: int | None, on: list[str],
                 unique_target_key: bool) -> DataFrame:
    """One lookup call: validate the route, check the keys, join, record the call, return rows.

    The call's route, its key count and its first NULL key come from one pass over its keys;
    the route is validated before the store is read and the keys before the join.
    """
    request_id, keys = _request(spark, data_dir, request_id)
    sent, null_key, seen = key_report(keys, on, "key_pos",
                                      {"_bf_lo": F.min("route"), "_bf_hi": F.max("route")})
    if seen["_bf_lo"] is None or seen["_bf_lo"] != seen["_bf_hi"]:
        raise BulkError("a lookup call must come from exactly one route", rule="route")
    route = seen["_bf_lo"]
    timer = CallTimer(spark, "lookup")
    try:
        schema = P.resolve_route(spark, data_dir, route)
        timer.target_schema = schema
        raise_null_key(null_key, "key_pos")
        target = read_table(spark, data_dir, "product_store").where(F.col("target_schema") == F.lit(schema))
        matched = Observation("lookup")
        found = bulk_lookup(target, keys, on, unique_target_key=unique_target_key, position="key_pos", checked=True)
        # The rows written are counted by the write itself, so the run log needs no extra pass.
        found = materialize(found.observe(matched, F.count(F.lit(1)).alias("rows")), "lookup")
    except BulkError:
        timer.record("error")
        raise
    timer.record("success", rows=int(matched.get["rows"]), keys_sent=sent)
    return found


def lookup_products_by_sku(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Stored products of the caller's tenant schema whose sku is in the call's key set."""
    return _lookup_call(spark, data_dir, request_id, ["sku"], unique_target_key=True)


def lookup_products_by_sku_category(spark: SparkSession, data_dir: str,
                                    request_id: int | None = None) -> DataFrame:
    """Stored products whose (sku, category) pair is one key tuple of the call."""
    return _lookup_call(spark, data_dir, request_id, ["sku", "category"], unique_target_key=True)


def lookup_products_by_category(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Stored products by a non-unique key, category: all rows of every matching key."""
    return _lookup_call(spark, data_dir, request_id, ["category"], unique_target_key=False)


# Literal keys of the short-list lookup: the placeholder sku, case and space variants of it,
# and one sku that no tenant stores.
IN_LIST_DEFAULT = ["TMP-000000000", "tmp-000000000", " TMP-000000000", "NO-SUCH-SKU"]


def lookup_products_in_list(spark: SparkSession, data_dir: str, schema: str = "north_shop",
                            skus: list[str] | None = None) -> DataFrame:
    """The key-set lookup's result for a short literal list, as an ``IN`` filter on the scan."""
    store = read_table(spark, data_dir, "product_store").where(F.col("target_schema") == F.lit(schema))
    if skus is None:
        lowest = [r["sku"] for r in store.select("sku").where(F.col("sku").isNotNull())
                  .orderBy("sku").limit(5).collect()]
        skus = IN_LIST_DEFAULT + lowest
    if len(skus) > 1000:
        raise ValueError("a literal key list holds at most 1,000 keys; use a key-set lookup")
    if any(s is None for s in skus):
        raise BulkError("lookup key has a NULL part", position=skus.index(None) + 1, column="sku", rule="null_key")
    return store.where(F.col("sku").isin(sorted(set(skus))))


# A valid UUID key that matches no stored product.
TYPED_KEY_MISS = "ffffffff-ffff-4fff-bfff-ffffffffffff"


def lookup_products_typed_keys(spark: SparkSession, data_dir: str, schema: str = "north_shop") -> DataFrame:
    """Look up by id with keys cast to the UUID type: either case matches, anything else fails.

    Keys are the upper-cased ids of the schema's products whose sku ends in 3, in sku order,
    each given twice, then a key that matches nothing. Positions are computed only to name
    an invalid key.
    """
    store = read_table(spark, data_dir, "product_store").where(F.col("target_schema") == F.lit(schema))
    picked = store.where(F.col("sku").endswith("3")).select(F.upper("id").alias("id"), "sku")
    keys = (picked.select("id", "sku", F.lit(1).alias("copy"))
            .unionByName(picked.select("id", "sku", F.lit(2).alias("copy")))
            .unionByName(spark.createDataFrame([(TYPED_KEY_MISS, None, 3)], "id string, sku string, copy int")))
    invalid = F.col("id").isNull() | ~is_uuid("id")
    if keys.where(invalid).limit(1).count():
        ordered = with_positions(keys.withColumn("_last", F.col("sku").isNull()), ["_last", "sku", "copy"])
        where = ordered.where(invalid).agg(F.min("position")).collect()[0][0]
        raise BulkError(f"lookup key at position {where} is not a UUID", position=where, column="id", rule="type")
    typed = cast_keys(keys.select("id"), store, ["id"], uuid_columns=["id"])
    return bulk_lookup(store, typed, ["id"], unique_target_key=True)


def valid_request_keys(keys: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct ``(request_id, target_schema, sku)`` of calls with an enabled route and no NULL sku.

    ``routes`` holds the enabled ``route, target_schema`` pairs.
    """
    with_null = keys.where(F.col("sku").isNull()).select("request_id").distinct()
    routed = keys.join(routes, "route", "inner")
    valid = keyed_join(routed, with_null, ["request_id"], "left_anti")
    return valid.select("request_id", "target_schema", "sku").distinct()


def answer_requests(keys: DataFrame, routes: DataFrame, store: DataFrame) -> DataFrame:
    """For every valid call in ``keys``, its schema's stored rows whose sku it asked for.

    Repeated keys never repeat rows; calls stay apart even when they ask for the same rows;
    hot keys (one sku asked for by many calls) are split over tasks by adaptive execution.
    """
    joined = keyed_join(valid_request_keys(keys, routes), store, ["target_schema", "sku"], "inner")
    return joined.select("request_id", *P.STORE_COLUMNS)


def _valid_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_request_keys(read_table(spark, data_dir, "lookup_keys"), P.enabled_routes(spark, data_dir))


def lookup_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid lookup call answered in one job: its schema's rows whose sku it asked for."""
    return answer_requests(read_table(spark, data_dir, "lookup_keys"), P.enabled_routes(spark, data_dir),
                           read_table(spark, data_dir, "product_store"))


def lookup_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup call: keys sent, distinct keys, outcome and rows matched."""
    keys = read_table(spark, data_dir, "lookup_keys")
    # Counting per (call, route) first keeps the pass over every key a hash aggregation; the
    # string minimum that names a call's route then runs over one row per call and route.
    per_route = keys.groupBy("request_id", "route").agg(
        F.count(F.lit(1)).alias("_bf_sent"), F.max(F.col("sku").isNull()).alias("_bf_null"))
    per_call = per_route.groupBy("request_id").agg(
        F.min("route").alias("route"), F.sum("_bf_sent").cast("bigint").alias("keys_sent"),
        F.max("_bf_null").alias("has_null"))
    distinct = keys.where(F.col("sku").isNotNull()).select("request_id", "sku").distinct()
    n_distinct = distinct.groupBy("request_id").agg(F.count(F.lit(1)).alias("distinct_keys"))
    routes = P.enabled_routes(spark, data_dir)
    stored = read_table(spark, data_dir, "product_store").groupBy("target_schema", "sku").agg(
        F.count(F.lit(1)).alias("_bf_rows"))
    req = _valid_request_keys(spark, data_dir)
    matched = keyed_join(req, stored, ["target_schema", "sku"], "inner").groupBy("request_id").agg(
        F.sum("_bf_rows").alias("matched"))
    out = (per_call.join(n_distinct, "request_id", "left").join(routes, "route", "left")
           .join(matched, "request_id", "left"))
    error = F.col("target_schema").isNull() | F.col("has_null")
    return out.select(
        "request_id", "route", F.col("keys_sent").cast("bigint"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.when(error, F.lit("error")).otherwise(F.lit("success")).alias("outcome"),
        F.when(error, F.lit(None)).otherwise(F.coalesce("matched", F.lit(0))).cast("bigint").alias("matched_rows"))


def distinct_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call's distinct key tuples with how often each was sent and where first."""
    keys = read_table(spark, data_dir, "lookup_keys").where(F.col("sku").isNotNull())
    return keys.groupBy("request_id", "sku", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"), F.min("key_pos").alias("first_key_pos"))


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls holding a NULL key part, with the first such position and column (sku first)."""
    keys = read_table(spark, data_dir, "lookup_keys")
    sku_null = F.col("sku").isNull()
    bad = keys.where(sku_null | F.col("category").isNull())
    first = bad.groupBy("request_id").agg(F.min(F.struct("key_pos", sku_null.alias("sku_null"))).alias("f"))
    return first.select("request_id", F.col("f.key_pos").alias("key_pos"),
                        F.when(F.col("f.sku_null"), F.lit("sku")).otherwise(F.lit("category")).alias("column"))


def approx_distinct_lookup_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct skus asked for per route, from mergeable HyperLogLog++ sketches."""
    keys = read_table(spark, data_dir, "lookup_keys")
    return keys.groupBy("route").agg(
        F.approx_count_distinct("sku", rsd).cast("double").alias("approx_distinct_skus"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def materialize_products(rows: DataFrame) -> DataFrame:
    """Nested product records rebuilt from flat store rows, inverting the feed mapping."""
    point = struct_or_null({"latitude": F.col("shipping_geo_latitude"), "longitude": F.col("shipping_geo_longitude")})
    shipping = F.when(F.col("shipping_city").isNotNull() | F.col("shipping_geo_latitude").isNotNull()
                      | F.col("shipping_geo_longitude").isNotNull(),
                      F.struct(F.col("shipping_city").alias("city"), point.alias("point")))
    return rows.select(
        "id", "sku", "category", "name", "description",
        F.struct(F.col("price").alias("amount"), F.col("currency").alias("currency")).alias("price"),
        "status", name_of("priority", P.PRIORITY_CODES).alias("priority"), shipping.alias("shipping"),
        F.when(F.col("maker_id").isNotNull(), F.struct(F.col("maker_id").alias("id"))).alias("maker"),
        "stock", "weight_kg", "thumbnail", "available_from", "updated_at")


def lookup_materialize_products(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Nested product records for the rows a sku lookup returns."""
    return materialize_products(lookup_products_by_sku(spark, data_dir, request_id))



# Skus reported per route by the hot-key report.
HOT_KEYS_PER_ROUTE = 10


def lookup_hot_keys(spark: SparkSession, data_dir: str, top: int = HOT_KEYS_PER_ROUTE) -> DataFrame:
    """Per route, the skus asked for by the most lookup calls, to size salting and caching.

    ``calls`` counts the distinct calls asking for a sku, ``keys_sent`` every time it was sent
    (repeats included). Ranks run 1..``top`` per route by calls, then keys sent, then sku, so
    ties are broken the same way every run. NULL keys are not skus and are left out.

    Both counts come from partial aggregations, so a sku asked for by a third of all calls
    costs no more than any other. The rank filter lets Spark keep only the ``top`` best rows of
    each route in every map task before the shuffle, so a busy route never gathers all its
    skus into one task.
    """
    keys = read_table(spark, data_dir, "lookup_keys").where(F.col("sku").isNotNull())
    per_call = keys.groupBy("route", "sku", "request_id").agg(F.count(F.lit(1)).alias("_bf_sent"))
    per_sku = per_call.groupBy("route", "sku").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("_bf_sent").cast("bigint").alias("keys_sent"))
    order = Window.partitionBy("route").orderBy(F.desc("calls"), F.desc("keys_sent"), F.asc("sku"))
    ranked = per_sku.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(top)).select(
        "route", F.col("rank").cast("int"), "sku", F.col("calls").cast("bigint"), "keys_sent")
