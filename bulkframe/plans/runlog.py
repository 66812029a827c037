"""Jobs over the run log and the load manifest: metrics and reconciliation of loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.operators import runlog
from bulkframe.operators.runlog import daily_durations, duration_trend
from bulkframe.operators.skew import keyed_join
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table


def bulk_call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call counts, time, rows and batches by operation and outcome, each call counted once."""
    return runlog.summarize(read_table(spark, data_dir, "bulk_calls"))


def approx_call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail call durations by operation and outcome over the run log."""
    return runlog.duration_quantiles(read_table(spark, data_dir, "bulk_calls"))


def call_throughput_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items a second by operation and size, to choose batch sizes and key counts.

    An insert's items are its rows and its size is its rows per batch; a lookup's items and size
    are the keys sent. ``size_class`` is the smallest power of ten, at least 10, that isn't below
    the size. Only successful calls with items, a duration and (inserts) batches count, each once.
    """
    calls = runlog.once_per_call(read_table(spark, data_dir, "bulk_calls").where(F.col("outcome") == "success"))
    insert, lookup = F.col("operation") == "insert", F.col("operation") == "lookup"
    sized = calls.select("operation", "duration_ms", F.when(insert, F.col("rows")).when(lookup, F.col("keys_sent")).alias("items"),
                         F.when(insert, F.col("batches")).when(lookup, F.lit(1)).alias("parts"))
    sized = sized.where((F.col("items") > 0) & (F.col("parts") > 0) & (F.col("duration_ms") > 0))
    # The digits of (size, rounded up, minus one) give the power without any rounding of logarithms.
    digits = F.length(F.expr("(items - 1) div parts").cast("string"))
    return sized.groupBy("operation", F.pow(F.lit(10), digits).cast("bigint").alias("size_class")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("items").alias("items"), F.sum("duration_ms").alias("duration_ms"),
        (F.sum("items") * 1000 / F.sum("duration_ms")).alias("items_per_second"))


def reconcile_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the client says it sent against rows stored, per load and batch.

    Both sides are aggregated first, so the full outer join sees one row per batch and side.
    The store is counted per (load, batch, schema) first, which keeps the pass over every
    stored row a hash aggregation; the schema is then picked over one row per group.
    """
    per_schema = read_table(spark, data_dir, "product_store").groupBy("load_id", "batch_no", "target_schema").agg(
        F.count(F.lit(1)).alias("_bf_rows"))
    stored = per_schema.groupBy("load_id", "batch_no").agg(
        F.sum("_bf_rows").cast("bigint").alias("rows_stored"), F.min("target_schema").alias("stored_schema"))
    logged = read_table(spark, data_dir, "load_manifest").dropDuplicates(["load_id", "batch_no"]).select(
        "load_id", "batch_no", F.col("target_schema").alias("logged_schema"), "rows_sent")
    both = stored.join(logged, ["load_id", "batch_no"], "full_outer")
    status = (F.when(F.col("rows_stored").isNull(), F.lit("not_stored"))
              .when(F.col("rows_sent").isNull(), F.lit("not_logged"))
              .when(F.col("rows_sent") == F.col("rows_stored"), F.lit("match"))
              .otherwise(F.lit("count_mismatch")))
    return both.select(
        "load_id", F.col("batch_no").cast("int"),
        F.coalesce("stored_schema", "logged_schema").alias("target_schema"),
        F.col("rows_sent").cast("bigint"), F.coalesce("rows_stored", F.lit(0)).cast("bigint").alias("rows_stored"),
        status.alias("status"))


def reconcile_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: batches and rows sent against stored, and whether every batch matches."""
    b = reconcile_load_batches(spark, data_dir)
    return b.groupBy("load_id").agg(
        F.count("rows_sent").cast("bigint").alias("batches_logged"),
        F.count(F.when(F.col("rows_stored") > 0, F.lit(1))).cast("bigint").alias("batches_stored"),
        F.coalesce(F.sum("rows_sent"), F.lit(0)).cast("bigint").alias("rows_sent"),
        F.sum("rows_stored").cast("bigint").alias("rows_stored"),
        F.bool_and(F.col("status") == "match").alias("reconciled"))


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken NOT NULL, CHECK, UNIQUE and foreign-key rules among the stored products.

    Counts by ``(target_schema, id, sku, rule)``. Repeated keys are found by one aggregation
    per key and joined back, which adaptive execution splits at a hot key.
    """
    store = read_table(spark, data_dir, "product_store")
    key = ["target_schema", "id", "sku"]
    not_null = F.lit(False)
    for c in ("id", "sku", "category", "name", "price", "currency", "status"):
        not_null = not_null | F.col(c).isNull()
    row_level = store.select(*key, F.explode(F.array_compact(F.array(
        F.when(not_null, F.lit("not_null")),
        F.when((F.col("price") < 0) | (F.col("stock") < 0), F.lit("check"))))).alias("rule"))
    parts = [row_level]
    for rule, value in (("unique_id", F.lower(F.col("id"))), ("unique_sku", F.col("sku"))):
        keyed = store.select(*key, value.alias("_bf_k")).where(F.col("_bf_k").isNotNull())
        repeated = keyed.groupBy("target_schema", "_bf_k").agg(F.count(F.lit(1)).alias("_bf_n")).where(
            F.col("_bf_n") > 1).select("target_schema", "_bf_k")
        members = keyed_join(keyed, repeated, ["target_schema", "_bf_k"], "left_semi")
        parts.append(members.select(*key, F.lit(rule).alias("rule")))
    makers = read_table(spark, data_dir, "makers").select("maker_id").distinct()
    refs = store.where(F.col("maker_id").isNotNull()).select(*key, "maker_id")
    parts.append(keyed_join(refs, makers, ["maker_id"], "left_anti").select(*key, F.lit("foreign_key").alias("rule")))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return allv.groupBy(*key, "rule").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def tenant_store_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, products, loads and batches per tenant schema of the store, to plan partitions.

    ``products`` counts distinct ids (copies of a row share one), ``loads`` distinct load ids
    and ``batches`` distinct (load, batch) pairs; ``first_update`` and ``last_update`` bound
    the rows' ``updated_at``. Every count is exact: Spark expands the distinct counts into
    partial aggregations on (schema, value), so a schema holding a third of the store is
    spread over many tasks.
    """
    store = read_table(spark, data_dir, "product_store")
    return store.groupBy("target_schema").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.countDistinct("id").alias("products"),
        F.countDistinct("load_id").alias("loads"),
        F.countDistinct("load_id", "batch_no").alias("batches"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"))


def call_duration_trend(spark: SparkSession, data_dir: str, days: int = 28, output: str | None = None) -> DataFrame:
    """Day by day, how long bulk calls took against the ``days`` days before.

    Only successful calls count. The daily summaries are stored under ``output``, where they answer any other
    range of days too; the trend itself reads nothing else.
    """
    output = output or work_dir(spark, "call-durations")
    daily_durations(read_table(spark, data_dir, "bulk_calls")).write.parquet(output)
    return duration_trend(spark.read.parquet(output), days)
