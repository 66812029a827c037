"""The next version of the product store, with the newest feed values applied.

Loads only append, so changed products can't be updated in place. The new version is written beside the
current store, which stays as it is until readers switch over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.operators.runlog import CallTimer
from bulkframe.plans import products as P
from bulkframe.plans.merges import COMPARED_COLUMNS, newest_records
from bulkframe.session import materialize, work_dir
from bulkframe.sources.tables import read_table

# Rules that a record must keep to change a product; its id isn't used.
VALUE_RULES = ("type", "not_null", "check", "foreign_key")


def refresh_product_store(spark: SparkSession, data_dir: str, load_id: str = "refresh", output: str | None = None) -> DataFrame:
    """Write and return the store with each product as its newest feed record has it.

    Only the newest record of a schema's sku counts. If it breaks a rule the product stays unchanged, and the record
    goes to ``output/quarantine`` with the rule. Changed rows take ``load_id`` and, unless NULL, the record's update
    time; a second run over the result changes nothing. New skus are left to imports.
    """
    output, timer = output or work_dir(spark, "store-refresh"), CallTimer(spark, "insert")
    # Several routes may write to one schema.
    newest = newest_records(spark, data_dir).groupBy("target_schema", F.col("record.sku").alias("sku")).agg(
        F.max_by(F.struct("route", "feed_seq", "position", "record"), "feed_seq").alias("newest")).select("target_schema", "newest.*")
    newest = materialize(newest, "newest-records")
    rows = P.map_rows(newest, 1)
    broken = P.feed_violations(spark, data_dir, newest, rows, rules=VALUE_RULES).where(~F.col("column").eqNullSafe("id"))
    broken = materialize(broken.select("route", "feed_seq", "column", "rule"), "broken-rules")
    broken.write.parquet(f"{output}/quarantine")

    fresh = rows.join(broken, "feed_seq", "left_anti").select("target_schema", "sku", F.struct("updated_at", *COMPARED_COLUMNS).alias("new"))
    stored = read_table(spark, data_dir, "product_store").select(*P.STORE_COLUMNS).join(fresh, ["target_schema", "sku"], "left")
    same = F.lit(True)
    for column in COMPARED_COLUMNS:
        same = same & F.col(column).eqNullSafe(F.col("new")[column])
    changed = stored.withColumn("changed", F.col("new").isNotNull() & ~same)
    value = {c: F.col("new")[c] for c in COMPARED_COLUMNS} | {
        "updated_at": F.coalesce(F.col("new")["updated_at"], "updated_at"), "load_id": F.lit(load_id), "batch_no": F.lit(1)}
    changed.select(*[F.when(F.col("changed"), value[c]).otherwise(F.col(c)).alias(c) if c in value else F.col(c) for c in P.STORE_COLUMNS]
                   ).write.parquet(f"{output}/store")
    version = spark.read.schema(P.STORE_SCHEMA).parquet(f"{output}/store")
    rows_changed = version.where(F.col("load_id") == load_id).count()
    timer.record("success", rows=rows_changed, batches=min(rows_changed, 1))
    return version
