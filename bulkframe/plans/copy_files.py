"""Jobs over COPY CSV files: loading, quarantine, lossless round trip, and atomic imports."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions.copy_text import copy_line
from bulkframe.functions.values import enum_valid
from bulkframe.operators.claims import resolve_first_claims
from bulkframe.operators.mapping import complete_rows
from bulkframe.operators.runlog import RUN_LOG_SCHEMA, default_log_root
from bulkframe.operators.skew import keyed_join
from bulkframe.plans import products as P
from bulkframe.plans.exports import copy_lines, write_copy_files
from bulkframe.plans.loads import store_table, stored_rows
from bulkframe.session import materialize, work_dir
from bulkframe.sources import copy_csv as C
from bulkframe.sources.copy_ranges import parse_large_files
from bulkframe.sources.tables import read_table
from bulkframe.spec import BulkError

log = logging.getLogger(__name__)

# The fields of one product record in a COPY file, in order, with their stored types.
PRODUCT_FIELDS = [C.CopyField(f, P.STORE_SCHEMA[f].dataType, uuid=(f == "id")) for f in P.COPY_FIELDS]
LOADED_COLUMNS = ["file_name", "record_no", "target_schema", *P.COPY_FIELDS]
# Columns an imported file row must not leave NULL: all that the store declares NOT NULL and a file holds.
FILE_NOT_NULL = ["id", "sku", "category", "name", "price", "status", "updated_at"]
# What the store puts into a column that files leave out, where that isn't NULL.
DEFAULT_CURRENCY = "EUR"
# Why a file import fails, in the order the first applicable reason is reported.
FILE_REASONS = ["quarantine", "route", "not_null", "check", "type", "unique", "foreign_key"]


def parse_product_files(files: DataFrame) -> DataFrame:
    """Parse ``file_name, target_schema, content`` rows as product COPY files."""
    return C.parse_files(files.select("file_name", "target_schema", "content"), PRODUCT_FIELDS)


def parsed_copy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_product_files(read_table(spark, data_dir, "copy_files"))


def load_copy_csv_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load every COPY file that parses whole and return the loaded rows.

    Rows are appended under ``output/rows``, one folder for each target schema. Files with a bad
    record give no rows and are appended to ``output/quarantine`` with the record and the reason.
    ``output`` is a fresh folder by default, and may already hold earlier loads.
    """
    output = output or work_dir(spark, "copy-load")
    parsed = materialize(parsed_copy_files(spark, data_dir), "copy-parsed")
    rows = C.loaded_rows(parsed, PRODUCT_FIELDS).select(*LOADED_COLUMNS)
    rows.write.mode("append").partitionBy("target_schema").parquet(f"{output}/rows")
    C.quarantined_files(parsed).write.mode("append").parquet(f"{output}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{output}/rows").select(*LOADED_COLUMNS)


def restore_exported_products(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the store as one large COPY file for each schema and partition, and load the files back.

    A restore reads such files in byte ranges over many tasks, wherever their quoted line breaks lie. Returns
    the restored rows in COPY field order; a file that doesn't parse whole fails the job.
    """
    path = path or work_dir(spark, "copy-backup")
    write_copy_files(copy_lines(read_table(spark, data_dir, "product_store")), path, max_lines=0)
    rows, bad = parse_large_files(spark, path, PRODUCT_FIELDS)
    first = bad.first()
    if first is not None:
        raise BulkError(f"record {first['record_no']} of an exported file does not load", position=first["record_no"], rule=first["reason"])
    return rows.select("target_schema", *P.COPY_FIELDS)


def copy_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """COPY files that fail to parse or convert, with the first bad record and the reason."""
    return C.quarantined_files(parsed_copy_files(spark, data_dir))


def copy_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored product to COPY CSV, parse it back, and list fields that changed.

    Each line is parsed as one record; NaN equals NaN, NULL equals NULL, and empty text
    differs from both NULL and ``\\N``. With a correct encoding the result is empty.
    """
    store = read_table(spark, data_dir, "product_store")
    lined = store.select("target_schema", "id", *P.COPY_FIELDS,
                         copy_line(store.schema, P.COPY_FIELDS).alias("_bf_line"))
    rec = C.parse_lines(lined, "_bf_line", PRODUCT_FIELDS, "_bf_p")
    bad_record = F.col("_bf_p.reason").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(bad_record | ~F.col(f).eqNullSafe(F.col("_bf_p").getField(f)), F.lit(f)) for f in P.COPY_FIELDS]))
    return rec.select("target_schema", "id", F.explode(changed).alias("column"))


def _file_keys(rows: DataFrame) -> DataFrame:
    """``file_name, key`` claims of file rows: the sku and the lower-cased id, per schema."""
    sku = F.concat_ws("\u0001", F.col("target_schema"), F.lit("sku"), F.col("sku"))
    rid = F.concat_ws("\u0001", F.col("target_schema"), F.lit("id"), F.lower(F.col("id")))
    return (rows.select("file_name", F.when(F.col("sku").isNotNull(), sku).alias("key"))
            .unionByName(rows.select("file_name", F.when(F.col("id").isNotNull(), rid).alias("key")))
            .where(F.col("key").isNotNull()))


def _flag(column: str):
    """A per-file rule flag that is false when the file has no row for that rule."""
    return F.coalesce(F.col(column), F.lit(False))


def import_copy_files(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Import COPY files into the store, each file atomic, in file name order.

    A file is written only if it parses, its schema is an enabled tenant schema, and no row
    breaks a store rule: NOT NULL, CHECK, the status enum, UNIQUE (within the file, against
    stored rows, and against rows written by an earlier file) or the maker reference.
    """
    table = store_table(spark, store_root)
    parsed = materialize(parsed_copy_files(spark, data_dir), "copy-import")
    files = parsed.select("file_name", "target_schema", F.col("reason").isNotNull().alias("quarantine"))
    schemas = P.enabled_routes(spark, data_dir).select("target_schema").distinct().withColumn("_bf_ok", F.lit(True))
    files = files.join(schemas, "target_schema", "left").withColumn(
        "route", ~F.coalesce("_bf_ok", F.lit(False))).drop("_bf_ok")
    rows = C.loaded_rows(parsed, PRODUCT_FIELDS)

    null_any = F.lit(False)
    for c in FILE_NOT_NULL:
        null_any = null_any | F.col(c).isNull()
    row_flags = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(null_any).alias("not_null"),
        F.max(F.coalesce((F.col("price") < 0) | (F.col("stock") < 0), F.lit(False))).alias("check"),
        F.max(F.coalesce(~enum_valid("status", P.STATUS_VALUES), F.lit(False))).alias("type"))

    claims = _file_keys(rows)
    in_file = claims.groupBy("file_name", "key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    stored = stored_rows(spark, data_dir, table)
    stored_claims = _file_keys(stored.withColumn("file_name", F.lit(None).cast("string"))).select("key").distinct()
    against_store = keyed_join(claims, stored_claims, ["key"], "left_semi").select("file_name")
    repeated = in_file.select("file_name").unionByName(against_store).distinct().withColumn("_bf_u", F.lit(True))
    makers = read_table(spark, data_dir, "makers").select("maker_id").distinct()
    dangling = keyed_join(rows.where(F.col("maker_id").isNotNull()).select("file_name", "maker_id"), makers,
                           ["maker_id"], "left_anti").select("file_name").distinct().withColumn("_bf_fk", F.lit(True))

    status = (files.join(row_flags, "file_name", "left").join(repeated, "file_name", "left")
              .join(dangling, "file_name", "left"))
    static_bad = F.lit(False)
    for c in ["quarantine", "route", "not_null", "check", "type", "_bf_u", "_bf_fk"]:
        static_bad = static_bad | _flag(c)
    status = materialize(status.withColumn("_bf_static_bad", static_bad), "copy-import-status")

    eligible = status.where(~F.col("_bf_static_bad")).select("file_name")
    eligible_claims = claims.join(eligible, "file_name", "left_semi").withColumn("order", F.col("file_name"))
    verdict = resolve_first_claims(eligible_claims, "file_name", "order", "key")
    accepted = verdict.where(F.col("accepted")).select("file_name")
    rejected_by_earlier = verdict.where(~F.col("accepted")).select("file_name")
    # Files that fail for a later-listed rule still report 'unique' when an earlier written
    # file already holds one of their keys.
    winners = claims.join(accepted, "file_name", "left_semi").select(F.col("file_name").alias("_bf_w"), "key")
    beaten = (claims.join(winners, "key", "inner").where(F.col("_bf_w") < F.col("file_name"))
              .select("file_name").unionByName(rejected_by_earlier).distinct().withColumn("_bf_late", F.lit(True)))
    status = status.join(beaten, "file_name", "left")
    success = ~F.col("_bf_static_bad") & ~_flag("_bf_late")
    reason = (F.when(_flag("quarantine"), F.lit("quarantine")).when(_flag("route"), F.lit("route"))
              .when(_flag("not_null"), F.lit("not_null")).when(_flag("check"), F.lit("check"))
              .when(_flag("type"), F.lit("type")).when(_flag("_bf_u") | _flag("_bf_late"), F.lit("unique"))
              .when(_flag("_bf_fk"), F.lit("foreign_key")))
    result = materialize(status.select(
        "file_name", "target_schema", F.when(success, F.lit("success")).otherwise(F.lit("error")).alias("outcome"),
        F.when(success, F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("affected_rows"),
        F.when(success, F.lit(None).cast("string")).otherwise(reason).alias("reason")), "copy-import-result")

    good = result.where(F.col("outcome") == "success").select("file_name")
    table.append(complete_rows(rows.join(good, "file_name", "left_semi"), P.STORE_SCHEMA,
                               {"load_id": F.col("file_name"), "batch_no": F.lit(1), "currency": F.lit(DEFAULT_CURRENCY)}))
    now = dt.datetime.now(dt.timezone.utc)
    calls = result.select(
        F.xxhash64("file_name", F.lit(uuid.uuid4().hex)).alias("call_id"), F.lit("insert").alias("operation"), "outcome", "target_schema",
        F.when(F.col("outcome") == "success", F.col("affected_rows")).alias("rows"),
        F.when((F.col("outcome") == "success") & (F.col("affected_rows") > 0), F.lit(1)).otherwise(F.lit(0))
        .cast("bigint").alias("batches"),
        F.lit(None).cast("bigint").alias("keys_sent"), F.lit(None).cast("double").alias("duration_ms"),
        F.lit(now).alias("started_at"))
    try:
        calls.select(*RUN_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(default_log_root(spark))
    except Exception:  # a metrics failure never fails the load
        log.warning("could not append to the run log", exc_info=True)
    return result
