"""COPY CSV exports of the product store, column by column and as whole files per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions import copy_text as X
from bulkframe.plans import products as P
from bulkframe.plans.feed import distinct_records, map_feed_to_rows
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_store")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored columns in COPY field order, per tenant schema; other columns are dropped."""
    return _store(spark, data_dir).select("target_schema", *P.COPY_FIELDS)


def export_text_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns framed as COPY CSV fields that keep NULL, empty and ``\\N`` apart."""
    return _store(spark, data_dir).select(
        "target_schema", "id",
        *[X.frame_text(c).alias(f"{c}_field") for c in ("sku", "category", "name", "description", "shipping_city")])


def export_exact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers and decimals as exact plain text; the decimal keeps its scale."""
    return _store(spark, data_dir).select(
        "target_schema", "id",
        *[X.exact_number_text(c, P.STORE_SCHEMA[c].dataType).alias(f"{c}_text")
          for c in ("price", "priority", "maker_id", "stock")])


def export_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed doubles in COPY text form: shortest round-trip digits, NaN and signed Infinity."""
    rec = F.col("record")
    point = rec.getField("shipping").getField("point")
    picked = distinct_records(spark, data_dir, rec.getField("weight_kg").alias("w"),
                              point.getField("latitude").alias("lat"), point.getField("longitude").alias("lon"))
    return picked.select("feed_seq", X.float_text("w").alias("weight_text"), X.float_text("lat").alias("latitude_text"),
                         X.float_text("lon").alias("longitude_text"))


def export_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and instants in ISO form, independent of the session time zone."""
    return _store(spark, data_dir).select(
        "target_schema", "id", X.date_text("available_from").alias("available_from_text"),
        X.instant_text("updated_at").alias("updated_at_text"))


def export_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes as ``\\x`` and lower-case hex; empty bytes are not NULL."""
    return _store(spark, data_dir).select("target_schema", "id", X.binary_text("thumbnail").alias("thumbnail_text"))


def export_bool_uuid_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """UUIDs in canonical lower-case form and booleans as true or false."""
    routes = P.tenant_routes(spark, data_dir).groupBy("target_schema").agg(
        F.bool_or("enabled").alias("enabled"))
    store = _store(spark, data_dir).join(P.small_dimension(routes), "target_schema", "left")
    return store.select(
        "target_schema", "id", X.uuid_text("id").alias("id_text"),
        X.bool_text(F.col("stock") > 0).alias("in_stock_text"), X.bool_text("enabled").alias("enabled_text"))


def copy_lines(df: DataFrame) -> DataFrame:
    """``target_schema, id, line``: each row as one COPY CSV record in the store's field order."""
    return df.select("target_schema", "id", X.copy_line(df.schema, P.COPY_FIELDS).alias("line"))


def write_copy_files(lines: DataFrame, path: str, max_lines: int = 100_000) -> None:
    """Write lines as UTF-8 text files, one folder per target schema, at most ``max_lines`` each.

    Every line ends with LF and no file has a header. Files stay bounded so that a loader can
    read each one whole even though quoted line breaks make them unsplittable. ``path`` must
    not exist yet.
    """
    (lines.select("target_schema", "line").write
     .option("maxRecordsPerFile", max_lines).option("lineSep", "\n")
     .partitionBy("target_schema").text(path))


def export_products_copy_csv(spark: SparkSession, data_dir: str, path: str | None = None,
                             max_lines: int = 100_000) -> DataFrame:
    """Export the whole store as COPY CSV files per tenant schema and return the lines."""
    lines = copy_lines(_store(spark, data_dir))
    write_copy_files(lines, path or work_dir(spark, "copy-export"), max_lines)
    return lines


def copy_csv_batches(spark: SparkSession, data_dir: str, route: str = "north-shop",
                     batch_size: int = 1000) -> DataFrame:
    """The COPY payload of each load batch of one route: its lines in position order.

    A batch holds at most ``batch_size`` rows, so each payload is assembled from a bounded
    group.
    """
    rows = map_feed_to_rows(spark, data_dir, route, batch_size)
    lines = rows.select("batch_no", "position", X.copy_line(rows.schema, P.COPY_FIELDS).alias("line"))
    payload = F.concat(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "line"))),
                                                lambda x: x.getField("line")), "\n"), F.lit("\n"))
    return lines.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"), payload.alias("payload")).select(
        F.lit(route).alias("route"), F.col("batch_no").cast("bigint"), F.col("rows").cast("bigint"), "payload")
