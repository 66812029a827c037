"""COPY CSV files loaded as they arrive, each file whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bulkframe.plans.copy_files import LOADED_COLUMNS, PRODUCT_FIELDS, parse_product_files
from bulkframe.sources import copy_csv as C
from bulkframe.streaming.common import read_batches, run_to_end, stream_dirs, table_stream, write_batch

LOADED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("record_no", T.LongType()),
     T.StructField("target_schema", T.StringType())] + [T.StructField(f.name, f.data_type) for f in PRODUCT_FIELDS])
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                  T.StructField("target_schema", T.StringType()),
                                  T.StructField("record_no", T.LongType()), T.StructField("reason", T.StringType())])


def start_copy_file_load(files: DataFrame, rows_out: str, quarantine_out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start loading a stream of files (``file_name, target_schema, content``).

    A file is one row, so it is parsed whole inside one micro-batch: it goes either to the
    loaded rows or to the quarantine with its reason, never partly to both.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_product_files(batch).persist()
        write_batch(C.loaded_rows(parsed, PRODUCT_FIELDS).select(*LOADED_COLUMNS), rows_out, batch_id)
        write_batch(C.quarantined_files(parsed), quarantine_out, batch_id)
        parsed.unpersist()

    writer = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def copy_csv_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every COPY file in the stream that loads whole."""
    output, checkpoint = stream_dirs(spark, "copy-stream")
    run_to_end(start_copy_file_load(table_stream(spark, data_dir, "copy_files"), f"{output}/rows",
                                    f"{output}/quarantine", checkpoint))
    return read_batches(spark, f"{output}/rows", LOADED_SCHEMA)


def copy_csv_stream_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Files the stream quarantined, with the first bad record and the reason."""
    return read_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
