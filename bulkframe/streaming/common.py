"""Stream sources and idempotent per-micro-batch sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bulkframe.session import work_dir
from bulkframe.sources.tables import is_folder, path_exists, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a file stream, whether a folder of part files or one file."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger)
    # A file stream reads folders, so a single file is picked out of its folder by name.
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` read as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk rather than in executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """The ids of the micro-batch outputs written under ``root`` (folders ``batch_id=<id>``)."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            found.append(int(name.removeprefix("batch_id=")))
    return sorted(found)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch outputs under ``root``; empty when none was written."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def earlier_batches(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """What micro-batches other than ``batch_id`` wrote under ``root``; empty when there are none."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(root).where(f"batch_id <> {batch_id}").drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that ``checkpoint`` belongs to, drawn when the stream first starts.

    It is kept in the checkpoint, so that a restart goes on under it. A stream that starts anew gets
    another one, even where an earlier stream's checkpoint had the same path.
    """
    path = f"{checkpoint.rstrip('/')}/bulkframe-stream-id"
    if path_exists(spark, path):
        return spark.read.text(path).first()[0]
    drawn = uuid.uuid4().hex[:16]
    spark.createDataFrame([(drawn,)], "value string").coalesce(1).write.text(path)
    return drawn


def stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = work_dir(spark, label)
    return f"{base}/output", f"{base}/checkpoint"
