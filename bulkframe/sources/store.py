"""A tenant-partitioned Parquet table that bulk loads append to.

Layout: ``<root>/target_schema=<schema>/write_id=<write>/part-*.parquet``. Partition values keep
case, spaces and quotes, which catalog databases would fold or reject. Reads always use the
declared schema, so partition values are never re-typed, and a filter on ``target_schema``
prunes to one tenant's folders. Each write has one folder in each schema, however many loads it
holds, so a stream that replays a micro-batch replaces that batch's rows and no others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkframe.sources.tables import path_exists

PARTITION_COLUMNS = ("target_schema",)
WRITE_COLUMN = "write_id"


class PartitionedTable:
    """A table root, its declared row schema and its partition columns."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_columns: tuple[str, ...] = PARTITION_COLUMNS):
        missing = [c for c in partition_columns if c not in schema.fieldNames()]
        if missing:
            raise ValueError(f"partition columns missing from the schema: {missing}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_columns = partition_columns

    def _stored(self) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField(WRITE_COLUMN, T.StringType())])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).option("basePath", self.root).parquet(self.root)

    def read(self) -> DataFrame:
        """All stored rows in declared column order; empty when nothing was written yet."""
        return self._stored().select(*self.schema.fieldNames())

    def writes(self) -> list[str]:
        """The ids of all writes, from the names of their folders."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *["*"] * len(self.partition_columns), f"{WRITE_COLUMN}=*"]))
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted({status.getPath().getName().removeprefix(f"{WRITE_COLUMN}=") for status in found or []})

    def read_writes(self, writes: list[str]) -> DataFrame:
        """The rows of some writes, with their ``write_id``; other folders are not read."""
        return self._stored().where(F.col(WRITE_COLUMN).isin(writes))

    def append(self, df: DataFrame) -> None:
        """Append rows in one write job. A failed job publishes no files."""
        self._write(df, uuid.uuid4().hex, "append")

    def replace(self, df: DataFrame, write_id: str) -> None:
        """Write rows in place of those that ``write_id`` wrote to the same schemas before."""
        self._write(df, write_id, "overwrite")

    def _write(self, df: DataFrame, write_id: str, mode: str) -> None:
        (df.select(*self.schema.fieldNames(), F.lit(write_id).alias(WRITE_COLUMN)).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_columns, WRITE_COLUMN).parquet(self.root))
