"""A table of the unique keys in a store, kept beside it and dealt into buckets by key.

A load must know which of its keys are stored already. Joining it with the store would shuffle all stored
keys each time. The key table was shuffled when its keys were added, so a join moves only the load's keys.

The table follows the store: before a load is checked, the writes that came since are read once and their
keys added. A write whose keys were lost on the way is simply found missing and added then. Keys
added twice do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.sources.store import WRITE_COLUMN, PartitionedTable
from bulkframe.sources.tables import path_exists

KEY_COLUMNS = ["target_schema", "kind", "key"]
BUCKETS = 64


class KeyTable:
    """The keys of ``table``. ``keys_of`` turns rows with a ``write_id`` into ``target_schema, kind, key, write_id``."""

    def __init__(self, table: PartitionedTable, keys_of: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark: SparkSession = table.spark
        self.table = table
        self.keys_of = keys_of
        self.buckets = buckets
        # Beside the table's folder, whose subfolders are its partitions. The number of buckets can't change later.
        self.root = f"{table.root}-keys-{buckets}"
        self.name = f"bulkframe_keys_{hashlib.sha256(self.root.encode()).hexdigest()[:24]}"

    def _open(self) -> None:
        """Tell the session's catalog about the table, which may come from another session."""
        place = f"{self.root}/keys".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (target_schema STRING, kind STRING, key STRING, {WRITE_COLUMN} STRING) USING parquet "
                       f"CLUSTERED BY (target_schema, kind, key) INTO {self.buckets} BUCKETS LOCATION '{place}'")
        self.spark.catalog.refreshTable(self.name)

    def _known(self) -> set[str]:
        path = f"{self.root}/writes"
        return {r[0] for r in self.spark.read.text(path).distinct().collect()} if path_exists(self.spark, path) else set()

    def _add(self, rows: DataFrame, writes: list[str]) -> None:
        keys = self.keys_of(rows).select(*KEY_COLUMNS, WRITE_COLUMN)
        (keys.repartition(self.buckets, *KEY_COLUMNS).write.format("parquet").mode("append")
         .bucketBy(self.buckets, *KEY_COLUMNS).saveAsTable(self.name))
        self.spark.createDataFrame([(w,) for w in writes], "value string").coalesce(1).write.mode("append").text(f"{self.root}/writes")

    def read(self, given: DataFrame | None = None, given_name: str = "") -> DataFrame:
        """All keys stored now, with the ``write_id`` that each came in.

        ``given`` are rows that were stored elsewhere before and don't change; ``given_name`` tells them from others.
        """
        self._open()
        known, own = self._known(), f"given-{hashlib.sha256(given_name.encode()).hexdigest()[:16]}"
        if given is not None and own not in known:
            self._add(given.withColumn(WRITE_COLUMN, F.lit(own)), [own])
        new = sorted(set(self.table.writes()) - known)
        if new:
            self._add(self.table.read_writes(new), new)
        keys = self.spark.table(self.name)
        return keys.where(~F.startswith(WRITE_COLUMN, F.lit("given-")) | (F.col(WRITE_COLUMN) == own))
