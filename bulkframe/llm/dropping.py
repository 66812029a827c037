"""Choosing documents row by row, also where ids are missing or repeated.

Neither an id nor a text names a row then, so rows get names of their own: the place where they are stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.session import materialize


def with_row_names(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column that names each row, and that column's name, which no other has.

    A row read from Parquet files is named by its file and place there, which stay when it is read again.
    Other tables are written first, with a number for each row.
    """
    name = "row_name"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    place = F.concat_ws("#", F.element_at(F.split("_metadata.file_path", "/"), -1), F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    try:
        return docs.withColumn(name, place), name
    except AnalysisException:
        return materialize(docs.withColumn(name, F.monotonically_increasing_id().cast("string")), "named-rows"), name


def without_rows(named: DataFrame, name: str, dropped: DataFrame) -> DataFrame:
    """``named`` without the rows that the only column of ``dropped`` names, and without their names."""
    return named.join(dropped.toDF(name), name, "left_anti").drop(name)
