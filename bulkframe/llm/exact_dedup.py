"""Exact duplicates: one document of each group of equal texts stays.

Two texts are equal when they are identical once ASCII white space is removed. Groups are found
by combining in three steps, so that no step gathers a large group of copies in one task: rows
are combined within each task, then within salted digest groups, then across the salts. Each step
groups by the digest *and* the whole squeezed text, so that contents are compared, not digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.llm.dropping import with_row_names, without_rows
from bulkframe.session import materialize

SALTS = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A rank holds "most characters first, then smallest id" in one number, which hash aggregation
# can update in place: characters * 10^20 + (2^63 - id). A missing id counts as the largest.
_STEP = "CAST('100000000000000000000' AS DECIMAL(21,0))"
_TOP = "CAST('9223372036854775808' AS DECIMAL(20,0))"


def _rank(text: Column, doc_id: Column) -> Column:
    none = F.lit(0).cast("decimal(21,0)")
    behind = F.coalesce(F.expr(_TOP) - doc_id.cast("decimal(20,0)"), none)
    return (F.length(text).cast("decimal(16,0)") * F.expr(_STEP) + behind).cast("decimal(38,0)")


def _id_of(rank: Column) -> Column:
    behind = rank % F.expr(_STEP)
    return F.when(behind > 0, (F.expr(_TOP) - behind).cast("bigint"))


def _decisions(docs: DataFrame, id_col: str, text_col: str, salts: int = SALTS, carried: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``exact_duplicates`` and those ``carried`` along."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"), *carried)
            .select("doc_id", *carried, _rank(F.col("text"), F.col("doc_id")).alias("rank"),
                    F.regexp_replace("text", WHITE_SPACE, "").alias("content"))
            .withColumn("digest", F.sha2("content", 256)))
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("salt", "digest", "content")
              .agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("copies")))
    contents = (salted.groupBy("digest", "content")
                .agg(F.max("rank").alias("rank"), F.sum("copies").alias("copies")))
    # Members find their group by digest. Should two contents ever share one, the job stops
    # instead of merging them.
    groups = (contents.groupBy("digest")
              .agg(F.max("rank").alias("best"), F.sum("copies").alias("group_size"),
                   F.count(F.lit(1)).alias("contents"))
              .select("digest", "best",
                      F.when(F.col("contents") > 1, F.raise_error(F.lit("different texts share a digest")).cast("bigint"))
                      .otherwise(F.col("group_size")).alias("group_size")))
    members = rows.select("doc_id", *carried, "rank", "digest")
    return members.join(groups, "digest").select(
        "doc_id", _id_of(F.col("best")).alias("keep_id"), "group_size",
        (F.col("rank") == F.col("best")).alias("kept"), F.col("digest").alias("text_sha256"), *carried)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``id_col`` must be an integer column. A null text counts as empty, and all empty texts are one
    group. The row with the most characters stays, then the smallest id; a null id loses every
    tie. Rows that repeat both id and text are the same document: each counts in ``group_size``
    and all get the same answer. Other columns of ``docs`` are ignored, whatever their names.
    An empty table gives an empty result.
    """
    return _decisions(docs, id_col, text_col, salts)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that stays in ``exact_duplicates``; columns stay.

    Of rows that repeat both, or have no id and equally long texts, one stays.
    """
    named, name = with_row_names(docs)
    rows = named.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(name).alias("row"))
    judged = materialize(_decisions(rows, "doc_id", "text", carried=("row",)).select("row", "kept", "text_sha256", "group_size"), "judged-copies")
    # Only a group with copies can have several rows that would stay.
    ahead = judged.where("kept AND group_size > 1")
    chosen = ahead.groupBy("text_sha256").agg(F.min("row").alias("chosen"), F.count(F.lit(1)).alias("n")).where("n > 1")
    behind = ahead.join(chosen, "text_sha256").where("row <> chosen").select("row")
    return without_rows(named, name, judged.where("NOT kept").select("row").union(behind))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact-duplicate decision for every document."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
