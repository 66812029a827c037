"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    rows = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None) for r in texts]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_names(docs: DataFrame) -> DataFrame:
    """Add columns named like those that operators make for themselves."""
    for name in ("size", "rank", "digest", "content", "print", "root", "key", "block", "length", "chunk", "copies", "score"):
        docs = docs.selectExpr("*", f"'x' AS {name}")
    return docs


ODD_TEXTS = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (5, "o n e"), (None, "two words"),
             (6, "two words"), (7, "é " * 40), (8, "word " * 30_000), (-9, "Über 💡 naïve\r\ntext")]
