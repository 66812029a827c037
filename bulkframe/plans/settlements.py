"""Settlements of an accounting system: imported from text into declared domains, and looked up by them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions import domains
from bulkframe.operators.runlog import CallTimer, append_calls
from bulkframe.session import materialize, work_dir
from bulkframe.sources.tables import read_table

SETTLEMENT_COLUMNS = {
    "branch_code": domains.text(1, 8),
    "account_no": domains.integer(50),
    "amount": domains.decimal(30, 20),
    "cut_off": domains.time_of_day(),
    "pickup_at": domains.offset_time_of_day(),
}
KEY_COLUMNS = {name: SETTLEMENT_COLUMNS[name] for name in ("branch_code", "account_no", "cut_off")}


def typed_settlements(settlements: DataFrame) -> DataFrame:
    """Each settlement in its columns' canonical text, or the first column that doesn't fit and NULLs."""
    judged = domains.fitted(settlements.select("settlement_id", *SETTLEMENT_COLUMNS), SETTLEMENT_COLUMNS, "bad_column")
    return judged.select("settlement_id", *[F.when(F.col("bad_column").isNull(), F.col(name)).alias(name, metadata={"domain": domain.name})
                                            for name, domain in SETTLEMENT_COLUMNS.items()], "bad_column")


def import_settlements(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append fitting settlements to ``output/settlements`` and the others to ``output/quarantine``.

    Returns every settlement of this call as stored, or with the column that doesn't fit. The quarantine holds
    ids and column names only.
    """
    output, timer = output or work_dir(spark, "settlements"), CallTimer(spark, "insert")
    typed = materialize(typed_settlements(read_table(spark, data_dir, "settlements")), "typed-settlements")
    fitting = typed.where("bad_column IS NULL").drop("bad_column")
    fitting.write.mode("append").parquet(f"{output}/settlements")
    typed.where("bad_column IS NOT NULL").select("settlement_id", "bad_column").write.mode("append").parquet(f"{output}/quarantine")
    rows = fitting.count()
    timer.record("success", rows=rows, batches=min(rows, 1))
    return typed


def lookup_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every call of ``settlement_keys``; a NULL key part, or one outside its column's domain, fails its call.

    A failed call gives one row that names the first such position and column, never the value. All keys are
    checked before any is looked up.
    """
    started = dt.datetime.now(dt.timezone.utc)
    keys = read_table(spark, data_dir, "settlement_keys")
    checked = domains.fitted(keys.select("request_id", "key_pos", *KEY_COLUMNS), KEY_COLUMNS, "bad", reject_null=True)
    checked = materialize(checked, "settlement-keys")
    calls = materialize(checked.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("keys_sent"), F.min(F.when(F.col("bad").isNotNull(), F.struct("key_pos", "bad"))).alias("error")), "settlement-calls")
    asked = checked.join(calls.where("error IS NULL"), "request_id", "left_semi").select("request_id", *KEY_COLUMNS).distinct()
    stored = typed_settlements(read_table(spark, data_dir, "settlements")).where("bad_column IS NULL")
    columns = ["settlement_id", *SETTLEMENT_COLUMNS]
    answers = materialize(stored.join(asked, list(KEY_COLUMNS)).select("request_id", *columns), "settlement-answers")
    failed = calls.where("error IS NOT NULL").select("request_id", F.col("error.key_pos").alias("error_position"), F.col("error.bad").alias("error_column"))

    matched = calls.join(answers.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")), "request_id", "left")
    append_calls(matched.select(
        F.lit("lookup").alias("operation"), F.when(F.col("error").isNull(), "success").otherwise("error").alias("outcome"),
        F.when(F.col("error").isNull(), F.coalesce("n", F.lit(0))).cast("bigint").alias("rows"), "keys_sent", F.lit(started).alias("started_at")))
    return answers.unionByName(failed, allowMissingColumns=True)
