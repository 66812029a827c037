"""The run log: one row per bulk call, appended after the call, summarised into metrics.

Rows count only for successful calls (a lookup counts matched rows, not keys); an empty call is
a success with zero counts. No table or key value is logged beyond the target schema. Writing
the log never fails the call it records.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkframe.session import shared_root

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("target_schema", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batches", T.LongType()),
    T.StructField("keys_sent", T.LongType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("started_at", T.TimestampType()),
])

log = logging.getLogger(__name__)


# Session setting naming the run log folder; by default it lives under the shared root.
RUN_LOG_CONF = "spark.bulkframe.runLogRoot"


def default_log_root(spark: SparkSession) -> str:
    return spark.conf.get(RUN_LOG_CONF, None) or f"{shared_root(spark)}/bulkframe/run_log"


class CallTimer:
    """Times one call and appends its run-log row."""

    def __init__(self, spark: SparkSession, operation: str, target_schema: str | None = None,
                 log_root: str | None = None):
        self.spark = spark
        self.operation = operation
        self.target_schema = target_schema
        self.log_root = log_root or default_log_root(spark)
        self.started = dt.datetime.now(dt.timezone.utc)
        self.t0 = time.perf_counter()

    def record(self, outcome: str, rows: int | None = None, batches: int | None = None,
               keys_sent: int | None = None) -> None:
        row = (uuid.uuid4().int >> 65, self.operation, outcome, self.target_schema, rows, batches, keys_sent,
               (time.perf_counter() - self.t0) * 1000.0, self.started)
        try:
            self.spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_root)
        except Exception:  # a metrics failure never fails the load
            log.warning("could not append to the run log", exc_info=True)


def append_calls(calls: DataFrame, log_root: str | None = None) -> None:
    """Log many calls at once. ``calls`` has some of the run log's columns; the others are NULL, and ids are drawn."""
    known = {name: F.col(name) for name in calls.columns} | {"call_id": F.xxhash64(F.uuid())}
    rows = calls.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RUN_LOG_SCHEMA])
    try:
        rows.write.mode("append").parquet(log_root or default_log_root(calls.sparkSession))
    except Exception:  # a metrics failure never fails the calls
        log.warning("could not append to the run log", exc_info=True)


def read_run_log(spark: SparkSession, log_root: str | None = None) -> DataFrame:
    from bulkframe.sources.tables import path_exists

    root = log_root or default_log_root(spark)
    if not path_exists(spark, root):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(root)


def once_per_call(calls: DataFrame) -> DataFrame:
    """Drop lines logged twice; such copies are identical, so any one of them stands."""
    return calls.dropDuplicates(["call_id"])


def summarize(calls: DataFrame) -> DataFrame:
    """Calls, time, rows and batches by ``(operation, outcome)``.

    Rows and batches add up over successful calls only; batches over successful inserts.
    """
    ok = F.col("outcome") == "success"
    return once_per_call(calls).groupBy("operation", "outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.coalesce(F.sum("duration_ms"), F.lit(0.0)).cast("double").alias("duration_ms"),
        F.coalesce(F.sum(F.when(ok, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(ok & (F.col("operation") == "insert"), F.col("batches"))), F.lit(0))
        .cast("bigint").alias("batches"))


# Items a quantile sketch keeps. At 2,000 its rank error is far below one percent.
SKETCH_ITEMS = 2_000


def daily_durations(calls: DataFrame) -> DataFrame:
    """One row per operation and UTC day with successful calls: ``operation, day, n, sketch``.

    The sketch is a mergeable summary of the day's durations, from which quantiles of any set of days follow.
    """
    day = F.date_from_unix_date(F.expr("cast(unix_micros(started_at) div 86400000000 as int)"))
    timed = once_per_call(calls).where((F.col("outcome") == "success") & F.col("duration_ms").isNotNull() & ~F.isnan("duration_ms"))
    return timed.groupBy("operation", day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.kll_sketch_agg_double("duration_ms", F.lit(SKETCH_ITEMS)).alias("sketch"))


def duration_trend(summaries: DataFrame, days: int) -> DataFrame:
    """Each day's median and 95th percentile beside those of the ``days`` days before it, from daily summaries alone."""
    def quantiles(prefix: str) -> list:
        return [F.kll_sketch_get_quantile_double(f"{prefix}sketch", F.lit(q)).alias(f"{prefix}{name}") for name, q in (("p50", 0.5), ("p95", 0.95))]

    later = summaries.select("operation", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day"), "n", "sketch")
    base = later.join(summaries.select("operation", "day"), ["operation", "day"], "left_semi").groupBy("operation", "day").agg(
        F.sum("n").alias("base_n"), F.kll_merge_agg_double("sketch").alias("base_sketch"))
    return summaries.join(base, ["operation", "day"], "left").select(
        "operation", "day", "n", *quantiles(""), F.coalesce("base_n", F.lit(0)).cast("bigint").alias("base_n"), *quantiles("base_"))


def duration_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n, p50, p95 and p99 of call durations by ``(operation, outcome)``.

    ``percentile_approx`` keeps a mergeable sketch per group, so a huge group is summarised
    map-side; each estimate is a duration in the group, within 1/accuracy of its rank.
    """
    d = F.col("duration_ms")
    q = F.percentile_approx(d, [0.5, 0.95, 0.99], accuracy)
    return (once_per_call(calls).where(d.isNotNull()).groupBy("operation", "outcome")
            .agg(F.count(d).cast("bigint").alias("n"), q.alias("_q"))
            .select("operation", "outcome", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))
