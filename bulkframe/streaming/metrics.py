"""Bulk-call metrics kept up to date from the run log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bulkframe.streaming.common import run_to_end, stream_dirs, table_stream, use_disk_state

METRICS_SCHEMA = "operation string, outcome string, calls bigint, duration_ms double, rows bigint, batches bigint"


def start_call_metrics(calls: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the metrics stream over run-log rows; ``output`` always holds the current totals.

    Lines logged twice are dropped by a streaming de-duplication on call_id whose state lives
    in the checkpoint, so a call counts once across micro-batches and restarts. Each
    micro-batch rewrites the small totals table.
    """
    use_disk_state(calls.sparkSession)
    ok = F.col("outcome") == "success"
    totals = calls.dropDuplicates(["call_id"]).groupBy("operation", "outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.coalesce(F.sum("duration_ms"), F.lit(0.0)).cast("double").alias("duration_ms"),
        F.coalesce(F.sum(F.when(ok, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(ok & (F.col("operation") == "insert"), F.col("batches"))), F.lit(0))
        .cast("bigint").alias("batches"))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(output)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def bulk_call_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the whole run log, computed by the stream from its checkpointed state."""
    output, checkpoint = stream_dirs(spark, "call-metrics-stream")
    run_to_end(start_call_metrics(table_stream(spark, data_dir, "bulk_calls"), output, checkpoint))
    return spark.read.schema(METRICS_SCHEMA).parquet(output)
