"""Lookup calls answered while their keys still stream in.

An announcement says how many keys a call has, so a call is complete once they are all there, in whatever
order announcements and keys arrive. Each micro-batch joins its rows with those of the calls still open,
answers the calls that are now complete, and hands the others on to the next. What is handed on is as
large as the open calls, not as the stream. Calls answered before are recognised by their status rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bulkframe.plans import products as P
from bulkframe.session import materialize
from bulkframe.sources.tables import read_table
from bulkframe.streaming.common import batch_ids, earlier_batches, read_batches, run_to_end, stream_dirs, table_stream, write_batch

# An announcement has a route and keys_sent, a key has its place in the call.
EVENTS = "request_id bigint, route string, keys_sent bigint, key_pos int, sku string"
STATUS = "request_id bigint, keys_received bigint, status string, matched_rows bigint, keys_sent bigint"
ROWS_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), *P.STORE_SCHEMA.fields])


def call_events(calls: DataFrame, keys: DataFrame) -> DataFrame:
    """Announcements and keys as one stream."""
    nothing = F.lit(None)
    return calls.select("request_id", "route", "keys_sent", nothing.cast("int").alias("key_pos"), nothing.cast("string").alias("sku")).unionByName(
        keys.select("request_id", nothing.cast("string").alias("route"), nothing.cast("bigint").alias("keys_sent"), "key_pos", "sku"))


def _judged(events: DataFrame) -> DataFrame:
    """Each call with its announcement, the number of its keys, and whether one of them is NULL."""
    announced = events.where("key_pos IS NULL").groupBy("request_id").agg(F.max(F.struct("keys_sent", "route")).alias("call"))
    keys = events.where("key_pos IS NOT NULL").join(announced, "request_id", "left")
    own = F.col("call").isNull() | F.col("key_pos").between(1, F.col("call.keys_sent"))
    counted = keys.groupBy("request_id").agg(F.count_if(own).alias("keys_received"), F.coalesce(F.bool_or(own & F.col("sku").isNull()), F.lit(False)).alias("null_key"))
    return announced.join(counted, "request_id", "full").select(
        "request_id", "call.*", F.coalesce("keys_received", F.lit(0)).cast("bigint").alias("keys_received"),
        F.coalesce("null_key", F.lit(False)).alias("null_key"))


class AnnouncedCalls:
    """The folders of one stream of calls, and its work on a micro-batch."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark, self.data_dir = spark, data_dir
        self.open, self.status, self.rows, self.extra = (f"{root}/{name}" for name in ("open", "status", "rows", "extra"))

    def _open_before(self, batch_id: int) -> DataFrame:
        """Rows of the calls that were open before a micro-batch."""
        earlier = [b for b in batch_ids(self.spark, self.open) if b < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], EVENTS)
        return self.spark.read.schema(EVENTS).parquet(f"{self.open}/batch_id={earlier[-1]}")

    def micro_batch(self, batch: DataFrame, batch_id: int) -> None:
        new = materialize(batch.distinct(), "call-events")
        done = earlier_batches(self.spark, self.status, STATUS, batch_id)
        span = new.agg(F.min("request_id"), F.max("request_id")).first()
        done = materialize(done.where(F.col("request_id").between(*span)).join(new, "request_id", "left_semi"), "answered-calls")
        late = new.join(done.select("request_id", F.col("keys_sent").alias("sent")), "request_id").where("key_pos > sent OR key_pos < 1").drop("sent")
        events = materialize(new.join(done, "request_id", "left_anti").unionByName(self._open_before(batch_id)).distinct(), "open-calls")
        calls = materialize(_judged(events), "judged-calls")
        complete = calls.where("keys_received = keys_sent")

        routed = complete.join(P.enabled_routes(self.spark, self.data_dir), "route", "left")
        routed = materialize(routed.withColumn("answered", F.col("target_schema").isNotNull() & ~F.col("null_key")), "complete-calls")
        keys = events.where("key_pos IS NOT NULL").join(routed.where("answered").select("request_id", "target_schema", F.col("keys_sent").alias("sent")), "request_id")
        asked = keys.where("key_pos BETWEEN 1 AND sent").select("request_id", "target_schema", "sku").distinct()
        store = read_table(self.spark, self.data_dir, "product_store")
        write_batch(store.join(asked, ["target_schema", "sku"]).select(*ROWS_SCHEMA.fieldNames()), self.rows, batch_id)
        extra = events.join(complete.select("request_id", F.col("keys_sent").alias("sent")), "request_id").where("key_pos > sent OR key_pos < 1").drop("sent")
        write_batch(extra.unionByName(late).select("request_id", "key_pos", "sku"), self.extra, batch_id)
        write_batch(events.join(complete, "request_id", "left_anti"), self.open, batch_id)

        found = self.spark.read.schema(ROWS_SCHEMA).parquet(f"{self.rows}/batch_id={batch_id}").groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
        # A call counts as answered from here on; until then a repeated micro-batch replaces all of the above.
        write_batch(routed.join(found, "request_id", "left").select(
            "request_id", "keys_received", F.when(F.col("answered"), "answered").otherwise("rejected").alias("status"),
            F.when(F.col("answered"), F.coalesce("n", F.lit(0))).cast("bigint").alias("matched_rows"), "keys_sent"), self.status, batch_id)

    def result(self) -> DataFrame:
        """The status of every call seen so far; open ones are ``incomplete`` or, without announcement, ``unannounced``."""
        last = batch_ids(self.spark, self.open)
        waiting = _judged(self._open_before(last[-1] + 1 if last else 0))
        missing = F.when(F.col("keys_sent").isNull(), "unannounced").otherwise("incomplete")
        answered = read_batches(self.spark, self.status, T._parse_datatype_string(STATUS))
        return answered.drop("keys_sent").unionByName(
            waiting.select("request_id", "keys_received", missing.alias("status"), F.lit(None).cast("bigint").alias("matched_rows")))


def start_announced_calls(calls: AnnouncedCalls, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start answering the calls in a stream of :func:`call_events`."""
    writer = events.writeStream.foreachBatch(calls.micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answer_announced_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every lookup call, each answered as soon as its announced keys had arrived."""
    output, checkpoint = stream_dirs(spark, "announced-calls")
    calls = AnnouncedCalls(spark, data_dir, output)
    events = call_events(table_stream(spark, data_dir, "lookup_calls"), table_stream(spark, data_dir, "lookup_keys"))
    run_to_end(start_announced_calls(calls, events, checkpoint))
    return calls.result()
