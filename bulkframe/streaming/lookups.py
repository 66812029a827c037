"""Lookup calls whose keys arrive in a stream, in any order and over any number of micro-batches.

Nothing in a key says how many more its call has, so a call is complete when the input ends. Each
micro-batch stages its keys under its own id, where a replay replaces them, and ``finish`` answers
every call once from all of its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bulkframe.plans import products as P
from bulkframe.plans.lookups import answer_requests
from bulkframe.sources.tables import read_table
from bulkframe.streaming.common import read_batches, run_to_end, stream_dirs, table_stream, write_batch

ANSWER_SCHEMA = T.StructType([T.StructField("request_id", T.LongType())] + P.STORE_SCHEMA.fields)


class LookupAnswers:
    """The folders of one lookup stream: staged keys and answers."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, key_schema: T.StructType):
        self.spark = spark
        self.data_dir = data_dir
        self.key_schema = key_schema
        self.staged = f"{root}/staged"
        self.answers = f"{root}/answers"

    def micro_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.staged, batch_id)

    def finish(self) -> None:
        """Answer every call; the source has no more keys. Finishing again replaces the answers."""
        keys = read_batches(self.spark, self.staged, self.key_schema)
        store = read_table(self.spark, self.data_dir, "product_store")
        answers = answer_requests(keys, P.enabled_routes(self.spark, self.data_dir), store)
        answers.write.mode("overwrite").parquet(self.answers)

    def result(self) -> DataFrame:
        return self.spark.read.schema(ANSWER_SCHEMA).parquet(self.answers)


def start_lookup_answers(answers: LookupAnswers, keys: DataFrame, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = keys.writeStream.foreachBatch(answers.micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lookup calls of the key stream answered; equal to answering them all at once."""
    output, checkpoint = stream_dirs(spark, "lookup-stream")
    keys = table_stream(spark, data_dir, "lookup_keys")
    answers = LookupAnswers(spark, data_dir, output, keys.schema)
    run_to_end(start_lookup_answers(answers, keys, checkpoint))
    answers.finish()
    return answers.result()
