"""Calls answered while they stream in: results, early answers, restarts and repeated micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bulkframe.plans import reference_sql as R
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from bulkframe.streaming import common
from bulkframe.streaming.announced import EVENTS, AnnouncedCalls, answer_announced_calls, call_events, start_announced_calls
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_outcomes_match_reference_sql(spark, folder):
    assert_same_rows(answer_announced_calls(spark, data_dir(folder)), duck(data_dir(folder)), R.load("announced_answers"))


def test_shuffled_arrival_and_restarts_change_nothing(spark):
    d = data_dir("odd")
    events = call_events(read_table(spark, d, "lookup_calls"), read_table(spark, d, "lookup_keys"))
    src, out, cp = (work_dir(spark, name) for name in ("calls-src", "calls-out", "calls-cp"))
    calls = AnnouncedCalls(spark, d, out)
    for part in range(3):
        events.where(F.pmod(F.xxhash64("request_id", "key_pos"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(src)
        common.run_to_end(start_announced_calls(calls, common.folder_stream(spark, src, events.schema, 1), cp))
    assert_same_rows(calls.result(), duck(d), R.load("announced_answers"))


def test_a_call_is_answered_with_its_last_key(spark):
    d = data_dir("odd")
    calls = AnnouncedCalls(spark, d, work_dir(spark, "calls-out"))
    sku = read_table(spark, d, "product_store").where("target_schema = 'north_shop'").first()["sku"]

    def send(batch_id, *rows):
        calls.micro_batch(spark.createDataFrame(list(rows), EVENTS), batch_id)
        return {r["request_id"]: tuple(r)[1:] for r in calls.result().collect()}

    key = lambda call, pos, value=sku: (call, None, None, pos, value)
    assert send(0, key(1, 1), key(1, 3), (2, "north-shop", 0, None, None), key(3, 1)) == {
        1: (2, "unannounced", None), 2: (0, "answered", 0), 3: (1, "unannounced", None)}
    assert send(1, (1, "north-shop", 2, None, None))[1] == (1, "incomplete", None)
    answered = send(2, key(1, 2))
    assert answered[1] == (2, "answered", 1)
    # A repeated micro-batch replaces its output; a late copy of the announcement and a key too many open nothing.
    assert send(2, key(1, 2)) == answered
    assert send(3, (1, "north-shop", 2, None, None), key(1, 9)) == answered
    rows = common.earlier_batches(spark, calls.rows, "request_id bigint, sku string", -1)
    assert spark_rows(rows) == {(1, sku): 1}
    extra = common.earlier_batches(spark, calls.extra, "request_id bigint, key_pos int", -1)
    assert spark_rows(extra) == {(1, 3): 1, (1, 9): 1}
