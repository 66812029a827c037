"""Streaming jobs resume from their checkpoints without losing or repeating work."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bulkframe.functions.values import enum_valid, is_uuid
from bulkframe.operators.runlog import summarize
from bulkframe.plans.copy_files import load_copy_csv_files
from bulkframe.plans.loads import store_table
from bulkframe.plans.lookups import lookup_all_requests
from bulkframe.session import work_dir
from bulkframe.sources.tables import path_exists, read_table
from bulkframe.streaming import common
from bulkframe.streaming.common import stream_id
from bulkframe.streaming.copy_files import LOADED_SCHEMA, copy_csv_stream_load, start_copy_file_load
from bulkframe.streaming.feed import OUTPUT_SCHEMA, QUARANTINE_SCHEMA, import_micro_batch, import_products_stream, start_feed_import
from bulkframe.streaming.lookups import LookupAnswers, lookup_stream, start_lookup_answers
from bulkframe.streaming.metrics import METRICS_SCHEMA, bulk_call_metrics_stream, start_call_metrics
from tests.conftest import TABLES, data_dir, spark_rows


def split_into_files(df, folder, order_col, pieces):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, one write per file."""
    bounds = df.select(F.percentile_approx(order_col, [i / pieces for i in range(1, pieces)], 10000)).collect()[0][0]
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)


def test_metrics_stream_counts_each_call_once_across_restarts(spark):
    calls = read_table(spark, data_dir("sf0.01"), "bulk_calls")
    src, out, cp = (work_dir(spark, n) for n in ("calls-src", "calls-out", "calls-cp"))
    first, rest = calls.where(F.col("call_id") % 2 == 0), calls.where(F.col("call_id") % 2 == 1)
    split_into_files(first, src, "call_id", 2)
    common.run_to_end(start_call_metrics(common.folder_stream(spark, src, calls.schema, 1), out, cp))
    split_into_files(rest.unionByName(first.limit(40)), src, "call_id", 2)
    common.run_to_end(start_call_metrics(common.folder_stream(spark, src, calls.schema, 1), out, cp))
    got = spark.read.schema(METRICS_SCHEMA).parquet(out)
    assert spark_rows(got) == spark_rows(summarize(calls))


def test_copy_stream_loads_each_file_once(spark):
    files = read_table(spark, data_dir("sf0.01"), "copy_files").select("file_name", "target_schema", "content")
    src, out, cp = (work_dir(spark, n) for n in ("copy-src", "copy-out", "copy-cp"))
    names = sorted(r[0] for r in files.select("file_name").collect())
    half = names[len(names) // 2]
    files.where(F.col("file_name") < half).coalesce(1).write.parquet(src, mode="append")
    common.run_to_end(start_copy_file_load(common.folder_stream(spark, src, files.schema, 1), f"{out}/rows",
                                           f"{out}/q", cp))
    files.where(F.col("file_name") >= half).coalesce(1).write.parquet(src, mode="append")
    common.run_to_end(start_copy_file_load(common.folder_stream(spark, src, files.schema, 1), f"{out}/rows",
                                           f"{out}/q", cp))
    got = common.read_batches(spark, f"{out}/rows", LOADED_SCHEMA)
    assert spark_rows(got) == spark_rows(load_copy_csv_files(spark, data_dir("sf0.01")))


def brute_force_feed_load(spark, folder, route, schema):
    """The stream's rules, applied one message at a time in feed_seq order."""
    feed = read_table(spark, folder, "product_feed").where(F.col("route") == route).dropDuplicates(["feed_seq"])
    rec = F.col("record")
    f = rec.getField
    statuses, priorities = ["ACTIVE", "DISABLED", "DISCONTINUED"], ["HIGH", "MEDIUM", "LOW"]
    checked = feed.select(
        "feed_seq", rec.isNull().alias("null"),
        ((f("id").isNotNull() & ~is_uuid(f("id"))) | (f("status").isNotNull() & ~enum_valid(f("status"), statuses))
         | (f("priority").isNotNull() & ~enum_valid(f("priority"), priorities))).alias("type"),
        (f("sku").isNull() | f("category").isNull() | f("name").isNull() | f("price").getField("amount").isNull()
         | f("price").getField("currency").isNull() | f("status").isNull()).alias("not_null"),
        F.coalesce((f("price").getField("amount") < 0) | (f("stock") < 0), F.lit(False)).alias("check"),
        f("sku").alias("sku"), F.lower(f("id")).alias("id"), f("maker").getField("id").alias("maker_id")).collect()
    makers = {r[0] for r in read_table(spark, folder, "makers").select("maker_id").collect()}
    stored = read_table(spark, folder, "product_store").where(F.col("target_schema") == schema)
    taken = {("sku", r["sku"]) for r in stored.collect() if r["sku"] is not None} | {
        ("id", r["id"].lower()) for r in stored.collect() if r["id"] is not None}
    appended, quarantined = set(), {}
    for r in sorted(checked, key=lambda x: x["feed_seq"]):
        rule = next((name for name in ("null", "type", "not_null", "check") if r[name]), None)
        if rule:
            quarantined[r["feed_seq"]] = "null_record" if rule == "null" else rule
            continue
        keys = {k for k in (("sku", r["sku"]), ("id", r["id"])) if k[1] is not None}
        if keys & taken:
            quarantined[r["feed_seq"]] = "unique"
        elif r["maker_id"] is not None and r["maker_id"] not in makers:
            quarantined[r["feed_seq"]] = "foreign_key"
        else:
            appended.add(r["feed_seq"])
            taken |= keys
    return appended, quarantined


def test_feed_stream_matches_one_message_at_a_time_and_resumes(spark):
    folder = data_dir("odd")
    feed = read_table(spark, folder, "product_feed")
    src, out, cp = (work_dir(spark, n) for n in ("feed-src", "feed-out", "feed-cp"))
    table = store_table(spark, f"{out}/store")
    cut = feed.approxQuantile("feed_seq", [0.5], 0.0)[0]
    for part in (feed.where(F.col("feed_seq") <= cut), feed.where(F.col("feed_seq") > cut)):
        split_into_files(part, src, "feed_seq", 2)
        common.run_to_end(start_feed_import(spark, folder, common.folder_stream(spark, src, feed.schema, 1),
                                            "north-shop", table, f"{out}/appended", f"{out}/q", cp))
    appended = common.read_batches(spark, f"{out}/appended", OUTPUT_SCHEMA)
    quarantined = common.read_batches(spark, f"{out}/q", QUARANTINE_SCHEMA)
    want_appended, want_quarantine = brute_force_feed_load(spark, folder, "north-shop", "north_shop")
    got_seqs = Counter(r["feed_seq"] for r in appended.collect())
    assert max(got_seqs.values(), default=1) == 1
    assert set(got_seqs) == want_appended
    assert {r["feed_seq"]: r["rule"] for r in quarantined.collect()} == want_quarantine
    ids = [r["id"] for r in appended.collect()]
    assert len(ids) == len(set(ids)) and all(i == i.lower() for i in ids)
    assert table.read().count() == len(want_appended)


def test_lookup_stream_answers_every_call_once(spark):
    folder = data_dir("sf0.01")
    keys = read_table(spark, folder, "lookup_keys")
    src, out, cp = (work_dir(spark, n) for n in ("keys-src", "keys-out", "keys-cp"))
    answers = LookupAnswers(spark, folder, out, keys.schema)
    split_into_files(keys, src, "request_id", 3)
    common.run_to_end(start_lookup_answers(answers, common.folder_stream(spark, src, keys.schema, 1), cp))
    common.run_to_end(start_lookup_answers(answers, common.folder_stream(spark, src, keys.schema, 1), cp))
    answers.finish()
    assert spark_rows(answers.result()) == spark_rows(lookup_all_requests(spark, folder))


def test_lookup_stream_replayed_batch_replaces_its_output(spark):
    folder = data_dir("odd")
    keys = read_table(spark, folder, "lookup_keys")
    src, out, cp = (work_dir(spark, n) for n in ("keys-src", "keys-out", "keys-cp"))
    answers = LookupAnswers(spark, folder, out, keys.schema)
    split_into_files(keys, src, "request_id", 4)
    common.run_to_end(start_lookup_answers(answers, common.folder_stream(spark, src, keys.schema, 1), cp))
    last = max(common.batch_ids(spark, answers.staged))
    # Re-running the last batch, as a restart before its commit would, replaces its output.
    again = work_dir(spark, "keys-again")
    spark.read.parquet(f"{answers.staged}/batch_id={last}").select(*keys.columns).write.parquet(again)
    answers.micro_batch(spark.read.parquet(again), last)
    answers.finish()
    assert spark_rows(answers.result()) == spark_rows(lookup_all_requests(spark, folder))


def test_registered_stream_jobs_equal_their_batch_results(spark):
    folder = data_dir("odd")
    assert spark_rows(copy_csv_stream_load(spark, folder)) == spark_rows(load_copy_csv_files(spark, folder))
    want_appended, _ = brute_force_feed_load(spark, folder, "north-shop", "north_shop")
    got = Counter(r["feed_seq"] for r in import_products_stream(spark, folder).collect())
    assert set(got) == want_appended and max(got.values(), default=1) == 1


def folder_tables(spark, folder, parts=5):
    """A copy of the tables in ``folder``, each as a folder of part files."""
    copy = work_dir(spark, "folder-tables")
    for name in TABLES:
        read_table(spark, folder, name).repartition(parts).write.parquet(f"{copy}/{name}.parquet")
    return copy


def test_tables_stored_as_folders_give_the_same_results(spark):
    folder = folder_tables(spark, data_dir("sf0.01"))
    assert spark_rows(copy_csv_stream_load(spark, folder)) == spark_rows(load_copy_csv_files(spark, folder))
    assert spark_rows(lookup_stream(spark, folder)) == spark_rows(lookup_all_requests(spark, folder))
    assert spark_rows(bulk_call_metrics_stream(spark, folder)) == spark_rows(summarize(read_table(spark, folder, "bulk_calls")))
    want, _ = brute_force_feed_load(spark, folder, "north-shop", "north_shop")
    assert {r["feed_seq"] for r in import_products_stream(spark, folder).collect()} == want


def test_keys_of_a_call_may_arrive_in_any_file(spark):
    folder = data_dir("sf0.01")
    keys = read_table(spark, folder, "lookup_keys")
    src, out, cp = (work_dir(spark, n) for n in ("keys-src", "keys-out", "keys-cp"))
    # A NULL key in the last file rejects its whole call.
    turn = F.when(F.col("sku").isNull(), 2).otherwise(F.col("key_pos") % 2)
    for i in range(3):
        keys.where(turn == i).coalesce(1).write.mode("append").parquet(src)
    answers = LookupAnswers(spark, folder, out, keys.schema)
    common.run_to_end(start_lookup_answers(answers, common.folder_stream(spark, src, keys.schema, 1), cp))
    answers.finish()
    assert spark_rows(answers.result()) == spark_rows(lookup_all_requests(spark, folder))


def test_two_feed_streams_share_a_store(spark):
    folder = data_dir("odd")
    feed = read_table(spark, folder, "product_feed")
    table, total = store_table(spark), 0
    for half in (0, 1):
        src, out, cp = (work_dir(spark, n) for n in ("feed-src", "feed-out", "feed-cp"))
        feed.where(F.col("feed_seq") % 2 == half).coalesce(1).write.parquet(src)
        common.run_to_end(start_feed_import(spark, folder, common.folder_stream(spark, src, feed.schema, 1), "north-shop",
                                            table, f"{out}/appended", f"{out}/q", cp))
        total += common.read_batches(spark, f"{out}/appended", OUTPUT_SCHEMA).count()
        assert table.read().count() == total
    assert table.read().select("id").distinct().count() == total


def test_a_new_stream_at_an_old_checkpoint_path_keeps_stored_rows(spark):
    d = data_dir("sf0.001")
    root = work_dir(spark, "reused-path")
    first, again = stream_id(spark, f"{root}/a"), stream_id(spark, f"{root}/a")
    assert first == again != stream_id(spark, f"{root}/b")
    table = store_table(spark, f"{root}/store")
    batch = read_table(spark, d, "product_feed").dropDuplicates(["feed_seq"])
    halves = [batch.where(F.col("feed_seq") % 2 == half) for half in (0, 1)]

    def load(half, own_id):
        import_micro_batch(spark, d, halves[half], "north-shop", "north_shop", table, f"{root}/out-{own_id}", f"{root}/bad-{own_id}", own_id, 0)
        return table.read().count()

    one = load(0, first)
    both = load(1, stream_id(spark, f"{root}/b"))
    assert 0 < one < both
    # A replayed batch replaces its own rows only.
    assert load(0, first) == both


def test_a_late_copy_adds_nothing_and_the_stream_keeps_no_state(spark):
    folder = data_dir("odd")
    feed = read_table(spark, folder, "product_feed").where("route = 'north-shop'").dropDuplicates(["feed_seq"])
    src, out, cp = (work_dir(spark, n) for n in ("feed-src", "feed-out", "feed-cp"))
    table, results = store_table(spark, f"{out}/store"), []
    split_into_files(feed, src, "feed_seq", 3)
    for _ in range(2):
        common.run_to_end(start_feed_import(spark, folder, common.folder_stream(spark, src, feed.schema, 1), "north-shop",
                                            table, f"{out}/appended", f"{out}/q", cp))
        results.append((spark_rows(common.read_batches(spark, f"{out}/appended", OUTPUT_SCHEMA)), table.read().count(),
                        common.read_batches(spark, f"{out}/q", QUARANTINE_SCHEMA).count()))
        # Every message again, long after its first delivery.
        feed.orderBy("feed_seq").coalesce(1).write.mode("append").parquet(src)
    assert results[0] == results[1] and results[0][1] > 0
    assert not path_exists(spark, f"{cp}/state")
