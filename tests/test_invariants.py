"""Whole-job invariants: plans stay in the JVM, and results do not depend on settings.

Every batch job is planned over the small odd-row tables; its physical plan must hold no
Python evaluation and no window that gathers row data into one partition. Results must not
change with the session time zone or the number of shuffle partitions.
"""

from __future__ import annotations

import re

import pytest

from bulkframe.plans import copy_files, exports, feed, loads, lookups, runlog
from bulkframe.spec import BulkError
from tests.conftest import data_dir, spark_rows

BATCH_JOBS = [
    feed.feed_violation_report, feed.first_violation_by_route, feed.unknown_route_report, feed.map_feed_to_rows,
    feed.import_batch_manifest, feed.project_insertable, feed.flatten_embedded, feed.project_foreign_key,
    feed.enum_to_name, feed.enum_to_ordinal, feed.convert_values, feed.id_policy, feed.fill_omitted_columns,
    lookups.check_null_keys, lookups.lookup_all_requests, lookups.lookup_request_summary,
    lookups.distinct_lookup_keys, lookups.lookup_products_in_list, lookups.lookup_products_typed_keys,
    lookups.approx_distinct_lookup_keys, lookups.lookup_hot_keys,
    runlog.store_integrity_report, runlog.reconcile_load_batches, runlog.reconcile_load_totals,
    runlog.bulk_call_metrics, runlog.approx_call_duration_quantiles, runlog.tenant_store_sizes,
    exports.export_text_framing, exports.export_exact_numbers, exports.export_floats, exports.export_temporal,
    exports.export_binary, exports.export_bool_uuid_char, exports.export_products_copy_csv,
    exports.copy_csv_batches, exports.project_columns,
    copy_files.load_copy_csv_files, copy_files.copy_csv_quarantine, copy_files.copy_csv_round_trip,
    copy_files.import_copy_files,
    loads.import_products, loads.import_products_per_batch, loads.import_products_all_routes,
    loads.bulk_insert_tenant_copy, loads.entry_load_then_lookup,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "MapInArrow", "FlatMapCoGroupsInPandas")
# A window with an empty partition list, "Window [...], [], [...]", runs in one task.
ONE_TASK_WINDOW = re.compile(r"Window \[(?P<funcs>.*?)\], \[\], \[")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def build(job, spark, folder):
    try:
        return job(spark, folder)
    except BulkError:
        return None


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_stays_in_the_jvm_and_spreads_row_windows(spark, job):
    df = build(job, spark, data_dir("odd"))
    if df is None:
        pytest.skip("the job rejects this input before planning a result")
    plan = executed_plan(df)
    assert not [n for n in PYTHON_NODES if n in plan], plan
    for m in ONE_TASK_WINDOW.finditer(plan):
        # Only the per-partition run lengths of the position numbering (one row per partition
        # and group) may be windowed in one task; row data never is.
        assert "_bf_rows" in m.group("funcs"), plan


SETTING_JOBS = [feed.feed_violation_report, feed.first_violation_by_route, lookups.lookup_all_requests,
                lookups.lookup_hot_keys, exports.export_temporal, exports.export_products_copy_csv,
                copy_files.copy_csv_round_trip, runlog.reconcile_load_totals, runlog.tenant_store_sizes]


@pytest.mark.parametrize("job", SETTING_JOBS, ids=[j.__name__ for j in SETTING_JOBS])
def test_results_ignore_time_zone_and_partition_count(spark, job):
    folder = data_dir("odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    want = spark_rows(job(spark, folder))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert got == want


@pytest.mark.parametrize("job", [exports.export_exact_numbers, exports.export_products_copy_csv,
                                 copy_files.copy_csv_round_trip], ids=lambda j: j.__name__)
def test_exported_text_ignores_the_ansi_setting(spark, job):
    folder = data_dir("sf0.01")
    want = spark_rows(job(spark, folder))
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert got == want
