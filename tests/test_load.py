"""Bulk inserts: batch counts, atomic and per-batch failure, write results and run log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bulkframe.operators import checks
from bulkframe.operators.load import bulk_insert
from bulkframe.operators.positions import batch_number, with_positions
from bulkframe.operators.runlog import CallTimer, read_run_log, summarize
from bulkframe.session import work_dir
from bulkframe.sources.store import PartitionedTable
from bulkframe.spec import BulkError, WriteResult

SCHEMA = "id int, value string, target_schema string, load_id string, batch_no int"


def staged(spark, ids, batch_size):
    df = spark.createDataFrame([(seq, i, f"v{seq}") for seq, i in enumerate(ids, start=1)], "seq int, id int, value string")
    pos = with_positions(df, ["seq"])
    rows = pos.select("id", "value", F.lit("tenant_a").alias("target_schema"), F.lit("l1").alias("load_id"),
                      batch_number("position", batch_size).cast("int").alias("batch_no"), "position")
    violations = checks.row_rule_violations(rows, ["position"], checks.check_rules({"id": F.col("id") > 0}))
    return rows, violations


def table(spark):
    return PartitionedTable(spark, work_dir(spark, "load"), spark.createDataFrame([], SCHEMA).schema)


@pytest.mark.parametrize("bad", [{1}, {6, 9}, {11}])
def test_what_stays_of_a_load_with_bad_rows(spark, bad):
    rows, violations = staged(spark, [-n if n in bad else n for n in range(1, 12)], 4)
    failed = (min(bad) + 3) // 4
    for mode, stays in (("atomic", 0), ("per_batch", 4 * (failed - 1))):
        t = table(spark)
        with pytest.raises(BulkError) as err:
            bulk_insert(t, rows, violations, batch_size=4, mode=mode)
        assert (err.value.position, err.value.batch) == (min(bad), failed)
        assert sorted(r["id"] for r in t.read().collect()) == list(range(1, stays + 1))


def test_clean_load_reports_rows_and_batches(spark):
    rows, violations = staged(spark, list(range(1, 2501)), 1000)
    t = table(spark)
    assert bulk_insert(t, rows, violations, batch_size=1000) == WriteResult(2500, 3)
    assert t.read().groupBy("batch_no").count().count() == 3


@pytest.mark.parametrize("ids,batch_size", [([1, 2, 3, 4, -5], 2), ([1, 2, -3, 4, 5, 6, 7], 2),
                                            ([-1, 2], 3), ([1, 2, 3, 4, 5, 6, 7], 3), ([1, 2, 3, -4], 4)])
def test_known_record_count_gives_the_counted_result(spark, ids, batch_size):
    """Rows and batches taken from the number of records equal those counted from the rows."""
    results = []
    for positioned in (None, len(ids)):
        rows, violations = staged(spark, ids, batch_size)
        t = table(spark)
        try:
            results.append(bulk_insert(t, rows, violations, batch_size=batch_size, mode="per_batch",
                                       positioned=positioned))
        except BulkError as err:
            results.append(err.result)
        results.append(sorted(r["id"] for r in t.read().collect()))
    assert results[:2] == results[2:]


def test_batches_are_counted_per_group(spark):
    rows = spark.createDataFrame(
        [(g, i, f"v{i}", "tenant_a", "l1", (i - 1) // 2 + 1, i) for g in ("r1", "r2") for i in range(1, 4)],
        "route string, id int, value string, target_schema string, load_id string, batch_no int, position long")
    violations = checks.row_rule_violations(rows, ["position"], checks.check_rules({"id": F.col("id") > 0}))
    t = table(spark)
    assert bulk_insert(t, rows, violations, batch_size=2, groups=("route",)) == WriteResult(6, 4)


def test_empty_input_writes_nothing(spark):
    rows, violations = staged(spark, [], 3)
    t = table(spark)
    assert bulk_insert(t, rows.limit(0), violations.limit(0), batch_size=3) == WriteResult(0, 0)
    assert t.read().count() == 0


def test_null_record_position(spark):
    df = spark.createDataFrame([(1, {"id": 1}), (2, None), (3, {"id": 3})], "seq int, record struct<id:int>")
    pos = with_positions(df, ["seq"])
    v = checks.row_rule_violations(pos, ["position"], [(F.col("record").isNull(), None, "null_record", None)])
    assert [r["position"] for r in v.collect()] == [2]


def test_run_log_metrics(spark):
    root = work_dir(spark, "run-log")
    CallTimer(spark, "insert", log_root=root).record("success", rows=10, batches=1)
    CallTimer(spark, "lookup", log_root=root).record("success", rows=3, keys_sent=100)
    CallTimer(spark, "insert", log_root=root).record("success", rows=0, batches=0)
    CallTimer(spark, "insert", log_root=root).record("error", rows=5)
    got = {(r["operation"], r["outcome"]): (r["calls"], r["rows"], r["batches"])
           for r in summarize(read_run_log(spark, root)).collect()}
    assert got == {("insert", "success"): (2, 10, 1), ("lookup", "success"): (1, 3, 0), ("insert", "error"): (1, 0, 0)}


def test_a_write_makes_one_folder_per_schema_and_a_replay_replaces_only_its_own(spark):
    t = table(spark)
    rows = spark.range(40).selectExpr("int(id) AS id", "'v' AS value", "concat('tenant_', id % 2) AS target_schema",
                                      "concat('file-', id) AS load_id", "1 AS batch_no")
    t.append(rows)
    folders = {path.rsplit("/", 1)[0] for path in t.read().inputFiles()}
    assert len(folders) == 2
    t.replace(rows.where("id < 10"), "w1")
    t.replace(rows.where("id < 6"), "w1")
    t.replace(rows.where("id < 3"), "w2")
    assert t.read().count() == 40 + 6 + 3
