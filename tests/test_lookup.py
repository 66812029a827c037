"""Keyed lookups: duplicates, composite keys, NULL keys, typed keys and schema isolation."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkframe.operators.lookup import bulk_lookup, cast_keys
from bulkframe.sources.store import PartitionedTable
from bulkframe.session import work_dir
from bulkframe.spec import BulkError


def payloads(df, col="payload"):
    return sorted(r[col] for r in df.collect())


@pytest.mark.parametrize("on", [["bin no."], ["bin no.", "side"]])
@pytest.mark.parametrize("unique", [True, False])
def test_rows_found_are_those_of_a_plain_filter(spark, on, unique):
    rng = random.Random(len(on))
    rows = [(rng.randrange(30), rng.choice("LR"), f"crate {n}") for n in range(25 if unique else 90)]
    if unique:
        rows = list({r[:len(on)]: r for r in rows}.values())
    asked = [(rng.randrange(40), rng.choice("LR")) for _ in range(50)]
    target = spark.createDataFrame(rows, "`bin no.` int, side string, payload string")
    found = bulk_lookup(target, spark.createDataFrame(asked, "`bin no.` int, side string"), on, unique_target_key=unique)
    keys = {a[:len(on)] for a in asked}
    assert found.columns == target.columns
    assert payloads(found) == sorted(r[2] for r in rows if r[:len(on)] in keys)


def test_a_tenant_is_read_from_its_own_folders(spark):
    schema = "sku string, target_schema string, load_id string"
    table = PartitionedTable(spark, work_dir(spark, "tenants"), spark.createDataFrame([], schema).schema)
    names = ["Kite_EU", 'Kite "EU"', "kite_eu"]
    table.append(spark.createDataFrame([(f"{n}-{i}", n, "x") for n in names for i in range(4)], schema))
    for name in names:
        own = table.read().where(F.col("target_schema") == name)
        found = bulk_lookup(own, table.read().select("sku"), ["sku"])
        assert payloads(found, "sku") == [f"{name}-{i}" for i in range(4)]
        assert "PartitionFilters: [isnotnull(target_schema" in own._jdf.queryExecution().executedPlan().toString()


def test_empty_keys_give_empty_result_even_without_a_table(spark):
    from bulkframe.plans.products import STORE_SCHEMA

    table = PartitionedTable(spark, work_dir(spark, "missing"), STORE_SCHEMA)
    keys = spark.createDataFrame([], "sku string, pos int")
    assert bulk_lookup(table.read(), keys, ["sku"], position="pos").count() == 0


def test_large_key_sets(spark):
    target = spark.range(1, 20001).select(F.col("id").cast("int").alias("id"), F.lit("x").alias("payload"))
    assert bulk_lookup(target, target.select("id"), ["id"]).count() == 20000


def test_null_keys_fail_before_any_join(spark):
    empty = spark.createDataFrame([], "id int, tenant string")
    with pytest.raises(BulkError) as err:
        bulk_lookup(empty, spark.createDataFrame([(1, 1), (None, 2)], "id int, pos int"), ["id"], position="pos")
    assert err.value.position == 2 and err.value.column == "id"
    with pytest.raises(BulkError) as err:
        bulk_lookup(empty, spark.createDataFrame([(None, 1, 1)], "tenant string, id int, pos int"),
                    ["tenant", "id"], position="pos")
    assert err.value.position == 1 and err.value.column == "tenant"
    assert "None" not in str(err.value)


SHELVES = "aisle smallint, height decimal(6,2), opened date, cold boolean, payload string"


@pytest.mark.parametrize("column,key,found", [
    ("aisle", "7", "top"), ("aisle", 7.0, "top"), ("aisle", 7, "top"), ("height", 2.25, "top"), ("height", "02.250", "top"),
    ("opened", "2025-03-01", "top"), ("cold", "true", "top"), ("aisle", 8, None),
    ("aisle", 7.5, BulkError), ("aisle", True, BulkError), ("aisle", 70_000, BulkError), ("aisle", "seven", BulkError),
    ("height", 123456.0, BulkError), ("opened", "2025-02-30", BulkError), ("cold", 1, BulkError)])
def test_a_key_fits_its_column_or_fails_the_lookup(spark, column, key, found):
    shelves = spark.createDataFrame([(7, Decimal("2.25"), dt.date(2025, 3, 1), True, "top"), (1, Decimal("1.00"), None, False, "low")], SHELVES)
    keys = spark.createDataFrame([(1, None), (2, key)], T.StructType([
        T.StructField("pos", T.IntegerType()), T.StructField(column, spark.createDataFrame([(key,)]).schema[0].dataType)]))
    if found is BulkError:
        with pytest.raises(BulkError) as err:
            cast_keys(keys, shelves, [column], position="pos")
        assert err.value.position == 2 and str(key) not in str(err.value).split()
    else:
        typed = cast_keys(keys.where("pos = 2"), shelves, [column])
        assert typed.schema[column].dataType == shelves.schema[column].dataType
        assert payloads(bulk_lookup(shelves, typed, [column])) == ([found] if found else [])


def test_uuid_keys_accept_either_case(spark):
    target = spark.createDataFrame([("2f9903f5-9087-49fb-8002-000000000217", "p")], "id string, payload string")
    keys = spark.createDataFrame([("2F9903F5-9087-49FB-8002-000000000217",)], "id string")
    assert payloads(bulk_lookup(target, cast_keys(keys, target, ["id"], uuid_columns=["id"]), ["id"])) == ["p"]
    with pytest.raises(BulkError):
        cast_keys(spark.createDataFrame([("not-a-uuid",)], "id string"), target, ["id"], uuid_columns=["id"])


def test_lookup_call_logs_matched_rows_and_keys_sent(spark):
    from bulkframe.operators.runlog import read_run_log
    from bulkframe.plans.lookups import lookup_products_by_sku
    from tests.conftest import data_dir, duck

    folder = data_dir("sf0.01")
    root = work_dir(spark, "run-log")
    spark.conf.set("spark.bulkframe.runLogRoot", root)
    try:
        found = lookup_products_by_sku(spark, folder)
    finally:
        spark.conf.unset("spark.bulkframe.runLogRoot")
    con = duck(folder)
    first = con.execute("SELECT min(request_id) FROM lookup_keys").fetchone()[0]
    sent = con.execute(f"SELECT count(*) FROM lookup_keys WHERE request_id = {first}").fetchone()[0]
    logged = [r for r in read_run_log(spark, root).collect() if r["operation"] == "lookup"]
    assert [(r["outcome"], r["rows"], r["keys_sent"]) for r in logged] == [("success", found.count(), sent)]


def test_lookup_call_names_its_first_null_key(spark):
    from bulkframe.plans.lookups import lookup_products_by_sku
    from tests.conftest import data_dir, duck

    folder = data_dir("sf0.001")
    con = duck(folder)
    want = con.execute(
        "SELECT request_id, min(key_pos) FROM lookup_keys WHERE sku IS NULL "
        "GROUP BY request_id ORDER BY request_id LIMIT 1").fetchall()
    assert want, "the small tables hold a call with a NULL key"
    call, first = want[0]
    with pytest.raises(BulkError) as err:
        lookup_products_by_sku(spark, folder, request_id=call)
    assert (err.value.position, err.value.column, err.value.rule) == (first, "sku", "null_key")
    missing = con.execute("SELECT max(request_id) + 1 FROM lookup_keys").fetchall()[0][0]
    with pytest.raises(BulkError) as err:
        lookup_products_by_sku(spark, folder, request_id=missing)
    assert err.value.rule == "route"
