"""Atomic COPY file imports against a file-by-file replay of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest

from bulkframe.plans import products as P
from bulkframe.plans.copy_files import copy_csv_quarantine, import_copy_files, load_copy_csv_files
from bulkframe.plans.loads import store_table
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir


def replay(spark, folder):
    """Import the files one at a time in name order, as sequential atomic appends would."""
    files = sorted((r["file_name"], r["target_schema"]) for r in read_table(spark, folder, "copy_files").collect())
    quarantined = {r["file_name"] for r in copy_csv_quarantine(spark, folder).collect()}
    rows: dict[str, list] = {}
    for r in load_copy_csv_files(spark, folder).collect():
        rows.setdefault(r["file_name"], []).append(r)
    enabled = {r["target_schema"] for r in read_table(spark, folder, "tenant_routes").collect() if r["enabled"]}
    makers = {r["maker_id"] for r in read_table(spark, folder, "makers").collect()}
    taken = set()
    for r in read_table(spark, folder, "product_store").collect():
        if r["sku"] is not None:
            taken.add((r["target_schema"], "sku", r["sku"]))
        if r["id"] is not None:
            taken.add((r["target_schema"], "id", r["id"].lower()))
    out = {}
    for name, schema in files:
        mine = rows.get(name, [])
        keys = [(schema, "sku", r["sku"]) for r in mine if r["sku"] is not None]
        keys += [(schema, "id", r["id"].lower()) for r in mine if r["id"] is not None]
        checks = [
            ("quarantine", name in quarantined),
            ("route", schema not in enabled),
            ("not_null", any(r[c] is None for r in mine for c in ("id", "sku", "category", "name", "price", "status", "updated_at"))),
            ("check", any((r["price"] is not None and r["price"] < 0) or (r["stock"] is not None and r["stock"] < 0)
                          for r in mine)),
            ("type", any(r["status"] is not None and r["status"] not in P.STATUS_VALUES for r in mine)),
            ("unique", len(set(keys)) < len(keys) or any(k in taken for k in keys)),
            ("foreign_key", any(r["maker_id"] is not None and r["maker_id"] not in makers for r in mine)),
        ]
        reason = next((rule for rule, failed in checks if failed), None)
        if reason is None:
            taken.update(keys)
            out[name] = (schema, "success", len(mine), None)
        else:
            out[name] = (schema, "error", 0, reason)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_import_matches_a_file_by_file_replay(spark, folder):
    d = data_dir(folder)
    root = work_dir(spark, "copy-import-store")
    got = {r["file_name"]: (r["target_schema"], r["outcome"], r["affected_rows"], r["reason"])
           for r in import_copy_files(spark, d, store_root=root).collect()}
    assert got == replay(spark, d)
    written = store_table(spark, root).read()
    per_file = {r["load_id"]: r["count"] for r in written.groupBy("load_id").count().collect()}
    assert per_file == {name: n for name, (_, outcome, n, _) in got.items() if outcome == "success" and n}


def made_up_line(n, sku, price="10.00", status="ACTIVE", maker="1"):
    # A made-up product record in COPY CSV form, for the test only.
    return (f"00000000-0000-4000-8000-{n:012x},{sku},toys,test item {n},{price},{status},1,\\N,{maker},5,1.5,"
            f"\\x00ff,2020-01-01,2026-01-01T00:00:00Z")


def test_each_outcome_on_made_up_files(spark):
    src = data_dir("odd")
    folder = work_dir(spark, "copy-import-data")
    for name in ("tenant_routes", "makers", "product_store", "lookup_keys", "product_feed"):
        read_table(spark, src, name).write.parquet(f"{folder}/{name}.parquet")
    files = [
        ("f1.csv", "north_shop", "\n".join([made_up_line(1, "NEW-1"), made_up_line(2, "NEW-2")]) + "\n"),
        ("f2.csv", "north_shop", made_up_line(3, "NEW-1") + "\n"),               # repeats a written sku
        ("f3.csv", "north_shop", made_up_line(4, "NEW-3", maker="999999") + "\n"),  # unknown maker
        ("f4.csv", "north_shop", made_up_line(5, "NEW-4", price="-1.00") + "\n"),
        ("f5.csv", "north_shop", made_up_line(6, "NEW-5", status="BOGUS") + "\n"),
        ("f6.csv", "north_shop", made_up_line(7, "NEW-3") + "\n"),               # f3 was rejected, so NEW-3 is free
        ("f7.csv", "paused_shop", made_up_line(8, "NEW-6") + "\n"),              # disabled route
        ("f8.csv", "north_shop", ""),                                          # no records
        ("f9.csv", "Kite \"EU\"", made_up_line(9, "NEW-1") + "\n"),              # same sku, other schema
        ("g1.csv", "north_shop", made_up_line(10, "\\N") + "\n"),               # no sku
        ("g2.csv", "north_shop", "\\N" + made_up_line(11, "NEW-7")[36:] + "\n"),  # no id
        ("g3.csv", "north_shop", made_up_line(12, "NEW-8")[:-20] + "\\N\n"),      # no update time
    ]
    spark.createDataFrame(
        [(n, s, c, dt.datetime(2026, 1, 1)) for n, s, c in files],
        "file_name string, target_schema string, content string, written_at timestamp",
    ).write.parquet(f"{folder}/copy_files.parquet")
    root = work_dir(spark, "copy-import-store")
    got = {r["file_name"]: (r["outcome"], r["affected_rows"], r["reason"])
           for r in import_copy_files(spark, folder, store_root=root).collect()}
    assert got == {
        "f1.csv": ("success", 2, None), "f2.csv": ("error", 0, "unique"), "f3.csv": ("error", 0, "foreign_key"),
        "f4.csv": ("error", 0, "check"), "f5.csv": ("error", 0, "type"), "f6.csv": ("success", 1, None),
        "f7.csv": ("error", 0, "route"), "f8.csv": ("success", 0, None), "f9.csv": ("success", 1, None),
        "g1.csv": ("error", 0, "not_null"), "g2.csv": ("error", 0, "not_null"), "g3.csv": ("error", 0, "not_null")}
    assert {k: v[1:] for k, v in replay(spark, folder).items()} == got
    assert {r["currency"] for r in store_table(spark, root).read().collect()} == {"EUR"}
    stored = sorted((r["target_schema"], r["sku"], r["load_id"]) for r in store_table(spark, root).read().collect())
    assert stored == [("Kite \"EU\"", "NEW-1", "f9.csv"), ("north_shop", "NEW-1", "f1.csv"),
                      ("north_shop", "NEW-2", "f1.csv"), ("north_shop", "NEW-3", "f6.csv")]
