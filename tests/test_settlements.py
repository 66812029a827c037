"""Settlements in declared domains against a conversion of single values with Python's own types."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Context

import pytest

from bulkframe.functions import domains
from bulkframe.operators.runlog import RUN_LOG_CONF, read_run_log
from bulkframe.plans.settlements import import_settlements, lookup_settlements
from bulkframe.session import work_dir
from bulkframe.sources.tables import read_table
from tests.conftest import data_dir

TIME = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"


def number(value, before, after, form):
    if not re.fullmatch(form, value, re.ASCII):
        return None
    # Python's exponents are limited; beyond four digits they all move the point out of reach.
    parsed = Context(prec=400).create_decimal(re.sub(r"(?<=[eE+-])\d{5,}$", "9999", value) if "e" in value.lower() else value)
    plain = format(parsed.copy_abs(), "f") if parsed or parsed.as_tuple().exponent <= 0 else "0"
    whole, _, fraction = plain.partition(".")
    if len(whole) > before or len(fraction) > after:
        return None
    return ("-" if parsed < 0 else "") + plain


def clock(value, offset):
    if not re.fullmatch(TIME + (r"(Z|[+-](0\d|1[0-5]):[0-5]\d)" if offset else ""), value, re.ASCII):
        return None
    zone = re.search(r"(Z|[+-]..:..)?$", value)[0]
    time = value[:len(value) - len(zone)]
    time = time if time.count(":") == 2 else time + ":00"
    if "." in time:
        time = time.rstrip("0").rstrip(".")
    return time + ("Z" if zone[1:] == "00:00" else zone)


CONVERT = {
    "branch_code": lambda v: v if 1 <= len(v) <= 8 else None,
    "account_no": lambda v: number(v, 50, 0, r"[+-]?\d+"),
    "amount": lambda v: number(v, 30, 20, r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"),
    "cut_off": lambda v: clock(v, False),
    "pickup_at": lambda v: clock(v, True),
}


def plain_import(rows):
    out = {}
    for r in rows:
        values = {name: None if r[name] is None else convert(r[name]) for name, convert in CONVERT.items()}
        bad = next((name for name in CONVERT if r[name] is not None and values[name] is None), None)
        out[r["settlement_id"]] = (*([None] * 5 if bad else values.values()), bad)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_import(spark, folder):
    output = work_dir(spark, "settlements")
    got = {r[0]: tuple(r)[1:] for r in import_settlements(spark, data_dir(folder), output).collect()}
    assert got == plain_import(read_table(spark, data_dir(folder), "settlements").collect())
    bad = sum(row[-1] is not None for row in got.values())
    assert spark.read.parquet(f"{output}/settlements").count() == len(got) - bad
    assert spark.read.parquet(f"{output}/quarantine").count() == bad > 0


def test_made_up_numbers_and_times(spark):
    numbers = ["2.50E+3", "1E-7", "-0.00", "+007.10", "0E99999999999999999999", "1E99999999999999999999", "0E-21", "5e-20", "12.5E1", "12.5E-1", "-1.5e0", ".5", "5.",
               "1e", " 1", "1\n", "٣", "9" * 30 + "." + "9" * 20, "9" * 31, "0" * 60 + "1", "0.0000001E7", "", "-", "1.0E-1000000000"]
    times = ["08:00", "23:59:59.120000", "24:00", "08:00:00.0", "8:00", "08:00:60", "08:00.5", "08:00:00.1234567", "08:00:00\n"]
    cases = [(domains.decimal(30, 20), numbers, CONVERT["amount"]), (domains.integer(50), [*numbers, "-000", "+" + "0" * 9 + "7" * 50, "7" * 51], CONVERT["account_no"]),
             (domains.time_of_day(), times, CONVERT["cut_off"]),
             (domains.offset_time_of_day(), [t + z for t in times for z in ("Z", "+00:00", "-15:59", "+16:00", "", "z")], CONVERT["pickup_at"])]
    for domain, values, convert in cases:
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = {r[0]: r[1] for r in df.select("v", domain.canonical(df.v)).collect()}
        assert got == {v: convert(v) for v in values}, domain.name


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lookup(spark, folder):
    d, log = data_dir(folder), work_dir(spark, "settlement-log")
    stored, calls, want = defaultdict(set), defaultdict(set), set()
    for i, row in plain_import(read_table(spark, d, "settlements").collect()).items():
        if row[5] is None and None not in (row[0], row[1], row[3]):
            stored[row[0], row[1], row[3]].add((i, *row[:5]))
    for r in sorted(read_table(spark, d, "settlement_keys").collect(), key=lambda r: (r["request_id"], r["key_pos"])):
        key = [None if r[name] is None else CONVERT[name](r[name]) for name in ("branch_code", "account_no", "cut_off")]
        calls[r["request_id"]].add((r["key_pos"], *key))
    for call, keys in calls.items():
        bad = min(((key[0], key.index(None, 1)) for key in keys if None in key[1:]), default=None)
        if bad:
            want.add((call, *[None] * 6, bad[0], ("branch_code", "account_no", "cut_off")[bad[1] - 1]))
        else:
            want |= {(call, *row, None, None) for key in keys for row in stored[key[1:]]}
    spark.conf.set(RUN_LOG_CONF, log)
    try:
        got = [tuple(r) for r in lookup_settlements(spark, d).collect()]
    finally:
        spark.conf.unset(RUN_LOG_CONF)
    assert len(got) == len(set(got)) and set(got) == want
    assert read_run_log(spark, log).count() == len(calls)
