"""Constraint scans report position, column, rule and SQLSTATE, never the value."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bulkframe.operators import checks


def test_repeats_report_later_occurrences_and_nulls_never_collide(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None), (5, None), (6, "a")], "position long, k string")
    v = checks.repeat_violations(rows.withColumn("g", F.lit(1)), ["position"], ["g"], F.col("k"), "k", "position")
    assert sorted(r["position"] for r in v.collect()) == [3, 6]


def test_mixed_ids_report_the_first_record_that_differs(spark):
    rows = spark.createDataFrame([(1, None), (2, None), (3, 91), (4, None), (5, 92)], "position long, id int")
    v = checks.mixed_id_violations(rows.withColumn("g", F.lit(1)), ["g"], F.col("id"), "position")
    assert [r["position"] for r in v.collect()] == [3]
    agree = spark.createDataFrame([(1, 1), (2, 2)], "position long, id int").withColumn("g", F.lit(1))
    assert checks.mixed_id_violations(agree, ["g"], F.col("id"), "position").count() == 0


def test_rules_against_a_walk_over_random_shelves(spark):
    rng = random.Random(11)
    rows = [(n, rng.choice([None, "oak", "pine", "elm", "ash"]), rng.choice([None, -3, 0, 8]), rng.choice([None, 10, 20, 77])) for n in range(1, 60)]
    held, rooms = {"ash"}, {10, 20}
    want, seen = [], set()
    for n, label, load, room in rows:
        want += [(n, "label", "not_null", "23502")] * (label is None) + [(n, "load", "check", "23514")] * (load is not None and load < 0)
        want += [(n, "label", "unique", "23505")] * (label in held | seen) + [(n, "room", "foreign_key", "23503")] * (room is not None and room not in rooms)
        seen |= {label} - {None}
    shelves = spark.createDataFrame(rows, "position long, label string, load int, room int").withColumn("g", F.lit("x"))
    stored = spark.createDataFrame([("x", k) for k in held], "g string, _bf_key string")
    found = checks.row_rule_violations(shelves, ["position"], checks.not_null_rules(["label"]) + checks.check_rules({"load": F.col("load") >= 0}))
    found = found.unionByName(checks.repeat_violations(shelves, ["position"], ["g"], F.col("label"), "label", "position", existing=stored))
    found = found.unionByName(checks.reference_violations(shelves, ["position"], "room", spark.createDataFrame([(r,) for r in rooms], "room int"), "room"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
