"""Mapping nested records to stored columns, and rebuilding records from rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkframe.functions.values import code_of, enum_from_ordinal, enum_ordinal, enum_valid
from bulkframe.operators.mapping import complete_rows, flat_columns, resolve_leaves
from bulkframe.plans.lookups import materialize_products
from bulkframe.plans.products import PRIORITY_CODES, STATUS_VALUES

def test_a_missing_parent_empties_every_leaf_below_it(spark):
    parcels = spark.sql("""SELECT inline(array(
        named_struct('no', 1, 'r', named_struct('route', named_struct('depot', 'K7', 'slot', named_struct('row', 4)), 'rank', 'LOW')),
        named_struct('no', 2, 'r', named_struct('route', named_struct('depot', 'M2', 'slot', NULL), 'rank', NULL)),
        named_struct('no', 3, 'r', named_struct('route', NULL, 'rank', 'HIGH')),
        named_struct('no', 4, 'r', NULL)))""")
    leaves = resolve_leaves(parcels.schema["r"].dataType, {"route.slot.row": "shelf"})
    flat = parcels.select("no", *flat_columns("r", leaves, {"rank": lambda c: code_of(c, PRIORITY_CODES)})).orderBy("no")
    assert flat.columns == ["no", "route_depot", "shelf", "rank"]
    assert [tuple(r) for r in flat.collect()] == [(1, "K7", 4, 1), (2, "M2", None, None), (3, None, None, 9), (4, None, None, None)]


def ddl(spark, text):
    return spark.createDataFrame([], text).schema


def test_default_names_accumulate_prefixes(spark):
    schema = ddl(spark, "addr struct<geo: struct<latitude: double>>, tags array<string>")
    with pytest.raises(ValueError):
        resolve_leaves(schema)
    leaves = resolve_leaves(schema, collections="omit")
    assert [(leaf.path, leaf.column, leaf.action) for leaf in leaves] == [
        ("addr.geo.latitude", "addr_geo_latitude", "store"), ("tags", None, "omit")]


def test_one_field_can_fill_several_columns(spark):
    boxes = spark.sql("SELECT named_struct('label', 'Q9', 'kg', 2) AS r")
    leaves = resolve_leaves(boxes.schema["r"].dataType, {"label": ["label", "search_label"]})
    flat = boxes.select(*flat_columns("r", leaves, {"search_label": F.lower})).collect()
    assert [r.asDict() for r in flat] == [{"label": "Q9", "search_label": "q9", "kg": 2}]
    with pytest.raises(ValueError):
        resolve_leaves(boxes.schema["r"].dataType, {"label": ["label", "kg"]})


def test_omitted_columns_take_defaults_and_present_nulls_stay(spark):
    rows = spark.createDataFrame([(1, None), (2, "x")], "n int, kind string")
    schema = ddl(spark, "kind string, n bigint, grade int, note string, twice long")
    full = complete_rows(rows, schema, {"kind": F.lit("plain"), "grade": F.lit(3), "twice": F.col("n") * 2})
    assert full.columns == schema.fieldNames()
    assert sorted(tuple(r) for r in full.drop("kind").collect()) == [(1, 3, None, 2), (2, 3, None, 4)]
    assert {r["kind"] for r in full.collect()} == {None, "x"}
    with pytest.raises(ValueError):
        complete_rows(rows, schema, {"colour": F.lit("red")})


def test_clashing_names_are_rejected(spark):
    with pytest.raises(ValueError):
        resolve_leaves(ddl(spark, "a_b string, a struct<b: string>"))
    with pytest.raises(ValueError):
        resolve_leaves(T.StructType([T.StructField("Name", T.StringType()), T.StructField("name", T.StringType())]))


def test_enums(spark):
    df = spark.createDataFrame([("ACTIVE",), ("DISABLED",), ("active",), (None,), ("",)], "s string")
    got = [tuple(r) for r in df.select(enum_valid("s", STATUS_VALUES), enum_ordinal("s", STATUS_VALUES)).collect()]
    assert got == [(True, 0), (True, 1), (False, None), (None, None), (False, None)]
    back = spark.createDataFrame([(0,), (2,), (None,)], "o int").select(enum_from_ordinal("o", STATUS_VALUES)).collect()
    assert [r[0] for r in back] == ["ACTIVE", "DISCONTINUED", None]


def test_materialize_inverts_flattening(spark):
    from bulkframe.plans.products import STORE_SCHEMA

    row = {f.name: None for f in STORE_SCHEMA.fields}
    full = dict(row, id="a", sku="s", price=Decimal("1.00"), currency="EUR", priority=5, shipping_city="X",
                shipping_geo_latitude=1.0, shipping_geo_longitude=None, maker_id=7)
    empty = dict(row, id="b", sku="t")
    df = spark.createDataFrame([tuple(full.values()), tuple(empty.values())], STORE_SCHEMA)
    rec = {r["id"]: r for r in materialize_products(df).collect()}
    assert rec["a"]["priority"] == "MEDIUM" and rec["a"]["maker"]["id"] == 7
    assert rec["a"]["shipping"]["point"]["latitude"] == 1.0 and rec["a"]["shipping"]["city"] == "X"
    assert rec["b"]["shipping"] is None and rec["b"]["maker"] is None and rec["b"]["priority"] is None
