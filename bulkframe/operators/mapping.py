"""Mapping nested records onto flat stored columns, and rebuilding records from rows.

A mapping is resolved from the input ``StructType`` before any row is read: every leaf field
gets a stored column name (the path joined with ``_`` unless renamed), several names, or is omitted. Nested
values are read with ``getField``, so a NULL parent makes every leaf below it NULL, and
Catalyst prunes the scan to the leaves that are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNSUPPORTED_TYPES = (T.ArrayType, T.MapType, T.DayTimeIntervalType, T.YearMonthIntervalType,
                     T.CalendarIntervalType, T.VariantType)


@dataclass(frozen=True)
class Leaf:
    """One leaf field of the input record and where it is stored."""

    path: str
    data_type: T.DataType
    column: str | None
    action: str  # "store" or "omit"


def resolve_leaves(schema: T.StructType, renames: Mapping[str, str | Sequence[str]] | None = None,
                   omit: Iterable[str] = (), collections: str = "reject",
                   separator: str = "_") -> list[Leaf]:
    """Resolve every leaf path of ``schema`` to a stored column or an omission.

    ``renames`` gives a path its column, or a list of columns that each store its value.

    Collections and other unsupported types reject the whole mapping unless they are listed
    in ``omit`` or ``collections="omit"``. Two stored names that are equal, or equal when
    case is ignored, are rejected since Spark resolves names without case by default.
    """
    renames = dict(renames or {})
    omitted = set(omit)
    leaves: list[Leaf] = []

    def walk(struct: T.StructType, prefix: str) -> None:
        for field in struct.fields:
            path = f"{prefix}{field.name}"
            if path in omitted:
                leaves.append(Leaf(path, field.dataType, None, "omit"))
            elif isinstance(field.dataType, T.StructType):
                walk(field.dataType, path + ".")
            elif isinstance(field.dataType, UNSUPPORTED_TYPES):
                if collections == "omit" and isinstance(field.dataType, (T.ArrayType, T.MapType)):
                    leaves.append(Leaf(path, field.dataType, None, "omit"))
                else:
                    raise ValueError(f"field {path} has unsupported type {field.dataType.simpleString()}")
            else:
                names = renames.get(path, path.replace(".", separator))
                leaves.extend(Leaf(path, field.dataType, name, "store") for name in ([names] if isinstance(names, str) else names))

    walk(schema, "")
    unknown = set(renames) - {leaf.path for leaf in leaves}
    if unknown:
        raise ValueError(f"renamed paths do not exist: {sorted(unknown)}")
    seen: dict[str, str] = {}
    for leaf in leaves:
        if leaf.column is None:
            continue
        folded = leaf.column.lower()
        if folded in seen:
            raise ValueError(f"stored names clash: {seen[folded]} and {leaf.column}")
        seen[folded] = leaf.column
    if not seen:
        raise ValueError("the mapping stores no column")
    return leaves


def leaf_column(root: Column | str, path: str) -> Column:
    """The value at a dotted path below a struct column."""
    c = F.col(root) if isinstance(root, str) else root
    for part in path.split("."):
        c = c.getField(part)
    return c


def flat_values(root: Column | str, leaves: list[Leaf],
                converters: Mapping[str, Callable[[Column], Column]] | None = None) -> dict[str, Column]:
    """Stored values by column name for the resolved leaves, with write converters applied."""
    converters = converters or {}
    out: dict[str, Column] = {}
    for leaf in leaves:
        if leaf.action != "store":
            continue
        value = leaf_column(root, leaf.path)
        fn = converters.get(leaf.column)
        out[leaf.column] = fn(value) if fn else value
    return out


def flat_columns(root: Column | str, leaves: list[Leaf],
                 converters: Mapping[str, Callable[[Column], Column]] | None = None) -> list[Column]:
    """Stored columns, aliased, in leaf order."""
    return [value.alias(name) for name, value in flat_values(root, leaves, converters).items()]


def complete_rows(rows: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """``rows`` with exactly the columns of ``schema``: a column they omit takes its default, or NULL.

    A column that is present keeps its values, NULL too. Defaults may use any column of ``rows``.
    """
    defaults = defaults or {}
    unknown = set(defaults) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"defaults for columns that do not exist: {sorted(unknown)}")
    return rows.select(*[
        F.col(f"`{f.name}`") if f.name in rows.columns else defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def leaves_frame(spark, leaves: list[Leaf]) -> DataFrame:
    """The resolved mapping as rows: path, Spark SQL type name, stored column, action."""
    schema = "path string, source_type string, column string, action string"
    return spark.createDataFrame(
        [(leaf.path, leaf.data_type.simpleString(), leaf.column, leaf.action) for leaf in leaves], schema)


def struct_or_null(fields: Mapping[str, Column]) -> Column:
    """A struct of the fields, or NULL when every field is NULL (the inverse of flattening)."""
    any_set = None
    for value in fields.values():
        any_set = value.isNotNull() if any_set is None else (any_set | value.isNotNull())
    return F.when(any_set, F.struct(*[v.alias(k) for k, v in fields.items()]))
