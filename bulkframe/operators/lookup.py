"""Keyed lookups: every target row whose simple or composite key is in a large key set.

Relationally a lookup is a left semi join of the target with the keys, so repeated keys never
repeat rows, every matching target row comes back (duplicates included) and a missing key
gives nothing. Equality is not null-safe and a NULL key part is an error, checked eagerly
before any join runs. Keys take the target column's type; a key that does not fit it is an
error, not a miss. The join strategy is left to the optimizer: a small key set is broadcast
at run time, a large one is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkframe.functions.values import is_uuid
from bulkframe.operators.skew import quoted, keyed_join
from bulkframe.spec import BulkError


def key_report(keys: DataFrame, key_columns: Sequence[str], position: str | None, extra=None):
    """``(keys sent, first NULL key, extra values)`` from one pass over the keys.

    The first NULL key is ``(position, column)``, the column being the first NULL part in key
    column order, or None when no key has a NULL part. Without ``position`` it is
    ``(None, None)`` when any key has a NULL part. ``extra`` maps names to more aggregate
    columns computed in the same pass; their values come back as a dict.
    """
    extra = dict(extra or {})
    any_null = F.lit(False)
    for c in key_columns:
        any_null = any_null | quoted(c).isNull()
    if position is None:
        first = F.max(any_null)
    else:
        which = None
        for c in reversed(list(key_columns)):
            which = F.lit(c) if which is None else F.when(quoted(c).isNull(), F.lit(c)).otherwise(which)
        first = F.min(F.when(any_null, F.struct(F.col(position).alias("p"), which.alias("c"))))
    row = keys.agg(F.count(F.lit(1)).alias("_bf_n"), first.alias("_bf_first"),
                   *[agg.alias(name) for name, agg in extra.items()]).collect()[0]
    found = row["_bf_first"]
    values = {name: row[name] for name in extra}
    if position is None:
        return int(row["_bf_n"]), ((None, None) if found else None), values
    return int(row["_bf_n"]), (None if found is None else (found["p"], found["c"])), values


def require_keys(keys: DataFrame, key_columns: Sequence[str], position: str | None = None) -> int:
    """Raise when any key part is NULL, naming the first such position and column.

    Returns the number of keys sent, repeats included.
    """
    sent, hit, _ = key_report(keys, key_columns, position)
    raise_null_key(hit, position)
    return sent


def raise_null_key(hit, position: str | None) -> None:
    """Raise for the first NULL key found by :func:`key_report`, if any."""
    if hit is not None and position is None:
        raise BulkError("lookup key has a NULL part", rule="null_key")
    if hit is not None:
        raise BulkError(f"lookup key at position {hit[0]} has NULL {hit[1]}", position=hit[0],
                        column=hit[1], rule="null_key")


def cast_keys(keys: DataFrame, target: DataFrame, on: Sequence[str], uuid_columns: Sequence[str] = (),
              position: str | None = None) -> DataFrame:
    """Keys cast to the target columns' types; a key outside a type is an error.

    So is a number that the type can't hold exactly, such as 1.5 for an integer column, and a boolean for a
    column that isn't one.
    UUID columns (text) accept either case and compare lower-cased. The target is never cast.
    """
    cols = []
    bad = F.lit(False)
    for c in on:
        dtype = target.schema[c].dataType
        src = quoted(c)
        if c in uuid_columns:
            cast = F.when(is_uuid(src), F.lower(src.cast("string")))
        else:
            cast = src.try_cast(dtype)
            if dtype.simpleString() == "string":
                cast = src.cast("string")
        given = keys.schema[c].dataType
        if isinstance(given, T.NumericType) and isinstance(dtype, T.NumericType):
            # Compared in the key's own type, where a cast that lost nothing gives the same number back.
            cast = F.when(cast.try_cast(given) == src, cast)
        elif isinstance(given, T.BooleanType) != isinstance(dtype, T.BooleanType) and dtype != T.StringType():
            cast = F.when(F.lit(isinstance(given, T.StringType)), cast)
        bad = bad | (src.isNotNull() & cast.isNull())
        cols.append((c, cast))
    if keys.where(bad).limit(1).count():
        where = None
        if position is not None:
            where = keys.where(bad).agg(F.min(position)).collect()[0][0]
        raise BulkError(f"lookup key at position {where} does not fit the target type", position=where,
                        rule="type")
    return keys.select(*[expr.alias(c) for c, expr in cols], *([position] if position else []))


def bulk_lookup(target: DataFrame, keys: DataFrame, on: Sequence[str], *, unique_target_key: bool = False,
                position: str | None = None, stats: dict | None = None, checked: bool = False) -> DataFrame:
    """Target rows whose ``on`` columns equal one key tuple, all target columns in table order.

    Keys are checked for NULL parts first. When the target key may repeat (a non-unique
    column), adaptive execution splits its hot values over several tasks.
    ``stats``, when given, receives ``keys_sent``, counted in the same pass as the check.
    ``checked`` says the caller already ran that check (see :func:`key_report`).
    """
    if not checked:
        sent = require_keys(keys, on, position)
        if stats is not None:
            stats["keys_sent"] = sent
    distinct = keys.select(*[quoted(c) for c in on]).distinct()
    if unique_target_key:
        return target.join(distinct, list(on), "left_semi").select(*[quoted(c) for c in target.columns])
    return keyed_join(target, distinct, list(on), "left_semi")
