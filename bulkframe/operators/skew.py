"""Equi-joins by column name that keep the left table's column order.

One key may hold a large share of the rows. Such joins stay plain sort-merge joins, which
adaptive execution splits where a partition is much larger than the others, whatever the number
of hot keys; nothing is sampled beforehand and no key is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column reference that takes ``name`` literally, even with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def keyed_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` with the left columns in order, then the right's other columns."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    right_cols = [] if how in ("left_semi", "left_anti") else [c for c in right.columns if c not in on]
    return left.join(right, on, how).select(*[quoted(c) for c in [*left.columns, *right_cols]])
