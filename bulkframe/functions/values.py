"""Value rules and converters as built-in column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID in its 8-4-4-4-12 hexadecimal form, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_uuid(col: Column | str) -> Column:
    """True for a canonical UUID of either case; NULL stays NULL; empty text is invalid."""
    return _c(col).rlike(UUID_PATTERN)


def enum_valid(col: Column | str, values: Sequence[str]) -> Column:
    """True when the text is exactly one declared name (case and spaces count); NULL for NULL."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c.isin(list(values)))


def enum_ordinal(col: Column | str, values: Sequence[str]) -> Column:
    """Zero-based declared position of the name; NULL for NULL and for undeclared names."""
    c = _c(col)
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.when(pos > 0, (pos - 1).cast("int"))


def enum_from_ordinal(col: Column | str, values: Sequence[str]) -> Column:
    """Name of a zero-based position; NULL for NULL and for positions outside the list."""
    pos = _c(col).cast("int")
    inside = pos.isNotNull() & (pos >= 0) & (pos < len(values))
    return F.when(inside, F.element_at(F.array(*[F.lit(v) for v in values]), pos + 1))


def code_of(col: Column | str, codes: Mapping[str, int]) -> Column:
    """Stored code of a name through a fixed code table; NULL for NULL and unknown names."""
    c = _c(col)
    expr = None
    for name, code in codes.items():
        expr = (F.when(c == name, F.lit(code)) if expr is None else expr.when(c == name, F.lit(code)))
    return expr.cast("int")


def name_of(col: Column | str, codes: Mapping[str, int]) -> Column:
    """Inverse of :func:`code_of`."""
    c = _c(col)
    expr = None
    for name, code in codes.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name)))
    return expr


def generated_uuid(namespace: Column | str, *parts: Column | str) -> Column:
    """A lower-case version-4 UUID derived from a namespace and the row's identifying parts.

    The value is a SHA-256 digest of its inputs, so a retried task produces the same id and
    distinct inputs give distinct ids except with negligible probability (122 random bits).
    """
    h = F.sha2(F.concat_ws("\u0001", _c(namespace), *[_c(p).cast("string") for p in parts]), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
                    F.substring(h, 21, 12))
