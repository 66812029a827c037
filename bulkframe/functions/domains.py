"""Declared value domains: what text a column accepts, and the one way in which it writes each value.

A domain turns received text into its canonical text, or NULL where it doesn't fit, so that equal values
are equal texts. Numbers may be longer than Spark's 38 digits and times of day need no date, as both stay
text. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIME = r"^((?:[01][0-9]|2[0-3]):[0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,6}))?)?"
_OFFSET = r"(Z|[+-](?:0[0-9]|1[0-5]):[0-5][0-9])"


@dataclass(frozen=True)
class Domain:
    """A domain's SQL-like name and its conversion of received text."""

    name: str
    canonical: Callable[[Column], Column]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def text(least: int, most: int) -> Domain:
    """Text of ``least`` to ``most`` characters, kept as it is."""
    return Domain(f"varchar({most})", lambda c: F.when(F.length(c).between(least, most), c))


def _signed(c: Column, digits: Column) -> Column:
    return F.when(F.startswith(c, F.lit("-")) & digits.rlike("[1-9]"), F.concat(F.lit("-"), digits)).otherwise(digits)


def integer(most_digits: int) -> Domain:
    """Integers with an optional sign, written without plus sign, leading zeros or negative zero."""
    def canonical(c: Column) -> Column:
        digits = F.regexp_extract(c, r"^[+-]?0*([0-9]+)\z", 1)
        return F.when(digits.rlike(rf"^[0-9]{{1,{most_digits}}}\z"), _signed(c, digits))

    return Domain(f"numeric({most_digits})", canonical)


def decimal(before: int, after: int) -> Domain:
    """Decimals with up to ``before`` and ``after`` digits around the point, written without exponent; trailing zeros stay."""
    form = r"^[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"

    def canonical(c: Column) -> Column:
        # Beyond this many places either way no digits fit, unless all are zeros before the point.
        far = F.length(c) + before + after
        power = F.regexp_extract(c, form, 3)
        shift = F.when(power == "", F.lit(0)).otherwise(F.coalesce(power.try_cast("bigint"), F.when(F.startswith(power, F.lit("-")), -far).otherwise(far)))
        parts = F.struct(F.regexp_extract(c, form, 1).alias("whole"), F.regexp_extract(c, form, 2).alias("fraction"),
                         F.least(F.greatest(shift, -far), far).cast("int").alias("shift"))
        return F.when(c.rlike(form), _let(parts, lambda part: moved(c, part)))

    def moved(c: Column, part: Column) -> Column:
        """The digits with the point moved, and zeros added on the side that it moves past."""
        digits, point = F.concat(part["whole"], part["fraction"]), F.length(part["whole"]) + part["shift"]
        padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
        return _let(F.struct(padded.alias("digits"), F.greatest(point, F.lit(1)).alias("point")), lambda number: written(c, number))

    def written(c: Column, number: Column) -> Column:
        left = F.regexp_extract(F.substring(number["digits"], F.lit(1), number["point"]), r"^0*([0-9]+)\z", 1)
        sides = F.struct(left.alias("left"), F.substring(number["digits"], number["point"] + 1, F.length(number["digits"])).alias("right"))
        return _let(sides, lambda side: F.when(
            (F.length(side["left"]) <= before) & (F.length(side["right"]) <= after),
            _signed(c, F.concat_ws(".", side["left"], F.when(side["right"] != "", side["right"])))))

    return Domain(f"numeric({before + after},{after})", canonical)


def _clock(c: Column, form: str) -> Column:
    """Hours, minutes and seconds, and a fraction without trailing zeros."""
    minutes, seconds = F.regexp_extract(c, form, 1), F.regexp_extract(c, form, 2)
    fraction = F.regexp_extract(F.regexp_extract(c, form, 3), r"^([0-9]*?)0*\z", 1)
    return F.concat(minutes, F.lit(":"), F.when(seconds == "", "00").otherwise(seconds), F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction)))


def time_of_day() -> Domain:
    """Times of day to the microsecond, written with seconds and without trailing zeros."""
    form = _TIME + r"\z"
    return Domain("time", lambda c: F.when(c.rlike(form), _clock(c, form)))


def offset_time_of_day() -> Domain:
    """Times of day with a UTC offset of less than 16 hours; a zero offset is written ``Z``."""
    form = _TIME + _OFFSET + r"\z"

    def canonical(c: Column) -> Column:
        offset = F.regexp_extract(c, form, 4)
        return F.when(c.rlike(form), F.concat(_clock(c, form), F.when(offset.rlike("00:00"), "Z").otherwise(offset)))

    return Domain("timetz", canonical)


def fitted(df: DataFrame, columns: Mapping[str, Domain], misfit: str, reject_null: bool = False) -> DataFrame:
    """``df`` with the named columns in canonical text, and the first one that doesn't fit as ``misfit``, or NULL.

    A column that doesn't fit is NULL. NULL itself fits unless ``reject_null``.
    """
    given = {name: f"_bf_given_{name}" for name in columns}
    converted = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in columns], *[F.col(name).alias(given[name]) for name in columns],
                          *[domain.canonical(F.col(name)).alias(name, metadata={"domain": domain.name}) for name, domain in columns.items()])
    bad = [F.when(F.col(name).isNull() & (F.lit(reject_null) | F.col(given[name]).isNotNull()), F.lit(name)) for name in columns]
    return converted.withColumn(misfit, F.coalesce(*bad)).select(*[F.col(f"`{c}`") for c in df.columns], misfit)
