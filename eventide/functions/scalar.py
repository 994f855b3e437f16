"""Scalar column expressions.

All are built from Spark's own functions, so they stay inside whole-stage code
generation and work identically in batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def calendar_parts(micros: Column) -> dict[str, Column]:
    """Month, day of year and day of week (Sunday = 1) of epoch microseconds read as UTC.

    The day is taken from integer arithmetic on the epoch value, so the result
    does not depend on the session time zone.
    """
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    return {
        "month": F.month(day),
        "julianday": F.dayofyear(day),
        "dayofweek": F.dayofweek(day),
    }


def session_key(visitor: Column, visit: Column, sep: str = "-") -> Column:
    """Visitor and visit id joined with a separator; NULL if either part is NULL."""
    return F.concat(visitor.cast("string"), F.lit(sep), visit.cast("string"))


def ratio_round(a: Column, b: Column, digits: int | None = None) -> Column:
    """Floating division, NULL for a zero divisor, optionally rounded half away from zero."""
    ratio = F.try_divide(a.cast("double"), b.cast("double"))
    return F.round(ratio, digits) if digits is not None else ratio


def sigmoid(logit: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def round_half_down(x: Column) -> Column:
    """Nearest integer where an exact .5 goes down, so a probability of 0.5 gives class 0."""
    return F.ceil(x - F.lit(0.5))


def clip_probability(p: Column, eps: float = 1e-15) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def argmax_index(probs: Column) -> Column:
    """Zero-based index of the first maximum of an array; ties go to the lower index."""
    return (F.array_position(probs, F.array_max(probs)) - F.lit(1)).cast("int")


def hash_unit(seed: int | str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed and the key values.

    The first eight hex digits of ``md5("seed:key")`` over 2^32. The draw depends
    only on the key, never on partitioning or row order, so splits repeat.
    """
    parts = [F.lit(str(seed))]
    for key in keys:
        parts.append(F.coalesce(key.cast("string"), F.lit("\u0000")))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def recode(col: Column, mapping: Mapping, value_type: str | None = None) -> Column:
    """Replace codes by the mapped values; unmapped values and NULL give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    lookup = F.create_map(*pairs)
    out = F.when(col.isNull(), F.lit(None)).otherwise(F.try_element_at(lookup, col))
    return out.cast(value_type) if value_type else out


def fill_missing(df, defaults: Mapping[str, object]):
    """Replace NULL in the listed columns by their defaults (``IFNULL``)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults
                       else F.col(c) for c in df.columns])


def cast_values(col: Column, to: str, strict: bool = False) -> Column:
    """Cast a column; a bad value gives NULL unless ``strict`` (then it raises under ANSI)."""
    return col.cast(to) if strict else col.try_cast(to)


def conditional(cases: list[tuple[Column, object]], default: object = None) -> Column:
    """Searched ``CASE``: the first matching condition's value, else the default."""
    out = None
    for cond, value in cases:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(default) if out is not None else F.lit(default)


def hour_start(col: str) -> Column:
    """UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(col)) / 3600) * 3600)
