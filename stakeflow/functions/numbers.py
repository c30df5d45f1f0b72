"""Exact decimal arithmetic: truncation toward zero and ratio styles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate(c, scale: int, precision: int = 38) -> Column:
    """Truncate a decimal toward zero to ``scale`` places, as decimal(precision, scale).

    ``cast`` rounds half up, which would turn 0.4999999 into 0.500000, so
    the value is floored (or ceiled when negative) first.
    """
    c = _col(c)
    cut = F.when(c >= 0, F.floor(c, F.lit(scale))).otherwise(F.ceil(c, F.lit(scale)))
    return cut.cast(f"decimal({precision},{scale})")


def compact_percent(c) -> Column:
    """Ratio as a percent with 4 places, trailing zeros dropped and ``_`` for the point.

    0.125 gives ``12_5%`` and 0.5 gives ``50%``.
    """
    pct = truncate(_col(c) * 100, 4, 30).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(pct, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.concat(F.regexp_replace(trimmed, r"\.", "_"), F.lit("%"))
