"""Numeric helpers: half-to-even rounding and lenient text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even, as ``rint(x * 10^d) / 10^d`` on doubles."""
    x = _col(c).cast("double")
    if digits == 0:
        return F.rint(x)
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_to_long(c) -> Column:
    """Half-to-even rounding to a BIGINT."""
    return F.rint(_col(c).cast("double")).cast("bigint")


def text_to_truncated_long(c) -> Column:
    """A text field read as a number and truncated toward zero.

    NULL for blank, non-numeric, NaN or infinite input. Spark's cast accepts
    surrounding spaces and exponent notation, like a CSV number reader.
    """
    d = _col(c).try_cast("double")
    d = F.nanvl(d, F.lit(None).cast("double"))
    return d.try_cast("bigint")


def safe_ratio(num, den) -> Column:
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
