"""Numeric helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_double(col: Column | str, default: float) -> Column:
    """Cast to double; null, NaN or an unparsable value becomes ``default``."""
    c = _col(col).try_cast("double")
    return F.coalesce(F.nanvl(c, F.lit(default)), F.lit(default))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def safe_rate(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))
