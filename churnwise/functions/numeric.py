"""Exact numeric helpers: clamping, range checks and half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.functions.text import col_


def clamp(c, lo, hi) -> Column:
    """Pull a value into [lo, hi]; NULL stays NULL."""
    c = col_(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def null_outside(c, lo=None, hi=None) -> Column:
    """NULL for values outside [lo, hi] (either bound optional)."""
    c = col_(c)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= lo)
    if hi is not None:
        ok = ok & (c <= hi)
    return F.when(ok, c)


def _whole(c: Column) -> Column:
    """An integer or 2-decimal value scaled by 100 into an exact whole decimal."""
    return (c.cast("decimal(36,2)") * F.lit(100)).cast("decimal(38,0)")


def exact_ratio(num, den, scale: int = 1, precision: int = 10) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero.

    Both sides are turned into exact whole decimals and divided with the
    integral ``div`` operator, so no floating-point or intermediate rounding can
    move a value across a rounding boundary. NULL when ``den`` is 0 or either
    side is NULL. Inputs may be integers or decimals with at most 2 places.
    """
    n = _whole(col_(num))
    d = _whole(col_(den))
    factor = 10 ** scale
    top = (F.abs(n) * F.lit(2 * factor) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    units = F.call_function("div", top, bottom)
    signed = (units * F.signum(n).cast("int") * F.signum(d).cast("int")).cast("decimal(38,0)")
    return F.when(d != 0, (signed / F.lit(factor)).cast(f"decimal({precision},{scale})"))


def exact_percent(part, whole, scale: int = 1) -> Column:
    """100 * part / whole, rounded exactly (see :func:`exact_ratio`)."""
    return exact_ratio(col_(part).cast("decimal(36,2)") * F.lit(100), whole, scale)
