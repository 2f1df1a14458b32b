"""Exact money arithmetic on decimals.

Sums stay decimal end to end; narrowing back to `decimal(18,2)` gives NULL on
overflow instead of an error.  Ratios are computed in decimal and rounded half
away from zero, so a reported percentage never depends on binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Narrow to decimal(18,2); NULL when the value does not fit."""
    return _col(c).try_cast(MONEY)


def money(value) -> Column:
    """A decimal(18,2) literal."""
    return F.lit(value).cast(MONEY)


def sum_if(cond: Column, c, zero_others: bool = True) -> Column:
    """Sum of `c` over rows where `cond` holds.  With `zero_others` the other
    rows add a zero, so the result is 0 rather than NULL when no row matches."""
    c = _col(c)
    if zero_others:
        return F.sum(F.when(cond, c).otherwise(F.lit(0).cast(MONEY)))
    return F.sum(F.when(cond, c))


def exact_ratio(part, whole, places: int = 2) -> Column:
    """`part / whole` rounded once, half away from zero; NULL when `whole` is
    0 or NULL.  The digits come from a whole quotient and its remainder, as a
    decimal division would round by itself first."""
    part, whole = _col(part).cast("decimal(28,2)"), _col(whole).cast("decimal(28,2)")
    top = (F.abs(part) * F.lit(100 * 10 ** places)).cast("decimal(38,0)")
    bottom = F.nullif(F.abs(whole) * F.lit(100), F.lit(0)).cast("decimal(38,0)")
    rest = top % bottom
    steps = ((top - rest) / bottom).cast("decimal(36,0)") + F.when(rest >= bottom - rest, 1).otherwise(0)
    signed = steps * F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return signed.cast("decimal(36,0)") * F.lit(Decimal(1).scaleb(-places))


def ratio_pct(part, whole, scale: int = 100, places: int = 2, out_type: str = "decimal(25,2)") -> Column:
    """`part / whole * scale` rounded half-up in decimal; 0 when `whole` is 0
    or NULL."""
    part, whole = _col(part), _col(whole)
    value = exact_ratio(part * F.lit(scale), whole, places)
    return F.when(whole.isNull() | (whole == 0), F.lit(0)).otherwise(value).try_cast(out_type)


def rate_bps(count, total, places: int = 1) -> Column:
    """`count / total * 10000` rounded half-up in decimal and returned as a
    double; NULL when `total` is 0."""
    count, total = _col(count), _col(total)
    scaled = (count * F.lit(10000)).cast("decimal(19,0)")
    exact = scaled / F.when(total != 0, total.cast("decimal(19,0)"))
    return F.round(exact, places).cast("double")
