"""Text cleaning: space-only trimming, case folding and path parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other
    whitespace are kept, as the feed rules require."""
    return F.trim(_col(c))


def upper_trim(c) -> Column:
    """Channel-style cleaning: trim spaces, then upper-case; NULL stays NULL."""
    return F.upper(space_trim(c))


def blank_to(c, label: str = config.UNKNOWN_CATEGORY) -> Column:
    """`label` when the value is NULL or only spaces, else the value untouched."""
    c = _col(c)
    return F.when(c.isNull() | (space_trim(c) == ""), F.lit(label)).otherwise(c)


def delivery_date(path) -> Column:
    """Delivery date written as dt=YYYY-MM-DD in a landed file path (first
    occurrence anywhere in the path); NULL when absent or not a real date."""
    text = F.regexp_extract(_col(path), config.DELIVERY_DATE_PATTERN, 1)
    return F.when(text != "", text).try_cast("date")
