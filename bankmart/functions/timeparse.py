"""Transaction time parsing.

Feed times are zone-less wall-clock text.  Only `yyyy-MM-dd HH:mm:ss`, with an
optional `T` separator and fractional second, is accepted; everything else
becomes NULL instead of raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _accepted(c: Column) -> Column:
    return c.rlike(config.TXN_TS_PATTERN)


def parse_txn_ts(c) -> Column:
    """Parse feed text into a timestamp read as wall time in the session zone."""
    c = _col(c)
    return F.when(_accepted(c), c.try_cast("timestamp"))


def parse_txn_date(c) -> Column:
    """Calendar date of the feed text's wall time.  Parsed without any zone,
    so the posting date never depends on the session's time zone."""
    c = _col(c)
    return F.to_date(F.when(_accepted(c), c.try_cast("timestamp_ntz")))
