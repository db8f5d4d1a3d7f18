"""Calendar literals and conversions.

Literals are cast from ISO text, which does not depend on the session time
zone, and constant folding turns them into plain literals that the Parquet
scan can use for row-group and partition pruning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(day: str) -> Column:
    """Midnight of ``day`` (``yyyy-MM-dd``) as a timestamp without time zone."""
    return F.lit(day).cast("timestamp_ntz")


def date(day: str) -> Column:
    """``day`` (``yyyy-MM-dd``) as a date."""
    return F.lit(day).cast("date")


def next_day(day: str) -> str:
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()


def on_or_before(col: Column, day: str) -> Column:
    """``col`` falls on ``day`` or earlier (works for dates and timestamps)."""
    return col < ts(next_day(day))


def on_or_after(col: Column, day: str) -> Column:
    return col >= ts(day)


def within_days(col: Column, first: str, last: str) -> Column:
    """``col`` falls between two days, both inclusive."""
    return (col >= ts(first)) & (col < ts(next_day(last)))


def epoch_millis_to_utc(col: Column) -> Column:
    """Epoch milliseconds as a UTC date-time without time zone, independent
    of the session time zone."""
    secs = (col / F.lit(1000)).cast("decimal(20,3)")
    return ts("1970-01-01") + F.make_dt_interval(secs=secs)


_JULIAN_EPOCH = 2440588  # Julian day number of 1970-01-01


def julian_day(day: str) -> int:
    """Julian day number of ``day``; retail day keys use this numbering."""
    return (_dt.date.fromisoformat(day) - _dt.date(1970, 1, 1)).days + _JULIAN_EPOCH


def month_seq_first_day(seq: int) -> str:
    """First day of a month sequence number (months since 1900-01)."""
    return _dt.date(1900 + seq // 12, seq % 12 + 1, 1).isoformat()


def month_seq_last_day(seq: int) -> str:
    nxt = _dt.date.fromisoformat(month_seq_first_day(seq + 1))
    return (nxt - _dt.timedelta(days=1)).isoformat()


def day_key_between(col: Column, first: str, last: str) -> Column:
    """Redundant range filter on a Julian day key column.

    Reports join facts to the calendar for their date windows; adding the
    equivalent key range lets the Parquet scan skip row groups (and
    partitions, when the fact is partitioned by its day key) before the
    join runs."""
    return col.between(julian_day(first), julian_day(last))
