"""Calendar helpers for timestamp-without-time-zone columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def calendar_day(c: Column | str) -> Column:
    """The date part of a timestamp, with no time-zone shift."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(calendar_day(c), "month")


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_range(c: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= day(c) < end`` written as a timestamp range.

    For a timestamp without time zone the two forms select the same rows,
    but the range form is pushed into the Parquet scan while ``to_date(c)``
    is not.
    """
    col = F.col(c) if isinstance(c, str) else c
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end), dt.time())
    return (col >= F.lit(lo).cast("timestamp_ntz")) & (col < F.lit(hi).cast("timestamp_ntz"))
