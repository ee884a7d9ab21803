"""Calendar dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(time: Column | str) -> Column:
    """First day of the calendar month of ``time`` in UTC, as a date."""
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")
