"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: date | Column) -> Column:
    """Return the timestamp at 00:00 on ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def timestamp_literal(ts: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return F.lit(ts and ts.isoformat()).cast("timestamp_ntz")


def add_days(ts: Column, days: int | Column) -> Column:
    """Add a number of 24-hour days to ``ts``, preserving the time of day."""
    return ts + F.make_dt_interval(F.lit(days))


def days_between(start: Column, end: Column, floor: bool = True) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounding down if ``floor``, else toward zero."""
    interval = end - start
    truncated_days = F.extract(F.lit("DAY"), interval)
    if not floor:
        return truncated_days
    return truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")


def month_start(ts: Column) -> Column:
    """Return the first day of the month containing ``ts``."""
    return F.trunc(ts.cast("date"), "month")


def ceil_to_day(ts: Column) -> Column:
    """Round ``ts`` up to a date. A timestamp at exactly 00:00 keeps its date."""
    day = ts.cast("date")
    return F.date_add(day, (ts > midnight(day)).cast("int"))


def ceil_to_cutoff(ts: Column, not_before: date) -> Column:
    """Return the first month-end cutoff at or after both ``ts`` and ``not_before``.

    Cutoffs are at 00:00, so a purchase later on a month's last day maps to the next month.
    """
    return F.last_day(F.greatest(ceil_to_day(ts), F.lit(not_before)))


def in_label_window(
    ts: Column, cutoff: date | Column, horizon_days: int | Column
) -> Column:
    """Check whether ``ts`` is in ``(cutoff, cutoff + horizon_days]``. Never returns null."""
    start = midnight(cutoff)
    return F.coalesce(
        (ts > start) & (ts <= add_days(start, horizon_days)), F.lit(False)
    )
