"""Time parsing and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspark.functions.cleaning import col_, strip_all

# Epoch numbers above this are milliseconds, below it seconds.
EPOCH_MILLIS_THRESHOLD = 10**10
# A bare clock time is no event time: a cast would place it on the day of the run.
LEADING_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def parse_event_time(c: Column | str) -> Column:
    """Timestamp from ISO text (no zone means UTC), epoch seconds, or epoch ms above 10^10.

    Unparseable text is NULL. Relies on the session time zone being UTC.
    """
    s = strip_all(col_(c).cast("string"))
    is_number = s.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    num = s.try_cast("double")
    from_number = F.when(
        F.abs(num) > EPOCH_MILLIS_THRESHOLD, F.timestamp_millis(num.try_cast("long"))
    ).otherwise(F.timestamp_seconds(num))
    return F.when(is_number, from_number).otherwise(F.when(s.rlike(LEADING_DATE), s.try_cast("timestamp")))


def epoch_seconds(c: Column | str) -> Column:
    """Timestamp from epoch seconds given as a number or numeric text."""
    return F.timestamp_seconds(strip_all(col_(c).cast("string")).try_cast("double"))


def epoch_millis(c: Column | str) -> Column:
    """Timestamp from epoch milliseconds given as a number or numeric text."""
    return F.timestamp_millis(strip_all(col_(c).cast("string")).try_cast("double").try_cast("long"))


def week_start(c: Column | str) -> Column:
    """Monday of the (UTC) week holding a timestamp or date."""
    return F.date_trunc("week", col_(c)).cast("date")


def month_start(c: Column | str) -> Column:
    return F.trunc(col_(c).cast("date"), "month")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MINUTE", col_(start), col_(end))


def whole_hours(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("HOUR", col_(start), col_(end))


def epoch_micros(c: Column | str) -> Column:
    return F.unix_micros(col_(c))


# Trailing ranges by local calendar day: N days means the day of ``as_of`` plus the N - 1 before it.
TRAILING_DAYS = {"today": 1, "7d": 7, "30d": 30, "90d": 90, "180d": 180}


def trailing_days(ts: Column | str, period: str, as_of: Column, zone: str = "America/New_York") -> Column:
    """Predicate keeping rows whose ``ts`` falls in the trailing ``period`` of local calendar days ending at ``as_of``.

    ``period`` is ``today``, ``7d``, ``30d``, ``90d``, ``180d`` or ``all``. The bounds are
    computed once as UTC instants, so the comparison is on the bare column and reaches
    the Parquet scan as a pushed filter.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    if period == "all":
        return col.isNotNull()
    if period not in TRAILING_DAYS:
        raise ValueError(f"unknown period {period!r}")
    local_day = F.to_date(F.from_utc_timestamp(as_of, zone))
    start_local = F.date_sub(local_day, TRAILING_DAYS[period] - 1).cast("timestamp")
    end_local = F.date_add(local_day, 1).cast("timestamp")
    return (col >= F.to_utc_timestamp(start_local, zone)) & (col < F.to_utc_timestamp(end_local, zone))
