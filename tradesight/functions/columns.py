"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A business day runs from 09:00:00 (included) to the next day's 09:00:00 (excluded).
BUSINESS_DAY_START_HOURS = 9


def business_day(ts: Column, start_hours: int = BUSINESS_DAY_START_HOURS) -> Column:
    """Business day of a timestamp: a time before 09:00 belongs to the previous date."""
    return F.to_date(ts - F.make_interval(hours=F.lit(start_hours)))


def day_start(ts: Column) -> Column:
    """Midnight of a zone-free time's date."""
    return ts.cast("date").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The full hour of a zone-free time (``date_trunc`` would pass through the session's time zone)."""
    return day_start(ts) + F.make_interval(hours=F.hour(ts))


def in_window(ts: Column, start: datetime, end: datetime | None = None) -> Column:
    """Both ends included; no end means no upper bound. A null time is never inside."""
    cond = ts >= F.lit(start)
    if end is not None:
        cond = cond & (ts <= F.lit(end))
    return cond


def like(col: Column, pattern: str, ignore_case: bool = True) -> Column:
    """SQL LIKE (``%`` any run, ``_`` one character); a null never matches."""
    matched = col.ilike(pattern) if ignore_case else col.like(pattern)
    return F.coalesce(matched, F.lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """End minus start in seconds, with microseconds, as a decimal.

    Zone-free times are subtracted as they stand, so the session's time zone and
    its clock changes play no part (``timestamp_diff`` would go through them).
    """
    gap = end - start
    part = lambda unit: F.extract(F.lit(unit), gap)
    return (part("DAY").cast("bigint") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("decimal(20,6)")


def hold_seconds(open_time: Column, close_time: Column) -> Column:
    """Close minus open in whole seconds; negative or missing becomes 0."""
    diff = seconds_between(open_time, close_time).cast("bigint")
    return F.greatest(F.coalesce(diff, F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))


def signed_share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when both are 0, and a signed
    infinity by the numerator's sign when only the denominator is 0."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(den != 0, num / den)
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )


def in_date_window(ts: Column, start: date | None, end: date | None = None) -> Column:
    """Half-open window on calendar dates: from ``start`` 00:00 included to ``end`` 00:00 excluded; None leaves a side open.

    The bare timestamp is compared with midnight bounds, so a date predicate
    still prunes Parquet row groups.
    """
    bounds = [ts >= F.lit(datetime(start.year, start.month, start.day))] if start else []
    bounds += [ts < F.lit(datetime(end.year, end.month, end.day))] if end else []
    return reduce(and_, bounds, F.lit(True))
