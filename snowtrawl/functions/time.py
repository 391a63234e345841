"""Timestamp and month helpers. Calendar arithmetic uses the session time zone, which is set to UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def sql_timestamp(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"TIMESTAMP '{to_utc(dt).isoformat()}'"


def run_name(job_name: str, as_of: datetime) -> str:
    """Return the name under which a job's run for ``as_of`` is committed."""
    return f"{job_name}-{to_utc(as_of):%Y%m%dT%H%M%S}"


def calendar_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return expr(f"trunc(date({timestamp}), 'month')")


def plus_months(timestamp: str, months: str) -> Column:
    """Add months to a timestamp, preserving the time of day and clamping the day to the end of the month."""
    return expr(f"{timestamp} + make_ym_interval(0, {months})")


def whole_months_between(start: str, end: str) -> Column:
    """Return the largest ``n`` for which ``plus_months(start, n)`` is not after ``end``."""
    months = f"(year({end}) - year({start})) * 12 + month({end}) - month({start})"
    return expr(f"{months} - int({start} + make_ym_interval(0, {months}) > {end})")
