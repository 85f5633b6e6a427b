"""Date expressions: Pacific billing days, UTC check dates and day text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.session import BILLING_TZ


def billing_day(ts: Column | str, tz: str = BILLING_TZ) -> Column:
    """Calendar day of a UTC instant in the billing time zone, following DST.

    Needs a UTC session (see ``spendlens.session.use_utc``).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(ts, tz))


def day_text(day: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, "yyyy-MM-dd")


def as_date(value) -> dt.date:
    """A ``date``, ``datetime`` or ``yyyy-MM-dd`` string as a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    """A ``datetime`` or ISO string as a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).replace("T", " ").rstrip("Z")
    return dt.datetime.fromisoformat(text)


def utc_date(as_of) -> dt.date:
    """The UTC calendar date of a check time."""
    return as_timestamp(as_of).date()
