"""Date and time helpers: run dates, day boundaries and instants as literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RUN_DATE = dt.date(2024, 7, 1)


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def as_instant(value: str | dt.datetime) -> dt.datetime:
    """A UTC instant from text ('2024-07-01T00:00:00Z') or a datetime (naive means UTC)."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def ntz_lit(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal (folds to a constant, so filters on it reach the scan)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def instant_lit(value) -> Column:
    """A UTC instant literal of type timestamp."""
    moment = as_instant(value)
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def on_or_before_day(c: Column, day) -> Column:
    """``c`` (timestamp_ntz) falls on or before calendar day ``day``: c < day + 1."""
    return c < ntz_lit(as_date(day) + dt.timedelta(days=1))
