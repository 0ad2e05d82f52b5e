"""Daily replay batches.

A replay of the topic groups messages by the UTC day of their timestamp: batch
``b`` holds day ``origin + b``. The arithmetic is on epoch microseconds, so it does
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salestream.settings import BATCH_ORIGIN

_DAY_MICROS = 86_400_000_000


def _origin_micros(origin: str) -> int:
    d = dt.date.fromisoformat(origin)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def day_batch(ts: Column, origin: str = BATCH_ORIGIN) -> Column:
    """Batch id (bigint) of a timestamp: whole UTC days since ``origin``."""
    return F.floor((F.unix_micros(ts) - F.lit(_origin_micros(origin))) / F.lit(_DAY_MICROS)).cast("long")


def batch_date(batch_id: Column, origin: str = BATCH_ORIGIN) -> Column:
    """The calendar date a daily batch covers."""
    return F.date_add(F.lit(dt.date.fromisoformat(origin)), batch_id.cast("int"))


def batch_month(batch_id: int, origin: str = BATCH_ORIGIN) -> int:
    """The month of a daily batch, counted from year 0."""
    day = dt.date.fromisoformat(origin) + dt.timedelta(days=batch_id)
    return 12 * day.year + day.month - 1


def date_midnight_utc(d: Column) -> Column:
    """A date as the timestamp of its 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
