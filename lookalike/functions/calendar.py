"""Calendar parts of a timestamp, computed in UTC whatever the session time zone.

The parts are derived from the epoch microseconds with integer arithmetic, so
the result does not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar day of ``ts``."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts)).cast("int")


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts)).cast("int")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts)).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def calendar_columns(ts: Column, prefix: str = "start") -> dict[str, Column]:
    """Hour (0-23), day of month, month and year of ``ts`` in UTC, as plain ints."""
    return {
        f"{prefix}_hour": utc_hour(ts),
        f"{prefix}_day": utc_day(ts),
        f"{prefix}_month": utc_month(ts),
        f"{prefix}_year": utc_year(ts),
    }
