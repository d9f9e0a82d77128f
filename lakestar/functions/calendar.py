"""Epoch conversion, calendar parts, weekday numberings and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms) -> Column:
    """UTC instant of epoch milliseconds, milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def epoch_ms_to_second(ms) -> Column:
    """UTC instant of epoch milliseconds cut to whole seconds."""
    return F.timestamp_seconds(F.floor(_col(ms) / 1000))


def epoch_ms_to_utc_wallclock(ms) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) of epoch milliseconds.

    Calendar parts taken from it do not depend on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _col(ms), epoch)


def weekday_number(ts, convention: str = "sunday0") -> Column:
    """Day of the week in one of three numberings.

    ``monday0``: Monday 0 … Sunday 6; ``sunday0``: Sunday 0 … Saturday 6;
    ``sunday1``: Sunday 1 … Saturday 7.
    """
    ts = _col(ts)
    if convention == "monday0":
        return F.weekday(ts)
    if convention == "sunday0":
        return F.dayofweek(ts) - 1
    if convention == "sunday1":
        return F.dayofweek(ts)
    raise ValueError(f"unknown weekday convention {convention!r}")


def is_weekend(ts) -> Column:
    """True on Saturday and Sunday, false otherwise (null stays null)."""
    return F.weekday(_col(ts)) >= 5


def calendar_parts(ts, weekday: str = "sunday0", cast: str = "int") -> list[Column]:
    """hour, day, week (ISO), month, year and weekday of a timestamp."""
    ts = _col(ts)
    return [F.hour(ts).cast(cast).alias("hour"),
            F.dayofmonth(ts).cast(cast).alias("day"),
            F.weekofyear(ts).cast(cast).alias("week"),
            F.month(ts).cast(cast).alias("month"),
            F.year(ts).cast(cast).alias("year"),
            weekday_number(ts, weekday).cast(cast).alias("weekday")]


def date_key(ts) -> Column:
    """Integer key yyyymmdd of a date or timestamp (2017-02-15 -> 20170215)."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_index(year, month) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1
