"""Filters over typed game events ``(type, time, username, ...)``.

Times are wall-clock ``timestamp_ntz`` values; every interval is half-open
``[start, end)``. Bounds are literals, so Spark folds them once and can push
the comparison into a Parquet scan of stored events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTER, LOGIN, LOGOUT, UPGRADE = "1", "2", "3", "4"


def as_time(value: str | dt.datetime | dt.date) -> Column:
    """A wall-clock timestamp literal from text, a datetime or a date."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.to_timestamp_ntz(F.lit(text))


def day_bounds(day: str | dt.date, offset_days: int = 0, span_days: int = 1) -> tuple[Column, Column]:
    """``[day + offset, day + offset + span)`` as two timestamp literals."""
    d = dt.date.fromisoformat(str(day)[:10]) + dt.timedelta(days=offset_days)
    return as_time(d), as_time(d + dt.timedelta(days=span_days))


def in_interval(start: Column, end: Column, time_col: str = "time") -> Column:
    t = F.col(time_col)
    return (t >= start) & (t < end)


def within(events: DataFrame, start: Column, end: Column, cond: Column,
                      day_col: str = "day") -> DataFrame:
    """Add the implied ``day`` range when the events carry a ``day`` column.

    A table written by :func:`loglens.plans.jobs.load_game_log` is partitioned
    by ``day``; the extra predicate lets Spark skip whole day folders instead
    of reading the full history for one day's report. It never changes the
    result: ``day`` is the date of ``time``.
    """
    if day_col not in events.columns:
        return events.where(cond)
    days = (F.col(day_col) >= F.to_date(start)) & (F.col(day_col) <= F.to_date(end))
    return events.where(days & cond)


def filter_by_time(events: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Events with ``start <= time < end``; null times are dropped."""
    begin, stop = as_time(start), as_time(end)
    return within(events, begin, stop, in_interval(begin, stop, time_col))


def filter_by_type(events: DataFrame, code: str, type_col: str = "type") -> DataFrame:
    """Events of one type code, compared exactly as strings."""
    return events.where(F.col(type_col) == F.lit(code))


def filter_by_types(events: DataFrame, codes: Sequence[str], type_col: str = "type") -> DataFrame:
    """Events whose type is any listed code; an empty list keeps none."""
    if not codes:
        return events.where(F.lit(False))
    return events.where(F.col(type_col).isin(list(codes)))


def filter_by_type_and_time(events: DataFrame, code: str, start, end, type_col: str = "type",
                            time_col: str = "time") -> DataFrame:
    """Events of one type inside ``[start, end)``, as one conjunctive filter."""
    begin, stop = as_time(start), as_time(end)
    cond = (F.col(type_col) == F.lit(code)) & in_interval(begin, stop, time_col)
    return within(events, begin, stop, cond)


def filter_by_day_offset(events: DataFrame, anchor, from_days: int, to_days: int,
                         time_col: str = "time") -> DataFrame:
    """Events in ``[anchor + from_days, anchor + to_days)`` calendar days."""
    a = as_time(anchor)
    start = F.timestamp_add("DAY", F.lit(from_days), a)
    end = F.timestamp_add("DAY", F.lit(to_days), a)
    return within(events, start, end, in_interval(start, end, time_col))
