"""Shop wall-clock time and calendar keys.

Order, review and chat times are stored as shop wall-clock time
(``timestamp_ntz``, UTC+7).  Punches and order updates carry UTC instants
(``timestamp``); ``shop_clock`` turns those into shop wall-clock time with
plain microsecond arithmetic, so the result never depends on the session
time zone or its daylight-saving rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_UTC_OFFSET_HOURS = 7
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def shop_clock(ts: Column | str, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> Column:
    """UTC instant -> shop wall-clock ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def midnight(day: str | dt.date | Column) -> Column:
    """``timestamp_ntz`` at 00:00:00 of ``day`` ('YYYY-MM-DD')."""
    if isinstance(day, Column):
        return day.cast("date").cast("timestamp_ntz")
    return F.lit(str(day)[:10]).cast("date").cast("timestamp_ntz")


def ntz(value: str | dt.datetime) -> Column:
    """A shop wall-clock literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_range(ts: Column | str, start=None, end=None) -> Column:
    """``start 00:00:00 <= ts <= end 00:00:00``; unset bounds are left out.

    As in the shop's reports, the end bound is a midnight instant, so only the
    first instant of the end day is included.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= midnight(start))
    if end is not None:
        cond = cond & (ts <= midnight(end))
    return cond


def period_key(ts: Column | str, period: str) -> Column:
    """Calendar label: 'yyyy-MM-dd', 'yyyy-MM', 'yyyy-Qn' or 'yyyy'."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if period == "day":
        return F.date_format(ts, "yyyy-MM-dd")
    if period == "quarter":
        return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))
    if period == "year":
        return F.year(ts).cast("string")
    return F.date_format(ts, "yyyy-MM")


def parse_as_of(as_of: str | dt.datetime | None, default: str = "2025-12-31 18:00:00") -> dt.datetime:
    if as_of is None:
        as_of = default
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(str(as_of))
