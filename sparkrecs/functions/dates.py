"""Run-date arithmetic for daily jobs.

The run day is computed once, on the driver, and passed into plans as a
literal, so partition filters compare a bare column with a constant and prune.
"""

from __future__ import annotations

import datetime as _dt


def as_date(day: str | _dt.date | None) -> _dt.date:
    """Parse ``yyyy-MM-dd`` (or pass a date through); ``None`` means today."""
    if day is None:
        return _dt.date.today()
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def shift_day(day: str | _dt.date | None, days: int) -> str:
    """``day`` moved by ``days`` calendar days, as ``yyyy-MM-dd``."""
    return (as_date(day) + _dt.timedelta(days=days)).isoformat()


def previous_day(run_date: str | _dt.date | None = None) -> str:
    """The calendar day before ``run_date`` (default today), as ``yyyy-MM-dd``."""
    return shift_day(run_date, -1)


def is_iso_day(text: str) -> bool:
    """True when ``text`` is a valid ``yyyy-MM-dd`` calendar date."""
    try:
        return len(text) == 10 and _dt.date.fromisoformat(text).isoformat() == text
    except (TypeError, ValueError):
        return False
