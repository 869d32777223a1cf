"""Time helpers: the ``as_of`` instant of a run, UTC day ranges and 15-minute slots.

Jobs never read the wall clock: each takes ``as_of`` and derives its days here, on the
driver, so every range reaches the parquet scan as a literal half-open timestamp range
(``time >= start and time < end``) that pushes down and prunes row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
SLOT_SECONDS = 15 * 60


def parse_as_of(as_of) -> dt.datetime:
    """``as_of`` as an aware UTC datetime; accepts ISO text, ``date`` or ``datetime``."""
    if isinstance(as_of, dt.datetime):
        value = as_of
    elif isinstance(as_of, dt.date):
        value = dt.datetime(as_of.year, as_of.month, as_of.day)
    else:
        value = dt.datetime.fromisoformat(str(as_of).strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def parse_day(day) -> dt.date:
    """A calendar day from ISO text, ``date`` or ``datetime``."""
    if isinstance(day, dt.datetime):
        return day.astimezone(UTC).date() if day.tzinfo else day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day).strip()[:10])


def today(as_of) -> dt.date:
    """UTC date of ``as_of``."""
    return parse_as_of(as_of).date()


def yesterday(as_of) -> dt.date:
    """UTC date of ``as_of`` minus one day: the day a daily job reports on."""
    return today(as_of) - dt.timedelta(days=1)


def day_start(day) -> dt.datetime:
    """00:00 UTC of ``day``."""
    d = parse_day(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def ts_lit(value) -> Column:
    """A timestamp literal of an instant (aware datetime) or of 00:00 UTC of a date."""
    if not isinstance(value, dt.datetime):
        value = day_start(value)
    return F.lit(value)


def in_days(time_col: Column | str, first_day, last_day) -> Column:
    """Rows whose UTC date lies in ``[first_day, last_day]``, as a pushable timestamp range."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    end = parse_day(last_day) + dt.timedelta(days=1)
    return (c >= ts_lit(parse_day(first_day))) & (c < ts_lit(end))


def in_range(time_col: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """Rows with ``start <= time < end``."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def slot_floor(instant, seconds: int = SLOT_SECONDS) -> dt.datetime:
    """Start of the slot (aligned to the hour) that contains ``instant``."""
    value = parse_as_of(instant)
    epoch = int(value.timestamp())
    return dt.datetime.fromtimestamp(epoch - epoch % seconds, tz=UTC)


def slot_start(time_col: Column | str, seconds: int = SLOT_SECONDS) -> Column:
    """Start of the ``seconds``-long slot of each row, aligned to the hour (JVM-side integer math)."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    epoch = F.unix_seconds(c)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def utc_date(time_col: Column | str) -> Column:
    """UTC calendar date of a timestamp column (sessions run in UTC)."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.to_date(c)


def week_start(date_col: Column | str) -> Column:
    """Monday of the week of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.to_date(F.date_trunc("week", c))


def on_day(time_col: Column | str, as_of, offset_days: int = -1) -> Column:
    """Rows on the UTC day ``offset_days`` from the day of ``as_of`` (-1 = yesterday)."""
    d = today(as_of) + dt.timedelta(days=offset_days)
    return in_days(time_col, d, d)


def last_days(time_col: Column | str, as_of, n: int) -> Column:
    """Rows on the ``n`` UTC days ending yesterday (both ends inclusive)."""
    d = yesterday(as_of)
    return in_days(time_col, d - dt.timedelta(days=n - 1), d)


def between_days(time_col: Column | str, first_day, last_day) -> Column:
    """Rows whose UTC date lies between two literal dates, inclusive."""
    return in_days(time_col, first_day, last_day)


def closed_slots(time_col: Column | str, as_of, days_back: int = 1, seconds: int = SLOT_SECONDS) -> Column:
    """Rows from 00:00 of ``days_back`` days before as_of's day up to the start of the slot
    containing ``as_of`` (exclusive): only finished slots."""
    start = day_start(today(as_of) - dt.timedelta(days=days_back))
    return in_range(time_col, start, slot_floor(as_of, seconds))
