"""Local wall-clock time and the working calendar, as column expressions.

Epoch milliseconds are turned into a TIMESTAMP_NTZ wall-clock value of the city's time zone.
Everything derived from it (date, hour, minute) is independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityzones import settings


def local_ts(epoch_ms: str | Column = "epoch_ms", tz: str = settings.LOCAL_TZ,
             shift_ms: int = 0) -> Column:
    """Wall-clock time in ``tz`` of a UTC epoch in milliseconds, as TIMESTAMP_NTZ.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant; its raw
    microseconds are then read as a zone-less value, so no session time zone is involved.
    ``shift_ms`` is added to the epoch first (the historical job shifted by minus one hour)."""
    epoch = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    if shift_ms:
        epoch = epoch + F.lit(int(shift_ms))
    wall = F.from_utc_timestamp(F.timestamp_millis(epoch), tz)
    return F.timestamp_add("MICROSECOND", F.unix_micros(wall), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def mmdd(date: Column) -> Column:
    """'MM-dd' of a DATE column."""
    return F.format_string("%02d-%02d", F.month(date), F.dayofmonth(date))


def hhmm(ts: Column) -> Column:
    """'HH:mm' (24-hour) of a timestamp column, built from hour and minute."""
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


def minute_of_day(ts: Column) -> Column:
    """Minutes since midnight of a timestamp column."""
    return F.hour(ts) * 60 + F.minute(ts)


def minute_label(minute: Column) -> Column:
    """'HH:mm' of a minute of the day."""
    return F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)


def reading_time(text: Column) -> Column:
    """Zone-less time of 'yyyy/MM/dd HH:mm' text; null for any other text or no such date."""
    exact = text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z")
    return F.when(exact, F.translate(text, "/", "-").try_cast("timestamp_ntz"))


def weekday_name(date: Column) -> Column:
    """Full English weekday name of a DATE column."""
    return F.date_format(date, "EEEE")


def _month_day(mm_dd: str) -> int:
    month, day = mm_dd.split("-")
    return int(month) * 100 + int(day)


def is_working_date(date: Column, holidays: Iterable[str] = settings.HOLIDAYS) -> Column:
    """Monday to Friday, except the listed 'MM-dd' holidays (compared as month * 100 + day)."""
    holiday_keys = [_month_day(h) for h in holidays]
    return (F.weekday(date) < 5) & ~(F.month(date) * 100 + F.dayofmonth(date)).isin(holiday_keys)


def in_hours(ts: Column, hours: Iterable[int]) -> Column:
    """True when the local hour of ``ts`` is one of ``hours``."""
    return F.hour(ts).isin(list(hours))


def is_working_time(ts: Column, work_hours: Iterable[int] = settings.WORK_HOURS) -> Column:
    return in_hours(ts, work_hours)


def is_rest_time(ts: Column, work_hours: Iterable[int] = settings.WORK_HOURS) -> Column:
    """The exact complement of working time."""
    return ~in_hours(ts, work_hours)


def is_carry_time(ts: Column, carry_hours: Iterable[int] = settings.CARRY_HOURS) -> Column:
    return in_hours(ts, carry_hours)


def day_file_name(date: Column) -> Column:
    """Expected day-file name of a date: '<MONTH>/sms-call-internet-mi-<yyyy>-<MM-dd>.txt'."""
    return F.concat(F.upper(F.date_format(date, "MMMM")), F.lit("/sms-call-internet-mi-"),
                    F.year(date).cast("string"), F.lit("-"), mmdd(date), F.lit(".txt"))


def file_date(name: Column) -> Column:
    """Date named in a day-file name, or null when the name carries none."""
    found = F.regexp_extract(name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$", 1)
    return F.try_to_date(F.when(found != "", found), "yyyy-MM-dd")
