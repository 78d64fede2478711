"""Calendar ranges and plant-local time.

Month and day filters are resolved on the driver into half-open ranges on the
stored column, so that Parquet min/max statistics prune row groups and the
comparison is pushed into the scan.  A test like ``date_format(col) = month``
would hide the column inside a function and defeat the pushdown.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from icehouse.session import PLANT_ZONE

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")


def parse_month(month: str) -> tuple[int, int]:
    """'2025-03' -> (2025, 3); anything else is an error."""
    match = _MONTH.match(month or "")
    if not match or not 1 <= int(match.group(2)) <= 12:
        raise ValueError(f"month must look like yyyy-MM, got {month!r}")
    return int(match.group(1)), int(match.group(2))


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month."""
    year, mon = parse_month(month)
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def month_bounds_utc(month: str, zone: str = PLANT_ZONE) -> tuple[dt.datetime, dt.datetime]:
    """The month of the plant calendar as a half-open range of UTC instants."""
    start, end = month_bounds(month)
    return _local_midnight(start, zone), _local_midnight(end, zone)


def day_bounds_utc(day: dt.date, zone: str = PLANT_ZONE) -> tuple[dt.datetime, dt.datetime]:
    """One plant-local calendar day as a half-open range of UTC instants."""
    return _local_midnight(day, zone), _local_midnight(day + dt.timedelta(days=1), zone)


def _local_midnight(day: dt.date, zone: str) -> dt.datetime:
    local = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc)


def local_time(instant: Column, zone: str = PLANT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant (timestamp) column.

    The result is a ``timestamp_ntz`` whose date, hour and month are the
    plant's, whatever the session time zone is.
    """
    return F.convert_timezone(None, F.lit(zone), instant)


def month_text(value: Column) -> Column:
    """yyyy-MM text of a date or timestamp column."""
    return F.date_format(value, "yyyy-MM")


def plant_instant(wall_clock: Column, zone: str = PLANT_ZONE) -> Column:
    """The instant (timestamp) at which the plant's wall clock shows ``wall_clock``.

    Accepts a date (read as midnight) or a ``timestamp_ntz``.  The wall clock is
    moved into the session zone and then read as a session-zone timestamp, so
    the result does not depend on the session zone.
    """
    return F.convert_timezone(
        F.lit(zone), F.current_timezone(), wall_clock.cast("timestamp_ntz")
    ).cast("timestamp")
