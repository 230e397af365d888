"""Column expressions for wall-clock (time-zone-naive) dates and times.

Pickup times have no time zone. Spark's pattern-based parsers, ``date_trunc`` and ``date_format``
all apply the session time zone, which shifts 02:30 to 03:30 on a daylight saving transition, and
their handling of malformed input depends on the session configuration. These expressions are
independent of the configuration and return null for unparseable input.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    instr,
    lit,
    make_dt_interval,
    substring,
    substring_index,
    trunc,
    unix_micros,
    weekday,
    when,
)

from curbline.functions.text import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168

_DATE_PART_PATTERNS = {
    "year": "(?!0000)[0-9]{4}",
    "month": "[0-9]{1,2}",
    "day": "[0-9]{1,2}",
}


@dataclass(frozen=True)
class DateFormat:
    """A feed's date format: the order of year, month and day, and their separator."""

    order: tuple[str, str, str]
    separator: str

    @property
    def pattern(self) -> str:
        """Regex matching this format. It does not check that the date exists."""
        date_pattern = re.escape(self.separator).join(
            _DATE_PART_PATTERNS[part] for part in self.order
        )
        return rf"^{date_pattern}\z"


DOTTED_DATE = DateFormat(("year", "month", "day"), ".")
US_DATE = DateFormat(("month", "day", "year"), "/")
ISO_DATE = DateFormat(("year", "month", "day"), "-")


@dataclass(frozen=True)
class TimeFormat:
    """A feed's time-of-day format: ``H:mm``, optionally with seconds and AM or PM."""

    has_seconds: bool
    has_am_pm: bool

    @property
    def pattern(self) -> str:
        """Regex matching exactly the valid times in this format."""
        hour = "(?:0?[1-9]|1[0-2])" if self.has_am_pm else "(?:[01]?[0-9]|2[0-3])"
        seconds = ":[0-5][0-9]" if self.has_seconds else ""
        am_pm = " [AP]M" if self.has_am_pm else ""
        return rf"^{hour}:[0-5][0-9]{seconds}{am_pm}\z"


TIME_24H = TimeFormat(has_seconds=False, has_am_pm=False)
TIME_12H = TimeFormat(has_seconds=True, has_am_pm=True)
SHORT_TIME_12H = TimeFormat(has_seconds=False, has_am_pm=True)


def parse_date(text: ColumnOrName, date_format: DateFormat) -> Column:
    """Parse trimmed text as a date; return null for a format mismatch or an invalid date."""
    first = substring_index(text, date_format.separator, 1)
    middle = substring_index(
        substring_index(text, date_format.separator, 2), date_format.separator, -1
    )
    last = substring_index(text, date_format.separator, -1)
    parts = dict(zip(date_format.order, (first, middle, last), strict=True))
    iso_date = concat_ws("-", parts["year"], parts["month"], parts["day"])
    return when(as_column(text).rlike(date_format.pattern), iso_date.try_cast("date"))


def parse_seconds_of_day(text: ColumnOrName, time_format: TimeFormat) -> Column:
    """Parse trimmed, upper-cased text as seconds since midnight; return null if it is invalid."""
    text = as_column(text)
    colon_pos = instr(text, ":")
    hour = substring_index(text, ":", 1).try_cast("int")
    if time_format.has_am_pm:
        hour = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    seconds = (
        hour * SECONDS_PER_HOUR + substring(text, colon_pos + 1, 2).try_cast("int") * 60
    )
    if time_format.has_seconds:
        seconds += substring(text, colon_pos + 4, 2).try_cast("int")
    return when(text.rlike(time_format.pattern), seconds)


def combine_date_and_time(date: ColumnOrName, seconds: Column) -> Column:
    """Build a wall-clock timestamp from a date and the seconds since its midnight."""
    return as_column(date).cast("timestamp_ntz") + seconds * expr("INTERVAL 1 SECOND")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a wall-clock timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return combine_date_and_time(
        truncate_to_day(timestamp), F.hour(timestamp) * SECONDS_PER_HOUR
    )


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since Monday 00:00, from 0 to 167."""
    return weekday(truncate_to_day(timestamp)) * 24 + F.hour(timestamp)


def to_wall_clock_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 0001-01-01, for time differences and bucketing."""
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )


def to_utc_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant, such as a file modification time, to a wall-clock timestamp in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")


def minutes_interval(minutes: int) -> Column:
    """Return an interval of the given minutes that can be added to a wall-clock timestamp."""
    return make_dt_interval(mins=lit(minutes))
