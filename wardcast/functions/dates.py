"""Timestamp parsing and calendar functions for weeks that start on Sunday.

Timestamps are wall-clock times, so nothing here depends on the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.functions.text import zero_padded

# Matches M/D/YYYY h:m:s AM or PM. Invalid calendar dates are rejected later by the cast.
TIMESTAMP_PATTERN = (
    r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:1[0-2]|0?[1-9]):[0-5]?\d:[0-5]?\d [AaPp][Mm]\z"
)


def _to_year_first_format(text: Column) -> Column:
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.concat_ws("-", year, month_and_day)


def parse_date(text: Column) -> Column:
    """Parse the date from a timestamp string, returning null if any part of the string is invalid."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN), _to_year_first_format(text).try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Parse a timestamp string as ``timestamp_ntz``, returning null if it is invalid. 12 AM is midnight."""
    time_part = F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    unadjusted_ts = F.concat_ws(" ", _to_year_first_format(text), time_part).try_cast(
        "timestamp_ntz"
    )
    half_day_offset = F.substring(text, -2, 1).isin("P", "p").cast(
        "int"
    ) - text.contains(" 12:").cast("int")
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        unadjusted_ts + half_day_offset * F.expr("INTERVAL 12 HOURS"),
    )


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.next_day(F.date_sub(day, 7), "Sunday")


def week_number(day: Column | str) -> Column:
    """Return the week number (1 to 53), where week 1 starts on the first Sunday of the year."""
    return ((F.dayofyear(week_start(day)) + 6) / 7).cast("int")


def yearweek(day: Column | str) -> Column:
    """Return the week as a YYYYWW integer. For example, 2016-01-01 falls in week 201552."""
    return F.year(week_start(day)) * 100 + week_number(day)


def year_text(day: Column | str) -> Column:
    """Return the calendar year as a categorical string."""
    return F.year(day).cast("string")


def week_text(day: Column | str) -> Column:
    """Return the week number as a two-digit categorical string."""
    return zero_padded(week_number(day))


def week_text_of(day: date) -> str:
    """Compute ``week_text`` for a Python date on the driver."""
    return f"{day - timedelta(days=day.isoweekday() % 7):%U}"


def weekday_text(day: Column | str) -> Column:
    """Return the weekday as a categorical string, from '0' (Monday) to '6' (Sunday)."""
    return F.weekday(day).cast("string")
