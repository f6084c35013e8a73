"""Date and timestamp helpers for wall-clock times. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.numbers import int_div
from fleetspark.functions.text import ColumnOrName, as_column

TIMESTAMP_TYPE = "timestamp_ntz"
MICROS_PER_DAY = 86_400_000_000
DAYS_PER_100_MONTHS = 3044
LOCAL_UTC_OFFSET = "+07:00"

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_MONTH_PATTERN = "(0?[1-9]|1[0-2])"
_DAY_PATTERN = "(0?[1-9]|[12][0-9]|3[01])"
_TIME_PATTERN = (
    r"([ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?"
)


def parse_time(text: ColumnOrName, month_first: bool = False) -> Column:
    """Parse ``yyyy-MM-dd``, ``d/M/yyyy`` or ``d-M-yyyy`` with an optional time. Return null for other formats.

    A trailing local UTC offset is dropped without shifting the time. A single regex validates the
    text and rewrites it in year-first order, so each value is parsed once regardless of its format.
    """
    first_field, second_field = (
        (_MONTH_PATTERN, _DAY_PATTERN)
        if month_first
        else (_DAY_PATTERN, _MONTH_PATTERN)
    )
    date_pattern = rf"(?:{_YEAR_PATTERN}-([0-9]{{2}})-([0-9]{{2}})|{first_field}([/-]){second_field}\5{_YEAR_PATTERN})"
    pattern = rf"(?sU)^\s*+(?:{date_pattern}{_TIME_PATTERN}(?:\Q{LOCAL_UTC_OFFSET}\E)?\s*+\z|.*)"
    year_first = F.regexp_replace(
        text, pattern, "$1$7-$2$4-$3$6$8" if month_first else "$1$7-$2$6-$3$4$8"
    )
    return F.nullif(year_first, F.lit("--")).try_cast(TIMESTAMP_TYPE)


def parse_date(text: ColumnOrName) -> Column:
    return truncate_to_date(parse_time(text))


def truncate_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_date(timestamp), "month")


def truncate_to_midnight(timestamp: ColumnOrName) -> Column:
    return truncate_to_date(timestamp).cast(TIMESTAMP_TYPE)


def timestamp_literal(value: datetime) -> Column:
    return F.lit(value.replace(tzinfo=None).isoformat()).cast(TIMESTAMP_TYPE)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed microseconds. Dates are treated as midnight."""
    elapsed = as_column(end).cast(TIMESTAMP_TYPE) - as_column(start).cast(
        TIMESTAMP_TYPE
    )
    return int_div(elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of elapsed 24-hour periods, rounded down, rather than the calendar day difference."""
    return F.floor(micros_between(start, end) / MICROS_PER_DAY)


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count completed calendar months. Unlike ``months_between``, January 31 to February 28 is 0."""
    start_date = truncate_to_date(start)
    end_date = truncate_to_date(end)
    partial_month = (F.dayofmonth(end_date) < F.dayofmonth(start_date)).cast("int")
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
        - partial_month
    )


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole elapsed days divided by 30.44, truncated to an integer."""
    return int_div(elapsed_days(start, end) * 100, DAYS_PER_100_MONTHS).cast("int")


def km_driven(km_per_day: int, micros: Column) -> Column:
    """Return the kilometres driven at a daily rate over a non-negative duration, computed exactly and rounded down."""
    partial_day_km = int_div(micros % MICROS_PER_DAY * km_per_day, MICROS_PER_DAY)
    return int_div(micros, MICROS_PER_DAY) * km_per_day + partial_day_km


def km_remainder(km_per_day: int, micros: Column) -> Column:
    """Return the remainder discarded by ``km_driven``, in units of ``1 / MICROS_PER_DAY`` km."""
    return micros % MICROS_PER_DAY * km_per_day % MICROS_PER_DAY


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``2025-01-31T08:15:00.250+07:00``, truncating to milliseconds and appending the local offset."""
    text = as_column(timestamp).cast("string")
    seconds = F.replace(F.substring_index(text, ".", 1), F.lit(" "), F.lit("T"))
    millis = F.rpad(F.regexp_extract(text, r"\.([0-9]+)", 1), 3, "0")
    return F.concat(seconds, F.lit("."), millis, F.lit(LOCAL_UTC_OFFSET))


def format_sheet_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for spreadsheets, truncating to seconds and omitting the time if it is midnight."""
    seconds = F.substring_index(as_column(timestamp).cast("string"), ".", 1)
    return F.replace(seconds, F.lit(" 00:00:00"), F.lit(""))
