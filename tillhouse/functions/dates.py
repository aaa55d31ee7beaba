"""Date and timestamp expressions. Dates are always derived in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"


def to_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight UTC, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal for ``value``, converted with :func:`to_utc`."""
    return F.lit(to_utc(value))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index. Subtract two indexes to get the difference in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def start_of_day(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null for other formats and invalid values."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    formatted = F.to_csv(
        F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": _TIMESTAMP_FORMAT}
    )
    return F.when(F.isnotnull(timestamp), formatted)


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes. Uses ISO weeks but calendar years, and Sunday is weekday 1."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "day_of_week": F.dayofweek(date_col),
        "week_of_year": F.weekofyear(date_col),
        "quarter": F.quarter(date_col),
    }
