"""Column expressions that extract calendar fields from timestamps.

Fields are derived from epoch seconds, so they do not depend on the session time zone or locale.
Weekday and month names are looked up by number, so queries can group by integers and add labels after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
MONTHS = "January February March April May June July August September October November December"

# Length of the longest weekday and month names, used to pad fixed-width labels.
LABEL_WIDTH = 9


def utc_date(timestamp: Column | str, day_starts_at: int = 0) -> Column:
    """Return the UTC date of a timestamp, with the day boundary at hour ``day_starts_at``."""
    seconds = F.unix_seconds(timestamp)
    if day_starts_at:
        seconds -= day_starts_at * SECONDS_PER_HOUR
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23)."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_day_of_week(timestamp: Column | str) -> Column:
    """Return the ISO day of the week in UTC (1 = Monday, 7 = Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2022-02-24 05:00:00.25+00``."""
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.concat(timestamp_ntz.cast("string"), F.lit("+00"))


def weekday_name(day_number: Column | str, padded: bool = False) -> Column:
    """Return the English name of an ISO weekday (1-7), optionally padded to a fixed width."""
    return _lookup_label(WEEKDAYS, day_number, padded)


def month_name(month_number: Column | str, padded: bool = False) -> Column:
    """Return the English name of a month (1-12), optionally padded to a fixed width."""
    return _lookup_label(MONTHS, month_number, padded)


def _lookup_label(labels: str, index: Column | str, padded: bool) -> Column:
    label = F.try_element_at(F.split(F.lit(labels), " "), index)
    return F.rpad(label, LABEL_WIDTH, " ") if padded else label
