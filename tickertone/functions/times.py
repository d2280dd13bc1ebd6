"""UTC date and timestamp functions, independent of the session and system time zones."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    extract,
    floor,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_EPOCH = date(1970, 1, 1)
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)
_ORDINAL_OR_WEEK_DATE = r"\A(\d{4})-?(?:(\d{3})|W(\d\d)-?([1-7]))(?=T)"


def utc_midnight(day: date) -> Column:
    """Return the start of `day` in UTC as a constant, which allows predicate pushdown."""
    return timestamp_seconds(lit((day - _EPOCH).days * DAY_SECONDS))


def period_number(timestamp: Column, seconds: int) -> Column:
    """Count the whole periods of length `seconds` between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column, seconds: int) -> Column:
    """Floor the timestamp to the start of its epoch-aligned period of length `seconds`."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if invalid."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or an offset, truncated to seconds; null if invalid.

    Accepts calendar dates, ordinal dates (2024-029) and week dates (2024-W05-1).
    Separators within the date and time are optional, as are trailing time components.
    """
    with_calendar_date = concat(
        _parse_ordinal_or_week_date(text).cast("string"),
        regexp_replace(text, _ORDINAL_OR_WEEK_DATE, ""),
    )
    text = when(text.rlike(_ORDINAL_OR_WEEK_DATE), with_calendar_date).otherwise(text)
    extended_format = regexp_replace(
        regexp_extract(text, _ISO_TIMESTAMP, 0), _ISO_TIMESTAMP, "$1-$2-$3T$4:$5:$6$7"
    )
    return regexp_replace(extended_format, r":(?!\d)", ":00").try_cast("timestamp")


def _parse_ordinal_or_week_date(text: Column) -> Column:
    """Parse a leading ISO 8601 ordinal or week date; null if it is out of range for its year."""
    year, ordinal, week, weekday = (
        regexp_extract(text, _ORDINAL_OR_WEEK_DATE, group).try_cast("int")
        for group in range(1, 5)
    )
    # ISO week 1 is the week that contains 4 January.
    jan_4 = make_date(year, lit(1), lit(4))
    ordinal_date = date_add(jan_4, ordinal - 4)
    week_date = date_add(trunc(jan_4, "week"), 7 * (week - 1) + weekday - 1)
    week_year = extract(lit("YEAROFWEEK"), week_date)
    return when(F.year(ordinal_date) == year, ordinal_date).when(
        week_year == year, week_date
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert the timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = lit(_EPOCH.isoformat()).cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_timestamp(timestamp: Column) -> Column:
    """The instant cut to seconds and written like 2024-01-29T08:05:09.000Z."""
    utc_string = substring(
        to_utc_ntz(timestamp).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    return concat(translate(utc_string, " ", "T"), lit(".000Z"))
