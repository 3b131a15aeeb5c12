"""Column expressions for timestamps, Tehran local time and the Solar Hijri calendar.

All functions are independent of the session time zone. Malformed strings yield null, not an error.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.text import is_full_match

TEHRAN_TIMEZONE = "Asia/Tehran"
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Formats of a post's two time fields, e.g. 2022-03-12T06:10:23Z and 1400/12/21 09:40.
SEND_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)"
PERSIAN_DATE_PATTERN = r"\d{4}/\d\d/\d\d"
PERSIAN_DATETIME_PATTERN = rf"{PERSIAN_DATE_PATTERN} \d\d:\d\d"

# The days of the Iranian week, in order.
WEEKDAYS = ("sat", "sun", "mon", "tue", "wed", "thu", "fri")

_REFERENCE_SATURDAY = date(2000, 1, 1)

# The Solar Hijri calendar has 8 leap years per 33-year cycle. Year 1400 began on
# 21 March 2021, which is 510,975 days after the first day of year 1.
_DAYS_PER_CYCLE = 33 * 365 + 8
_START_OF_1400 = date(2021, 3, 21)
_DAYS_BEFORE_1400 = 510_975
_DAYS_IN_LONG_MONTHS = 6 * 31

# The last year that ends within the supported timestamp range.
_LAST_PERSIAN_YEAR = 9377


def parse_send_time(text: Column) -> Column:
    """Parse a send time; return null unless it is valid and matches ``SEND_TIME_PATTERN``."""
    return F.when(is_full_match(text, SEND_TIME_PATTERN), text.try_cast("timestamp"))


def format_send_time(instant: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 send time in UTC, truncating fractional seconds."""
    return F.concat(
        F.replace(_format_timestamp_ntz(to_utc_ntz(instant)), F.lit(" "), F.lit("T")),
        F.lit("Z"),
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def to_tehran_event_time(instant: Column | str) -> Column:
    """Shift a timestamp so that its UTC value equals Tehran local time.

    Watermarks do not accept ``timestamp_ntz``; use ``to_utc_ntz`` to convert the result afterwards.
    """
    return F.from_utc_timestamp(instant, TEHRAN_TIMEZONE)


def tehran_clock(instant: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in Tehran local time, accounting for DST."""
    return to_utc_ntz(to_tehran_event_time(instant))


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def to_utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY))


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def tehran_day(instant: Column | str) -> Column:
    """Return the date of a timestamp in Tehran local time."""
    return to_utc_date(to_tehran_event_time(instant))


def tehran_hour(instant: Column | str) -> Column:
    """Return the hour (0-23) of a timestamp in Tehran local time."""
    return F.pmod(
        time_bucket(to_tehran_event_time(instant), SECONDS_PER_HOUR), F.lit(24)
    ).cast("int")


def weekday_number(day: Column | str) -> Column:
    """Return a date's index in ``WEEKDAYS``, from 0 for Saturday to 6 for Friday."""
    return F.pmod(F.datediff(day, F.lit(_REFERENCE_SATURDAY)), F.lit(7))


def week_start(day: Column | str) -> Column:
    """Return the Saturday that starts the week containing a date."""
    return F.date_sub(day, weekday_number(day))


def extract_persian_date_parts(datetime_text: Column | str) -> dict[str, Column]:
    """Return the raw year, month and day substrings of a Persian datetime, keyed by column name."""
    return {
        "persian_year": F.substring(datetime_text, 1, 4),
        "persian_month": F.substring(datetime_text, 6, 2),
        "persian_day": F.substring(datetime_text, 9, 2),
    }


def persian_clock(instant: Column | str) -> Column:
    """Format a timestamp as a Solar Hijri date and Tehran local time: ``yyyy/MM/dd HH:mm``."""
    days = (
        F.datediff(tehran_day(instant), F.lit(_START_OF_1400)).cast("long")
        + _DAYS_BEFORE_1400
    )
    year = F.floor((33 * days + 3) / _DAYS_PER_CYCLE) + 1
    day_of_year = days - _days_before_year(year)
    midyear_offset = day_of_year - _DAYS_IN_LONG_MONTHS
    is_long = midyear_offset < 0
    month = F.when(is_long, F.floor(day_of_year / 31)).otherwise(
        6 + F.floor(midyear_offset / 30)
    )
    day = F.when(is_long, day_of_year % 31).otherwise(midyear_offset % 30)
    minute = F.pmod(time_bucket(to_tehran_event_time(instant), 60), F.lit(60))
    return F.concat(
        *(
            _zero_pad(year, 4),
            F.lit("/"),
            _zero_pad(month + 1),
            F.lit("/"),
            _zero_pad(day + 1),
        ),
        *(F.lit(" "), _zero_pad(tehran_hour(instant)), F.lit(":"), _zero_pad(minute)),
    )


def parse_persian_clock(text: Column | str) -> Column:
    """Parse a Persian datetime; return null unless it is a valid date and Tehran local time."""
    year, month, day, hour, minute = (
        F.substring(text, start, length).try_cast("bigint")
        for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    )
    days = (
        _days_before_year(year)
        + 30 * (month - 1)
        + F.least(month - 1, F.lit(6))
        + day
        - 1
    )
    is_valid = (
        year.between(1, _LAST_PERSIAN_YEAR)
        & month.between(1, 12)
        & day.between(1, F.when(month <= 6, 31).otherwise(30))
        & (days < _days_before_year(year + 1))
        & (hour < 24)
        & (minute < 60)
    )
    unix_day = days - _DAYS_BEFORE_1400 + F.unix_date(F.lit(_START_OF_1400))
    local_ts = F.timestamp_seconds(
        unix_day * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR + minute * 60
    )
    is_match = is_full_match(text, PERSIAN_DATETIME_PATTERN)
    return F.when(
        is_match & is_valid, F.transform(F.array(local_ts), _tehran_local_to_instant)[0]
    )


def _tehran_local_to_instant(clock: Column) -> Column:
    """Convert Tehran local time to a UTC timestamp; return null for times in a DST gap."""
    instant = F.to_utc_timestamp(clock, TEHRAN_TIMEZONE)
    return F.when(to_tehran_event_time(instant) == clock, instant)


def _days_before_year(year: Column) -> Column:
    """Count the days from the start of Solar Hijri year 1 to the start of ``year``."""
    return 365 * (year - 1) + F.floor((8 * year + 21) / 33)


def _zero_pad(number: Column, width: int = 2) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _format_timestamp_ntz(clock: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``; ``date_format`` would apply the session time zone."""
    return F.substring_index(clock.cast("string"), ".", 1)
