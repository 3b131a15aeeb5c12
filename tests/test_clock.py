"""Tests for send timestamps, Tehran time zone conversion and the Solar Hijri calendar."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from postflow.functions import clock
from tests.builders import START
from tests.odd_rows import EDGE_CASE_TIMESTAMPS
from tests.results import evaluate_column_function

TEHRAN = ZoneInfo(clock.TEHRAN_TIMEZONE)

# Every 37 minutes across the DST transitions in New York (the session time zone) and Tehran.
INSTANTS = [
    datetime(2022, 3, 12, tzinfo=UTC) + timedelta(minutes=37 * n) for n in range(480)
]


def persian_days(first_year, last_year):
    for year in range(first_year, last_year + 1):
        last_month_days = 30 if (25 * year + 11) % 33 < 8 else 29
        for month, days in enumerate([31] * 6 + [30] * 5 + [last_month_days], start=1):
            yield from (f"{year}/{month:02}/{day:02}" for day in range(1, days + 1))


def test_parse_send_time_accepts_only_valid_timestamps_in_expected_format(spark):
    parsed = dict(
        zip(
            EDGE_CASE_TIMESTAMPS,
            evaluate_column_function(
                spark, clock.parse_send_time, list(EDGE_CASE_TIMESTAMPS)
            ),
        )
    )
    valid = {text: instant for text, instant in parsed.items() if instant}
    assert valid == {
        "2022-03-01T09:30:00+03:30": START,
        "2022-02-28T22:00:00-08:00": START,
    }


def test_format_send_time_uses_utc_and_truncates_to_seconds(spark):
    fractional_instants = [
        instant + timedelta(microseconds=999_999) for instant in INSTANTS
    ]
    expected = [instant.strftime("%Y-%m-%dT%H:%M:%SZ") for instant in INSTANTS]
    assert (
        evaluate_column_function(
            spark, clock.format_send_time, fractional_instants, "timestamp"
        )
        == expected
    )


def test_tehran_conversion_applies_offset_once_and_observes_dst(spark):
    local_times = [
        instant.astimezone(TEHRAN).replace(tzinfo=None) for instant in INSTANTS
    ]
    assert (
        evaluate_column_function(spark, clock.tehran_clock, INSTANTS, "timestamp")
        == local_times
    )
    assert evaluate_column_function(spark, clock.tehran_day, INSTANTS, "timestamp") == [
        t.date() for t in local_times
    ]
    assert evaluate_column_function(
        spark, clock.tehran_hour, INSTANTS, "timestamp"
    ) == [t.hour for t in local_times]


def test_weeks_begin_on_saturday(spark):
    friday = date(2022, 3, 11)
    saturday = date(2022, 3, 12)
    week_starts = evaluate_column_function(
        spark, clock.week_start, [friday, saturday], "date"
    )
    assert week_starts == [date(2022, 3, 5), saturday]


def test_persian_formatting_and_parsing_match_reference_calendar(spark):
    persian_timestamps = [f"{day} 12:07" for day in persian_days(1400, 1440)]
    first_day = date(2021, 3, 21)
    instants = [
        datetime.combine(
            first_day + timedelta(day_offset), time(12, 7), TEHRAN
        ).astimezone(UTC)
        for day_offset in range(len(persian_timestamps))
    ]
    assert (
        evaluate_column_function(spark, clock.persian_clock, instants, "timestamp")
        == persian_timestamps
    )
    assert (
        evaluate_column_function(spark, clock.parse_persian_clock, persian_timestamps)
        == instants
    )


def test_invalid_persian_timestamps_parse_to_null(spark):
    invalid_dates = (
        "1400/12/30",
        "1400/07/31",
        "1400/13/01",
        "1400/00/10",
        "0000/01/01",
        "۱۴۰۰/۰۱/۰۱",
    )
    invalid_times = ("24:00", "10:60", "9:30", "09:30\n", "")
    persian_timestamps = [
        None,
        *(f"{day} 09:30" for day in invalid_dates),
        *(f"1400/01/01 {time_str}" for time_str in invalid_times),
    ]
    assert set(
        evaluate_column_function(spark, clock.parse_persian_clock, persian_timestamps)
    ) == {None}


def test_timestamp_in_dst_gap_parses_to_null(spark):
    persian_timestamps = ["1401/01/01 23:59", "1401/01/02 00:30", "1401/01/02 01:00"]
    before, after = (
        datetime(2022, 3, 21, 20, minute, tzinfo=UTC) for minute in (29, 30)
    )
    assert evaluate_column_function(
        spark, clock.parse_persian_clock, persian_timestamps
    ) == [before, None, after]
