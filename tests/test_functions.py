"""Tests for the numeric, timestamp and text column functions."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from stallhouse.functions import numbers, text, times
from tests.building import make_df


def assert_maps(spark, function, expected: dict, data_type: str = "string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


def test_parse_int_accepts_optional_sign_and_ascii_digits(spark):
    valid = {"1": 1, " +007 ": 7, "-3": -3, "2147483647": 2**31 - 1}
    invalid = ["2147483648", "2.0", "1e2", "\t1", "1\n", "٣", "1 2", "+", "", None]
    assert_maps(spark, numbers.parse_int, {**valid, **dict.fromkeys(invalid)})


def test_parse_money_accepts_plain_decimals_and_rounds_half_away_from_zero(spark):
    valid = {
        ".5": "0.50",
        "8.": "8.00",
        " 12.345 ": "12.35",
        "-0.005": "-0.01",
        "0.004": "0",
    }
    valid["0." + "9" * 60] = "1"
    invalid = ["1e2", "$5", "12,50", ".", "NaN", "1d", "9" * 17, "", None]
    expected = {raw: Decimal(amount) for raw, amount in valid.items()}
    assert_maps(spark, numbers.parse_money, {**expected, **dict.fromkeys(invalid)})


def test_parse_time_truncates_to_milliseconds_without_timezone_conversion(spark):
    valid = {
        "2024-01-01T10:00:00.1239999Z": datetime(2024, 1, 1, 10, 0, 0, 123000),
        "2024-01-01T10:00:00.123+02:00": datetime(2024, 1, 1, 10, 0, 0, 123000),
        "2024-01-01T10:00:00.5Z": datetime(2024, 1, 1, 10, 0, 0, 500000),
        " 2024-03-10 02:30Z ": datetime(2024, 3, 10, 2, 30),
        "1753-01-01": datetime(1753, 1, 1),
    }
    invalid = [
        *(
            "2024-02-30",
            "1752-12-31",
            "01/02/2024",
            "1700000000",
            "2024",
            "2024-1-1",
            "",
            None,
        ),
        *(
            "2024-01-01Z",
            "2024-01-01T24:00",
            "2024-01-01T10:00:60",
            "2024-01-01T10:00:00+02:00",
        ),
    ]
    assert_maps(spark, times.parse_time, {**valid, **dict.fromkeys(invalid)})


def test_parse_epoch_floors_seconds_and_rejects_out_of_range_values(spark):
    expected = {
        "0": datetime(1970, 1, 1),
        "1704067200.99999999": datetime(2024, 1, 1),
        "1.7040672E9": datetime(2024, 1, 1),
        "253402300799.5": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(["253402300800", "-0.5", "1704067200000", None]),
    }
    assert_maps(spark, times.parse_epoch, expected)


def test_timestamp_formatting_is_unaffected_by_dst_gap(spark):
    in_gap = datetime(2024, 3, 10, 2, 30, 5)
    with_fraction = in_gap.replace(microsecond=40000)
    expected = {in_gap: "02:30:05.000", with_fraction: "02:30:05.040"}
    assert_maps(spark, times.time_of_day, expected, "timestamp_ntz")
    expected = {in_gap: "2024-03-10T02:30:05.0000000Z"}
    assert_maps(spark, times.bronze_time_text, expected, "timestamp_ntz")


def test_floor_and_ceil_time_handle_pre_epoch_timestamps(spark):
    step = timedelta(minutes=15)
    boundary = datetime(1969, 12, 31, 23, 45)
    after_boundary = boundary + timedelta.resolution
    floors = {boundary: boundary, after_boundary: boundary}
    assert_maps(
        spark, lambda time: times.floor_time(time, step), floors, "timestamp_ntz"
    )
    ceilings = {boundary: boundary, after_boundary: boundary + step}
    assert_maps(
        spark, lambda time: times.ceil_time(time, step), ceilings, "timestamp_ntz"
    )


def test_timestamp_literals_convert_to_utc_and_clamp_to_month_end(spark):
    paris_time = datetime(2025, 7, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    month_end = times.months_before(datetime(2025, 8, 31, 9), 30)
    row = spark.range(1).select(times.instant(paris_time), month_end).first()
    assert tuple(row) == (datetime(2025, 7, 1), datetime(2023, 2, 28, 9))


def test_only_spaces_count_as_blank(spark):
    non_blank = dict.fromkeys(["a", "\t", "\N{NO-BREAK SPACE}"], True)
    assert_maps(
        spark, text.is_present, {**non_blank, "  ": False, "": False, None: False}
    )


def test_is_one_of_ignores_only_case_and_trailing_spaces(spark):
    expected = {"BÖOKS  ": True, " böoks": False, "books": False, "böoks\t": False}
    assert_maps(spark, lambda value: text.is_one_of(value, ["Böoks"]), expected)


def test_page_of_strips_query_string_and_fragment(spark):
    assert_maps(
        spark, text.page_of, {"/a?b#c": "/a", "/a#b?c": "/a", "/a": "/a", "?a": ""}
    )
