from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions import clock, exact, geo, metrics, parsing, weather
from tests.builders import REFRESH_DATE, at, make_df, collect_dicts


def apply(spark, func, data_type, inputs):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row["y"] for row in collect_dicts(df.select(func(col("x")).alias("y")))]


def assert_cases(spark, func, data_type, cases):
    assert dict(zip(cases, apply(spark, func, data_type, cases))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {"12": 12.0, "-0.5": -0.5, "+3.": 3.0, ".25": 0.25, "1.5E2": 150.0}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "7f", "1d", "0x1p3", "12,5", "", "1\n", "٣", None]
    )
    assert_cases(spark, parsing.parse_number, "string", valid | invalid)


def test_parse_instant_defaults_to_utc_without_offset(spark):
    valid = {
        "2026-05-22T01:00": at("2026-05-22T01:00"),
        "2026-05-22T01:00:30Z": at("2026-05-22T01:00:30"),
        "2026-05-22T01:00+02:00": at("2026-05-21T23:00"),
        "2024-02-29T23:59:59-00:30": at("2024-03-01T00:29:59"),
    }
    invalid = [
        "2026",
        "2026-05-22",
        "2026-05-22 01:00",
        "2026-02-30T01:00",
        "2026-05-22T24:00",
        "0000-01-01T00:00",
        "",
        None,
    ]
    assert_cases(spark, parsing.parse_instant, "string", valid | dict.fromkeys(invalid))


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2026-5-19",
        "2026-02-29",
        "19/05/2026",
        "2026-05-19T00:00",
        "0000-01-01",
        None,
    ]
    assert_cases(
        spark,
        parsing.parse_day,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_csv_parsing_handles_quoted_fields(spark):
    cases = {
        "a,,b": ["a", "", "b"],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi""",': ['say "hi"', ""],
        '"",""""': ["", '"'],
    }
    assert_cases(spark, parsing.csv_fields, "string", cases)
    assert_cases(
        spark,
        parsing.closes_quotes,
        "string",
        {'a,"b"': True, 'a,"b': False, '"a""': False, "é": True},
    )


def test_csv_parsing_handles_field_with_many_escaped_quotes(spark):
    assert apply(
        spark, parsing.csv_fields, "string", ['"' + 'x""' * 50_000 + '",end']
    ) == [['x"' * 50_000, "end"]]


def test_wind_category_upper_bounds_are_inclusive(spark):
    cases = {
        -0.5: "Calm",
        5.0: "Calm",
        5.1: "Light breeze",
        19.0: "Light breeze",
        38.0: "Moderate breeze",
    }
    cases |= {
        61.0: "Fresh breeze",
        88.0: "Strong breeze",
        88.1: "Near gale",
        -1.0: "nan",
        None: "nan",
    }
    assert_cases(spark, weather.wind_category, "double", cases)


def test_unmapped_weather_codes_default_to_unknown(spark):
    assert_cases(
        spark,
        weather.describe_weather,
        "bigint",
        {0: "Clear sky", 61: "Slight rain", 56: "Unknown", -1: "Unknown"},
    )
    assert len(weather.WEATHER_LABELS) == 24


def test_is_raining_is_false_for_null_precipitation(spark):
    assert_cases(
        spark,
        weather.is_raining,
        "double",
        {None: False, 0.0: False, -0.1: False, 0.1: True},
    )


def test_thermal_delta_rounds_half_to_even(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 0.545: 0.55, None: None}
    assert_cases(
        spark,
        lambda feels_like: weather.thermal_delta(feels_like, lit(0.0)),
        "double",
        cases,
    )


def test_round_half_up_rounds_decimal_ties_away_from_zero(spark):
    inputs = [f"{n / 1000:.3f}" for n in range(-2_005, 2_006, 5)] + [
        "0.0049995",
        "-0.0049995",
        "-999.005",
    ]
    expected = [
        Decimal(text)
        .quantize(Decimal("1e-6"), ROUND_HALF_UP)
        .quantize(Decimal("0.01"), ROUND_HALF_UP)
        for text in inputs
    ]
    assert apply(
        spark, lambda x: exact.round_half_up(x, 2), "double", map(float, inputs)
    ) == list(map(float, expected))


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_mean_at_rounding_tie_is_partition_invariant(spark, partitions):
    df = make_df(spark, "x double", [(0.1,), (0.2,)] * 500 + [(None,)]).repartition(
        partitions
    )
    assert tuple(
        df.agg(exact.exact_mean(col("x"), 1), exact.exact_sum(col("x"))).first()
    ) == (0.2, 150.0)


def test_exact_mean_handles_large_values_and_all_null_groups(spark):
    assert apply(spark, lambda x: exact.exact_mean(x, 1), "double", [1e200, 3e200]) == [
        pytest.approx(2e200)
    ]
    assert apply(spark, lambda x: exact.exact_mean(x, 1), "double", [None]) == [None]


def test_utc_day_and_hour_before_and_after_epoch(spark):
    timestamps = [
        at("2026-05-22T00:00"),
        at("2026-05-22T23:59:59.999999"),
        at("1969-12-31T23:59:59.5"),
    ]
    assert apply(spark, clock.utc_day_text, "timestamp", timestamps) == [
        "2026-05-22",
        "2026-05-22",
        "1969-12-31",
    ]
    assert apply(spark, clock.utc_hour, "timestamp", timestamps) == [0, 23, 23]


def test_week_index_is_relative_to_refresh_date(spark):
    cases = {
        date(2026, 5, 18): -2,
        date(2026, 5, 19): -1,
        date(2026, 5, 25): -1,
        date(2026, 5, 26): 0,
    }
    assert_cases(spark, lambda day: clock.week_index(day, REFRESH_DATE), "date", cases)


def test_exactly_ten_percent_change_has_watch_status(spark):
    cases = {
        1.1: "Watch",
        0.9: "Watch",
        1.1001: "On track",
        0.8999: "Underperforming",
        None: None,
    }
    assert_cases(
        spark,
        lambda value: metrics.classify_status(metrics.percent_change(value, lit(1.0))),
        "double",
        cases,
    )
    assert_cases(
        spark,
        lambda prior: metrics.percent_change(lit(5.0), prior),
        "double",
        {0.0: None, 4.0: 25.0},
    )


def test_coordinate_error_flags_invalid_or_missing_latitude(spark):
    latitudes = [90.0, 90.1, float("nan"), float("-inf"), None]
    errors = apply(
        spark,
        lambda latitude: geo.coordinate_error(latitude, lit(-180.0)),
        "double",
        latitudes,
    )
    assert errors == [None, "latitude", "latitude", "latitude", "missing"]


def test_distance_km_handles_antimeridian_crossing(spark):
    zero = lit(0.0)
    distances = apply(
        spark,
        lambda longitude: geo.distance_km(zero, lit(179.5), zero, longitude),
        "double",
        [-179.5, -0.5, None],
    )
    assert distances == [
        pytest.approx(111.195, abs=0.001),
        pytest.approx(20_015.087, abs=0.001),
        None,
    ]
