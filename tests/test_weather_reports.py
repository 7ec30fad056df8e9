from datetime import date

import pytest

from skyledger.operators.weather import history, patterns, quality, reports
from skyledger.operators.weather.requests import plan_backfill
from tests.builders import (
    TODAY,
    at,
    place,
    make_reading,
    collect_dicts,
    make_hourly_series,
    table,
    values,
)


def readings(spark, rows):
    return table(spark, "hourly_readings", rows)


def test_daily_summary_window_starts_seven_days_back_with_no_upper_bound(spark):
    rows = [
        make_reading(hour)
        for hour in ("2026-05-20T23:00", "2026-05-21T00:00", "2026-05-29T00:00")
    ]
    summary_df = reports.daily_summary(readings(spark, rows), TODAY)
    assert values(summary_df, "place", "date") == [(1, "2026-05-29"), (2, "2026-05-21")]


def test_day_without_measurements_aggregates_to_null_not_zero(spark):
    summary_df = reports.daily_summary(
        readings(spark, [make_reading(temperature_c=None, precipitation_mm=None)]),
        TODAY,
    )
    assert values(summary_df) == [
        ("Aldmoor", "2026-05-22", None, None, None, None, 0, 1)
    ]


@pytest.mark.parametrize(
    ("report", "second_key"),
    [
        (lambda df: reports.daily_summary(df, TODAY), "place"),
        (reports.diurnal_profile, "hour_of_day"),
        (reports.wind_distribution, "place"),
        (reports.condition_frequency, "place"),
    ],
)
def test_report_rows_are_sorted(spark, data_root, report, second_key):
    rows = collect_dicts(
        report(
            spark.read.parquet(str(data_root / "sf0.01" / "hourly_readings.parquet"))
        )
    )
    sort_keys = [(row["city"], row[second_key]) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_wettest_days_breaks_ties_by_city_and_ignores_trace_precipitation(spark):
    rows = [make_reading(city=city, precipitation_mm=0.125) for city in "KJIHGFEDCBA"]
    wettest_df = reports.wettest_days(readings(spark, rows))
    assert values(wettest_df, "place", "city", "total_rain_mm") == [
        (i, city, 0.13) for i, city in enumerate("ABCDEFGHIJ", 1)
    ]
    assert (
        reports.wettest_days(
            readings(spark, [make_reading(precipitation_mm=0.004)])
        ).count()
        == 0
    )


def test_dedupe_keeps_latest_load_including_nulls(spark):
    rows = [
        make_reading(run_date="2026-05-24"),
        make_reading(temperature_c=None),
        make_reading(temperature_c=None),
    ]
    assert values(
        history.dedupe_hourly(readings(spark, rows)), "temperature_c", "copies"
    ) == [(None, 3)]


def test_reverting_to_earlier_values_creates_new_version(spark):
    rows = [
        make_reading(temperature_c=temperature, run_date=f"2026-05-2{day}")
        for day, temperature in enumerate([None, None, 2.0, None])
    ]
    assert values(
        history.revision_history(readings(spark, rows)),
        "version",
        "valid_from",
        "valid_to",
    ) == [
        (1, date(2026, 5, 20), date(2026, 5, 22)),
        (2, date(2026, 5, 22), date(2026, 5, 23)),
        (3, date(2026, 5, 23), None),
    ]


def test_load_check_includes_today_before_first_load(spark):
    result_df = quality.load_check(
        readings(spark, [make_reading(run_date="2026-06-01")]), TODAY
    )
    assert values(result_df) == [("2026-05-28", 0, 0, True)]


def test_backfill_ranges_cover_exactly_the_incomplete_days(spark):
    rows = make_hourly_series("2026-05-10T00:00", "temperature_c", [1.0] * 47)
    rows += make_hourly_series("2026-05-24T00:00", "temperature_c", [1.0] * 24)
    registry_df = table(spark, "city_registry", [place("Aldmoor"), place("Brine")])
    assert values(
        plan_backfill(readings(spark, rows), registry_df, date(2026, 5, 25))
    ) == [
        ("Aldmoor", date(2026, 5, 11), date(2026, 5, 17), 1 + 6 * 24),
        ("Aldmoor", date(2026, 5, 18), date(2026, 5, 23), 6 * 24),
        ("Aldmoor", date(2026, 5, 25), date(2026, 5, 25), 24),
        ("Brine", date(2026, 5, 19), date(2026, 5, 25), 7 * 24),
    ]


def test_rain_spell_spans_weeks_but_splits_on_missing_hour(spark):
    precipitation = [0.5] * 1_000 + [..., 1.0, None, 2.0, 3.0, 0.0]
    spells_df = patterns.rain_spells(
        readings(
            spark,
            make_hourly_series("2026-03-01T00:00", "precipitation_mm", precipitation),
        )
    )
    assert values(spells_df, "hours", "total_rain_mm", "peak_mm") == [
        (1, 1.0, 1.0),
        (2, 5.0, 3.0),
        (1_000, 500.0, 0.5),
    ]


def test_short_gaps_are_interpolated_and_long_gaps_marked_missing(spark):
    temperatures = [0.0, ..., -999.0, None, ..., ..., 6.0, *[...] * 1_000, 9.0]
    filled_rows = values(
        patterns.fill_temperature_gaps(
            readings(
                spark,
                make_hourly_series("2026-03-11T21:00", "temperature_c", temperatures),
            )
        )
    )
    assert filled_rows[0][1] == at("2026-03-11T21:00")
    assert [row[2:] for row in filled_rows] == [
        (0.0, "observed"),
        *((float(step), "interpolated") for step in range(1, 6)),
        (6.0, "observed"),
        *[(None, "missing")] * 1_000,
        (9.0, "observed"),
    ]


def test_anomaly_requires_deviation_above_twelve_degrees(spark):
    rows = [
        make_reading(f"2026-05-1{day}T06:00", temperature_c=temperature)
        for day, temperature in enumerate([0.1] * 5 + [12.1, 12.2])
    ]
    anomalies_df = patterns.temperature_anomalies(readings(spark, rows))
    assert values(anomalies_df, "temperature_c", "usual_c", "deviation_c", "peers") == [
        (12.2, 0.1, 12.1, 7)
    ]
