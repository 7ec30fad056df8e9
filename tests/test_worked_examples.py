"""Test catalogue queries on small inputs against hand-computed values, with coalescing and broadcasting disabled."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pytest import approx

from skyledger.operators.marketing.weather_impact import (
    fit_conversion_model,
    compute_rain_lag_correlation,
)
from skyledger.operators.weather.models import impute_feels_like
from skyledger.plans.catalogue import discover_queries
from skyledger.schemas import INPUT_TABLES
from tests.builders import (
    REFRESH_DATE,
    make_arrow_table,
    at,
    expected,
    payload,
    place,
    pull,
    make_reading,
    make_response,
    make_run,
    make_hourly_series,
    table,
    make_upload,
    values,
)

LATE_TIMESTAMP = at("2026-05-27T00:00")


@pytest.fixture
def answer(spark, tmp_path, many_tasks):
    """Return a function that runs a named query and returns its sorted rows. Omitted input tables are empty."""

    def run_query(query_name, *columns, **tables):
        for table_name, schema in INPUT_TABLES.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table_name, [])),
                tmp_path / f"{table_name}.parquet",
            )
        return values(discover_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def make_reading_on_day(day: int, **columns) -> dict:
    """Build a reading for the report date of ``pull(day=day)``; day 0 is 19 May."""
    return make_reading(at("2026-05-19T12:00") + timedelta(days=day), **columns)


class TestWeather:
    def test_diurnal_profile(self, answer):
        rows = [
            make_reading_on_day(0, temperature_c=10.0, feels_like_c=9.99),
            make_reading_on_day(1, temperature_c=10.1, feels_like_c=10.08),
        ]
        rows.append(make_reading(temperature_c=None))
        assert answer("diurnal_profile", hourly_readings=rows) == [
            ("Aldmoor", 0, None, None),
            ("Aldmoor", 12, 10.1, -0.02),
        ]

    def test_wind_distribution(self, answer):
        rows = [
            make_reading(windspeed_kmh=speed)
            for speed in [5.0] * 12 + [None, -1.0, 5.1, 88.1]
        ]
        columns = ("place", "wind_category", "hour_count", "pct_of_hours")
        assert answer("wind_distribution", *columns, hourly_readings=rows) == [
            (1, "Calm", 12, 75.0),
            (2, "nan", 2, 12.5),
            (3, "Light breeze", 1, 6.3),
            (4, "Near gale", 1, 6.3),
        ]

    def test_condition_frequency(self, answer):
        rows = [make_reading(weather_code=code) for code in (45, -1, 4, 0)]
        assert answer("condition_frequency", hourly_readings=rows) == [
            ("Aldmoor", "Clear sky", 1, 2),
            ("Aldmoor", "Fog", 1, 3),
            ("Aldmoor", "Unknown", 2, 1),
        ]

    def test_dominant_daily_condition(self, answer):
        rows = (
            make_hourly_series(
                "2026-05-22T00:00", "weather_code", [3, 3, 61, 61, -1, -1, -1, 0]
            )
            + [make_reading()] * 3
        )
        assert answer("dominant_daily_condition", hourly_readings=rows) == [
            ("Aldmoor", "2026-05-22", 61, "Slight rain", 2, 5)
        ]

    def test_wettest_days_per_city(self, answer):
        rows = [
            make_reading_on_day(day, precipitation_mm=rain_mm)
            for day, rain_mm in enumerate([2.0, 1.005, 2.0, 1.0])
        ] * 2
        rows.append(make_reading(city="Brine", precipitation_mm=0.004))
        assert answer("wettest_days_per_city", hourly_readings=rows) == [
            ("Aldmoor", "2026-05-19", 2.0, 1, 1),
            ("Aldmoor", "2026-05-20", 1.01, 1, 3),
            ("Aldmoor", "2026-05-21", 2.0, 1, 2),
        ]

    def test_rolling_weather_trend(self, answer):
        daily_weather = [(0, 10.0, 1.0), (6, -999.0, -1.0), (7, 16.0, 2.5)]
        rows = [
            make_reading_on_day(day, temperature_c=temp_c, precipitation_mm=rain_mm)
            for day, temp_c, rain_mm in daily_weather
        ]
        assert answer("rolling_weather_trend", hourly_readings=rows) == [
            ("Aldmoor", "2026-05-19", 1, 10.0, 1.0, None),
            ("Aldmoor", "2026-05-25", 2, 10.0, 1.0, None),
            ("Aldmoor", "2026-05-26", 2, 16.0, 2.5, 6.0),
        ]

    def test_duplicate_inflation(self, answer):
        rows = [make_reading(precipitation_mm=2.0, run_date="2026-05-23")] * 2
        rows += [
            make_reading(precipitation_mm=0.5),
            make_reading_on_day(0),
            make_reading_on_day(0, run_date="2026-05-20"),
        ]
        assert answer("duplicate_inflation", hourly_readings=rows) == [
            ("Aldmoor", 5, 2, 1, 1, 4.5, 0.5)
        ]

    def test_forecast_error_by_lead(self, answer):
        actuals = make_hourly_series("2026-05-22T00:00", "precipitation_mm", [1.0, 0.0])
        forecasts = make_hourly_series(
            "2026-05-22T00:00",
            "temperature_c",
            [18.0, 14.0, 30.0],
            run_date="2026-05-20",
        )
        errors = answer("forecast_error_by_lead", hourly_readings=actuals + forecasts)
        assert errors == [("Aldmoor", 2, 2, 1.0, 2.0, 1, 0)]

    def test_hourly_quality_profile(self, answer):
        rows = [
            make_reading(humidity_pct=None),
            make_reading(humidity_pct=100.5),
            make_reading(city="Brine", humidity_pct=0.0),
        ]
        profile = answer("hourly_quality_profile", hourly_readings=rows)
        assert len(profile) == 5 and profile[:2] == [
            ("2026-05-25", "feels_like_c", 3, 0, 0, 0, 14.0, 14.0),
            ("2026-05-25", "humidity_pct", 3, 1, 1, 1, 0.0, 100.5),
        ]

    def test_coordinate_drift(self, answer):
        rows = [
            make_reading(latitude=0.0, longitude=longitude)
            for longitude in (-179.9, -179.9, 178.9, None)
        ]
        rows.append(make_reading(city="Brine"))
        tables = {
            "hourly_readings": rows,
            "city_registry": [place("Aldmoor", 0.0, 179.9)],
        }
        assert answer(
            "coordinate_drift", "verdict", "row_count", "distance_km", **tables
        ) == [
            ("far", 1, approx(111.19493)),
            ("near", 2, approx(22.238985)),
            ("unchecked", 1, None),
        ]

    def test_rain_systems(self, answer):
        registry = [place("Aldmoor", 10.0), place("Brine", 10.4), place("Cove", 10.9)]
        daily_rainfall = [
            ("Brine", 0, 10.0),
            ("Brine", 1, 12.0),
            ("Aldmoor", 1, 11.0),
            ("Cove", 1, 30.0),
            ("Aldmoor", 2, 9.9),
        ]
        rows = [
            make_reading_on_day(day, city=city, precipitation_mm=rain_mm)
            for city, day, rain_mm in daily_rainfall
        ]
        assert answer("rain_systems", hourly_readings=rows, city_registry=registry) == [
            ("Aldmoor", "2026-05-20", 11.0, "2026-05-19", "Brine", 3),
            ("Brine", "2026-05-19", 10.0, "2026-05-19", "Brine", 3),
            ("Brine", "2026-05-20", 12.0, "2026-05-19", "Brine", 3),
            ("Cove", "2026-05-20", 30.0, "2026-05-20", "Cove", 1),
        ]

    def test_ingest_rerun_safe(self, answer):
        tables = {
            "hourly_readings": [
                make_reading("2026-05-26T09:00"),
                *[make_reading("2026-05-26T09:00", "Brine")] * 2,
                make_reading(),
            ],
            "city_registry": [place("Aldmoor"), place("Brine")],
            "ingest_runs": [
                make_run("Aldmoor,Aldmoor,Brine"),
                make_run("Brine", 2, dry_run=True),
            ],
            "weather_responses": [
                *(
                    make_response(1, payload(25)),
                    make_response(2, payload(1)),
                    make_response(3, None),
                ),
                make_response(4, run_id=2, list_pos=0),
            ],
        }
        assert answer(
            "ingest_rerun_safe", "city", "date", "temperature_c", **tables
        ) == [
            ("Aldmoor", "2026-05-22", 15.0),
            ("Aldmoor", "2026-05-26", 21.5),
            ("Aldmoor", "2026-05-27", 21.5),
            *[("Brine", "2026-05-26", 15.0)] * 2,
        ]


class TestMarketing:
    CHANNELS = [expected(), expected("display")]

    def test_missing_channels(self, answer):
        feed = [
            pull(clicks=0),
            pull(2, clicks=1),
            pull(3, -2, channel="display", clicks=9),
        ]
        feed.append(pull(4, channel="Email", opens=1))
        assert answer(
            "missing_channels", channel_feed=feed, brand_channels=self.CHANNELS
        ) == [
            ("acorn", "Email", False, 1, True, None),
            ("acorn", "display", True, 0, False, "No data this week"),
            ("acorn", "email", True, 1, True, None),
        ]

    def test_data_freshness(self, answer):
        feed = [
            pull(day=4, clicks=1),
            pull(day=6, clicks=1),
            pull(day=6, pulled_at=LATE_TIMESTAMP),
            pull(week=0, clicks=1),
        ]
        assert answer(
            "data_freshness", channel_feed=feed, brand_channels=self.CHANNELS
        ) == [
            ("acorn", "display", None, None, None, date(2026, 6, 2), True),
            (
                "acorn",
                "email",
                date(2026, 5, 23),
                at("2026-05-24T05:00"),
                2,
                date(2026, 6, 2),
                True,
            ),
        ]

    def test_channel_health(self, answer):
        feed = [
            pull(week=week, clicks=clicks)
            for week, clicks in {-6: 100, -5: 110, -2: 210, -1: 80}.items()
        ]
        assert [
            row[2:]
            for row in answer(
                "channel_health", channel_feed=feed, brand_channels=self.CHANNELS
            )
        ] == [
            (-6, 100.0, None, 0, None, None),
            (-5, 110.0, 100.0, 1, approx(10), "at"),
            (-2, 210.0, 105.0, 2, 100.0, "above"),
            (-1, 80.0, 160.0, 2, -50.0, "below"),
        ]

    def test_normalised_focus(self, answer):
        clicks_by_channel = {
            "email": [100, 100, 110, 132, 198],
            "display": [100, 200, 100, 300, 600],
        }
        feed = [
            pull(campaign, week, channel=channel, clicks=clicks)
            for campaign, channel in enumerate(clicks_by_channel)
            for week, clicks in enumerate(clicks_by_channel[channel], -5)
        ]
        assert answer(
            "normalised_focus", channel_feed=feed, brand_channels=self.CHANNELS
        ) == [("acorn", "email", 50.0, approx(10), approx(10), approx(4))]

    def test_channel_contribution(self, answer):
        feed = [pull(conversions=30, spend="45.00"), pull(week=-2, conversions=5)]
        feed.append(pull(2, channel="display", conversions=10))
        assert answer("channel_contribution", channel_feed=feed) == [
            ("acorn", "display", 10, None, 10, 25.0, None, None, None),
            ("acorn", "email", 30, 5, 25, 75.0, 100.0, Decimal("45.00"), 1.5),
        ]

    def test_quarterly_performance(self, answer):
        feed = [
            pull(week=-4, conversions=1, spend="5.00"),
            pull(conversions=3, spend="-1.00"),
        ]
        feed.append(pull(2, channel="display"))
        columns = (
            "channel",
            "period",
            "days",
            "campaigns",
            "conversions",
            "cost_per_conversion",
        )
        assert answer("quarterly_performance", *columns, channel_feed=feed)[:5] == [
            ("(all)", "2026-04", 1, 1, 1, 5.0),
            ("(all)", "2026-05", 1, 2, 3, approx(-1 / 3)),
            ("(all)", "2026-Q2", 2, 2, 4, 1.0),
            ("display", "2026-05", 1, 1, None, None),
            ("display", "2026-Q2", 1, 1, None, None),
        ]

    def test_restated_weeks(self, answer):
        feed = [pull(week=week, clicks=5) for week in (-4, -2, -1)]
        feed += [
            pull(week=week, clicks=clicks, pulled_at=LATE_TIMESTAMP)
            for week, clicks in enumerate([5, 6, None, 7], -4)
        ]
        assert [
            row[2:]
            for row in answer(
                "restated_weeks", channel_feed=feed, brand_channels=self.CHANNELS
            )
        ] == [
            (-3, None, 6.0, "arrived_late"),
            (-2, 5.0, None, "withdrawn"),
            (-1, 5.0, 7.0, "restated"),
        ]

    def test_reconcile_exports_with_feed(self, answer):
        files = [make_upload("date,campaign,clicks,spend,opens\n2026-05-19,a,4,2.50,1")]
        feed = [pull(clicks=4, spend="3", sends=9)]
        assert [
            row[3:]
            for row in answer(
                "reconcile_exports_with_feed", export_files=files, channel_feed=feed
            )
        ] == [
            ("clicks", 4, 4, 0, "match"),
            ("opens", 1, None, None, "export_only"),
            ("sends", None, 9, None, "feed_only"),
            ("spend", Decimal("2.5"), 3, Decimal("-0.5"), "differs"),
        ]

    def test_combine_channel_sources(self, answer):
        files = [
            make_upload(
                "date,campaign,clicks\n2026-05-19,a,4\n2026-05-20,a,1\n2026-05-20,a,2\n2026-05-20,b,3"
            )
        ]
        feed = [pull(), *[pull(day=2, clicks=-1, spend="1.50")] * 2]
        columns = ("report_date", "source", "in_both", "campaigns", "clicks", "spend")
        assert answer(
            "combine_channel_sources", *columns, export_files=files, channel_feed=feed
        ) == [
            (date(2026, 5, 19), "feed", True, 1, None, None),
            (date(2026, 5, 20), "export", False, 2, 5, None),
            (date(2026, 5, 21), "feed", False, 1, -1, Decimal("1.50")),
        ]

    def test_publish_brand_pages(self, answer):
        files = [
            make_upload("date,campaign,clicks\n2026-05-18,a,2400\n2026-05-25,a,1200"),
            make_upload(
                "date,campaign,clicks\n2026-05-25,a,1",
                2,
                uploaded_at=at("2026-05-26T08:01"),
            ),
        ]
        tables = {"export_files": files, "brand_channels": self.CHANNELS}
        tables["brands"] = [{"brand": "acorn", "brand_name": "Acorn"}]
        no_data_row, declining_row = (
            row[2:] for row in answer("publish_brand_pages", **tables)
        )
        shared_fields = (
            "email is the one to watch (-50% clicks)",
            at("2026-05-26T08:00"),
            date(2026, 6, 2),
        )
        assert no_data_row == (
            "Acorn",
            *[None] * 6,
            "grey",
            None,
            "No data this week",
            False,
            None,
            True,
            *shared_fields,
        )
        assert declining_row[:9] == (
            "Acorn",
            1200.0,
            "1,200",
            "clicks",
            -50.0,
            "down",
            "▼",
            "red",
            "Underperforming",
        )
        assert declining_row[9:] == (
            None,
            True,
            date(2026, 5, 25),
            False,
            *shared_fields,
        )

    def test_refresh_shared_folder(self, answer):
        uploads = [
            ("12T06", "04-01", 7),
            ("19T06", "05-18", 100),
            ("20T06", "05-18", 1),
            ("26T06", "05-25", 50),
        ]
        files = [
            make_upload(
                f"date,campaign,clicks\n2026-{report_day},a,{clicks}",
                file_id,
                uploaded_at=at(f"2026-05-{upload_time}:00"),
            )
            for file_id, (upload_time, report_day, clicks) in enumerate(uploads)
        ]
        columns = ("refresh_date", "value", "prior_value", "status", "data_as_of")
        assert answer(
            "refresh_shared_folder",
            *columns,
            export_files=files,
            brand_channels=[expected()],
        ) == [
            (date(2026, 5, 12), None, None, None, date(2026, 4, 1)),
            (date(2026, 5, 19), 100.0, None, None, date(2026, 5, 18)),
            (REFRESH_DATE, 50.0, 100.0, "Underperforming", date(2026, 5, 25)),
        ]


class TestWeatherImpact:
    TABLES = {
        "hourly_readings": [
            make_reading_on_day(0, precipitation_mm=0.25, weather_code=61)
        ]
        * 2
        + [make_reading_on_day(1), make_reading_on_day(2)],
        "channel_feed": [
            pull(day=0, city="Aldmoor", clicks=60, conversions=6, spend="9.00"),
            pull(day=1, city="Aldmoor", clicks=10, conversions=3, spend="4.00"),
            pull(day=2, city="Aldmoor", clicks=30, conversions=5),
            pull(2, city="aldmoor", clicks=1, conversions=1),
        ],
    }

    def test_weather_campaign_effect(self, answer):
        assert answer("weather_campaign_effect", **self.TABLES) == [
            ("acorn", 1, 2, 6.0, 4.0, 50.0, 9.0, 4.0)
        ]

    def test_enrich_campaign_weather(self, answer):
        assert [
            row[-5:] for row in answer("enrich_campaign_weather", **self.TABLES)
        ] == [
            (6, 1, 15.0, 0.3, 1),
            (3, 1, 15.0, 0.0, 0),
            (5, 1, 15.0, 0.0, 0),
            (1, 0, None, None, None),
        ]

    def test_performance_by_condition(self, answer):
        assert answer("performance_by_condition", **self.TABLES) == [
            ("unknown", "email", "Overcast", 2, 1, 40, 8, Decimal("4.00"), 20.0),
            ("unknown", "email", "Slight rain", 1, 1, 60, 6, Decimal("9.00"), 10.0),
        ]

    def test_weather_lag_correlation(self, answer):
        readings = [
            make_reading_on_day(day, precipitation_mm=float(day == 0))
            for day in range(8)
        ]
        feed = [
            pull(day=day, city="Aldmoor", conversions=5 * (day == 1))
            for day in range(8)
        ]
        assert answer(
            "weather_lag_correlation", channel_feed=feed, hourly_readings=readings
        ) == [
            ("acorn", "Aldmoor", 0, 8, approx(-1 / 7)),
            ("acorn", "Aldmoor", 1, 7, approx(1)),
        ]

    def test_conversion_weather_model(self, answer):
        readings = [
            make_reading_on_day(
                day, precipitation_mm=float(day % 2), temperature_c=float(day)
            )
            for day in range(10)
        ]
        feed = [
            pull(
                baseline,
                day=day,
                city="Aldmoor",
                conversions=baseline + 7 * (day % 2) + 2 * day,
            )
            for baseline in (10, 500)
            for day in range(10)
        ]
        assert answer(
            "conversion_weather_model", channel_feed=feed, hourly_readings=readings
        ) == [("acorn", 20, 2, approx(7), approx(2))]


@pytest.mark.usefixtures("many_tasks")
class TestConstantSeries:
    """Constant series must be detected even when merging partial aggregates gives a slightly non-zero variance."""

    CITY_DAYS = [(city, day) for city in range(1, 61) for day in range(40)]

    @pytest.fixture
    def figures(self, spark):
        rows = [
            pull(
                city,
                day=day,
                brand=str(city),
                city=str(city),
                conversions=(day * day + city) % 17,
            )
            for city, day in self.CITY_DAYS
        ]
        return table(spark, "channel_feed", rows)

    def test_constant_rain_gives_null_correlation(self, spark, figures):
        rows = [
            make_reading_on_day(day, city=str(city), precipitation_mm=city / 10)
            for city, day in self.CITY_DAYS
        ]
        correlations_df = compute_rain_lag_correlation(
            figures, table(spark, "hourly_readings", rows)
        )
        assert values(correlations_df, "correlation") == [None] * 240

    def test_constant_temperature_gives_null_coefficients(self, spark, figures):
        rows = [
            make_reading_on_day(
                day,
                city=str(city),
                temperature_c=10 + city / 10,
                precipitation_mm=float(day % 3),
            )
            for city, day in self.CITY_DAYS
        ]
        coefficients_df = fit_conversion_model(
            figures, table(spark, "hourly_readings", rows)
        )
        assert (
            values(coefficients_df, "rain_effect", "warmth_effect")
            == [(None, None)] * 60
        )

    @pytest.mark.parametrize("wind", [0.1, 7.3, 12.9, 31.7, 44.4, 58.1])
    def test_constant_wind_gives_null_prediction(self, spark, wind):
        rows = [
            make_reading_on_day(
                i,
                temperature_c=i % 31.0,
                humidity_pct=i % 97.0,
                windspeed_kmh=wind,
                feels_like_c=feels_like,
            )
            for i, feels_like in enumerate([None, *map(math.sin, range(776))])
        ]
        predictions_df = impute_feels_like(table(spark, "hourly_readings", rows))
        assert values(predictions_df, "predicted_c", "training_rows") == [(None, 776)]
