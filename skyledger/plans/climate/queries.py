"""Queries for pattern analysis and modelling of the hourly weather history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.weather import models, patterns, places, quality
from skyledger.plans.defaults import HISTORY_COMPLETE_THROUGH
from skyledger.sources.inputs import read_table, read_tables


def wettest_days_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three days by rainfall, after deduplicating the hourly readings."""
    return patterns.wettest_days_per_city(
        read_table(spark, data_dir, "hourly_readings")
    )


def dominant_daily_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant weather condition for each city and day."""
    return patterns.dominant_daily_condition(
        read_table(spark, data_dir, "hourly_readings")
    )


def rolling_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day temperature and rainfall per city and day, with the temperature trend."""
    return patterns.compute_rolling_trend(
        read_table(spark, data_dir, "hourly_readings")
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that are outliers for their city and hour of day."""
    return patterns.temperature_anomalies(
        read_table(spark, data_dir, "hourly_readings")
    )


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive rainy hours into spells, each with its duration and its total and peak rainfall."""
    return patterns.rain_spells(read_table(spark, data_dir, "hourly_readings"))


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly temperature series for each city."""
    return patterns.fill_temperature_gaps(
        read_table(spark, data_dir, "hourly_readings")
    )


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of temperature, wind and rainfall per city."""
    return quality.compute_weather_percentiles(
        read_table(spark, data_dir, "hourly_readings")
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group days of heavy rain into weather events."""
    return places.rain_systems(
        *read_tables(spark, data_dir, "hourly_readings", "city_registry")
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five groups by climate similarity."""
    return models.climate_clusters(read_table(spark, data_dir, "hourly_readings"))


def impute_feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feels-like temperatures."""
    return models.impute_feels_like(read_table(spark, data_dir, "hourly_readings"))


def predict_rain_next_hour(
    spark: SparkSession,
    data_dir: str,
    score_from: date = HISTORY_COMPLETE_THROUGH - timedelta(days=6),
) -> DataFrame:
    """Predict the probability of rain in the next hour from ``score_from`` onwards, alongside the actual outcome."""
    return models.predict_rain_next_hour(
        read_table(spark, data_dir, "hourly_readings"), score_from
    )
