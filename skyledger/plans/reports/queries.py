"""Standard reports over the stored hourly history, without deduplication."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.weather import hourly, reports
from skyledger.plans.defaults import TODAY
from skyledger.sources.inputs import read_table


def daily_summary(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Aggregate daily temperature and rainfall per city, starting one week before ``today``."""
    return reports.daily_summary(read_table(spark, data_dir, "hourly_readings"), today)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual and feels-like temperature by city and hour of day."""
    return reports.diurnal_profile(read_table(spark, data_dir, "hourly_readings"))


def wind_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of hours across wind categories for each city."""
    return reports.wind_distribution(read_table(spark, data_dir, "hourly_readings"))


def rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every city-day with measurable rainfall."""
    return reports.rainy_days(read_table(spark, data_dir, "hourly_readings"))


def wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten city-days by rainfall."""
    return reports.wettest_days(read_table(spark, data_dir, "hourly_readings"))


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours by city and weather condition."""
    return reports.condition_frequency(read_table(spark, data_dir, "hourly_readings"))


def derive_hourly_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly history with derived columns added."""
    return hourly.with_derived_fields(read_table(spark, data_dir, "hourly_readings"))
