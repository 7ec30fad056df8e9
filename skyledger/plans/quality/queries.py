"""Data quality checks on the hourly history and the city registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.weather import history, places, quality
from skyledger.plans.defaults import TODAY
from skyledger.sources.inputs import read_table, read_tables


def load_check(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Count the rows loaded each day and flag days with no rows."""
    return quality.load_check(read_table(spark, data_dir, "hourly_readings"), today)


def approx_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct city-hours in each load and the resulting growth of the history."""
    return quality.estimate_load_coverage(
        read_table(spark, data_dir, "hourly_readings")
    )


def hourly_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and out-of-range measurements in each daily load."""
    return quality.profile_data_quality(read_table(spark, data_dir, "hourly_readings"))


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from reruns inflate each city's row count and total rainfall."""
    return history.duplicate_inflation(read_table(spark, data_dir, "hourly_readings"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each hourly reading with the date range in which it was current."""
    return history.revision_history(read_table(spark, data_dir, "hourly_readings"))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of stored forecasts by city and lead time in days."""
    return history.forecast_error_by_lead(
        read_table(spark, data_dir, "hourly_readings")
    )


def validate_city_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the coordinates of each registered city."""
    return places.validate_registry(read_table(spark, data_dir, "city_registry"))


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each city's readings come from near its registered coordinates."""
    return places.coordinate_drift(
        *read_tables(spark, data_dir, "hourly_readings", "city_registry")
    )


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registry entries that are close enough to share a single fetch."""
    return places.cluster_fetch_areas(read_table(spark, data_dir, "city_registry"))
