"""Queries that run a streaming job over all available input files and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.defaults import REFRESH_DATE, STREAM_BUCKETS
from skyledger.sources.inputs import read_table, read_tables, stream_table
from skyledger.sources.scratch import new_scratch_path
from skyledger.streaming import fetches, marketing, weather


def stream_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hourly rows of each valid response as it arrives."""
    responses = stream_table(spark, data_dir, "weather_responses")
    return weather.ingest_responses(responses, new_scratch_path(spark, "stream")).wait()


def stream_dedupe_hourly(
    spark: SparkSession, data_dir: str, buckets: int = STREAM_BUCKETS
) -> DataFrame:
    """Deduplicate readings by city and hour as overlapping loads arrive."""
    readings = stream_table(spark, data_dir, "hourly_readings")
    return weather.dedupe_readings(
        readings, new_scratch_path(spark, "stream"), buckets=buckets
    ).wait()


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, buckets: int = STREAM_BUCKETS
) -> DataFrame:
    """Track the latest observed weather for each city."""
    readings = stream_table(spark, data_dir, "hourly_readings")
    return weather.track_latest_conditions(
        readings, new_scratch_path(spark, "stream"), buckets=buckets
    ).wait()


def stream_daily_weather(
    spark: SparkSession, data_dir: str, buckets: int = STREAM_BUCKETS
) -> DataFrame:
    """Aggregate daily temperature and rainfall per city, updating as readings are revised."""
    readings = stream_table(spark, data_dir, "hourly_readings")
    return (
        weather.summarise_days(
            readings, new_scratch_path(spark, "stream"), buckets=buckets
        )
        .wait()
        .drop("last_run_date")
    )


def stream_fetch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch errors per ten-minute window and flag windows with any error."""
    responses = stream_table(spark, data_dir, "weather_responses")
    return fetches.watch_error_rates(
        responses, new_scratch_path(spark, "stream")
    ).wait()


def stream_fetch_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weather service outages, with one row per burst of failures."""
    responses = stream_table(spark, data_dir, "weather_responses")
    return fetches.track_incidents(responses, new_scratch_path(spark, "stream")).wait()


def stream_export_refresh(
    spark: SparkSession,
    data_dir: str,
    refresh_date: date = REFRESH_DATE,
    buckets: int = STREAM_BUCKETS,
) -> DataFrame:
    """Refresh the weekly channel metrics as uploads arrive."""
    uploads = stream_table(spark, data_dir, "export_files")
    channels = read_table(spark, data_dir, "brand_channels")
    root = new_scratch_path(spark, "stream")
    return marketing.refresh_from_uploads(
        uploads, channels, refresh_date, root, buckets=buckets
    ).wait()


def stream_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    refresh_date: date = REFRESH_DATE,
    buckets: int = STREAM_BUCKETS,
) -> DataFrame:
    """Return the drop alerts that remain active after all pulls and restatements."""
    feed = stream_table(spark, data_dir, "channel_feed")
    channels, brands = read_tables(spark, data_dir, "brand_channels", "brands")
    root = new_scratch_path(spark, "stream")
    return marketing.track_drop_alerts(
        feed, channels, brands, refresh_date, root, buckets=buckets
    ).wait()


def stream_campaign_weather(
    spark: SparkSession, data_dir: str, buckets: int = STREAM_BUCKETS
) -> DataFrame:
    """Join each brand's daily campaign metrics with the weather by city and date, streaming both inputs."""
    feed = stream_table(spark, data_dir, "channel_feed")
    readings = stream_table(spark, data_dir, "hourly_readings")
    root = new_scratch_path(spark, "stream")
    return marketing.join_campaigns_with_weather(
        feed, readings, root, buckets=buckets
    ).wait()
