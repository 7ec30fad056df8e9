"""Queries that relate campaign performance to the weather in each campaign's target city."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.layouts import week_partitioned_table
from skyledger.operators.marketing import weather_impact
from skyledger.plans.marketing_inputs import load_feed_metrics
from skyledger.sources.inputs import read_table
from skyledger.sources.scratch import new_scratch_path


def enrich_campaign_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each campaign day with that day's weather, write the result to a table and read it back."""
    enriched = weather_impact.enrich_campaign_days(
        *_load_metrics_and_readings(spark, data_dir)
    )
    table = week_partitioned_table(
        spark,
        new_scratch_path(spark, "enriched"),
        enriched.schema,
        "report_date",
        "brand",
    )
    table.overwrite(enriched)
    return table.read()


def weather_campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's conversion performance on rainy and dry days."""
    return weather_impact.rain_effect(*_load_metrics_and_readings(spark, data_dir))


def performance_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion performance by sector, channel and weather condition."""
    return weather_impact.performance_by_condition(
        *_load_metrics_and_readings(spark, data_dir),
        read_table(spark, data_dir, "brands")
    )


def weather_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day and lagged correlations between rainfall and conversions per brand and city."""
    return weather_impact.compute_rain_lag_correlation(
        *_load_metrics_and_readings(spark, data_dir)
    )


def conversion_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain and temperature on each brand's conversions."""
    return weather_impact.fit_conversion_model(
        *_load_metrics_and_readings(spark, data_dir)
    )


def _load_metrics_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_feed_metrics(spark, data_dir), read_table(
        spark, data_dir, "hourly_readings"
    )
