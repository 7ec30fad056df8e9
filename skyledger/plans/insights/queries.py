"""Queries for analysis, benchmarking and forecasting of channel performance.

The current week is the seven days before ``refresh_date``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.marketing import advice, feed, insights, weekly
from skyledger.plans.defaults import REFRESH_DATE
from skyledger.plans.marketing_inputs import (
    load_weekly_values,
    load_metrics_and_channels,
    load_feed_metrics,
)
from skyledger.sources.inputs import read_table


def channel_health(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Compare each weekly value of each channel with the preceding four weeks."""
    return weekly.channel_health(load_weekly_values(spark, data_dir, refresh_date))


def four_week_trend(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Return the data points for each channel's four-week sparkline."""
    return weekly.compute_weekly_trend(
        *load_metrics_and_channels(spark, data_dir), refresh_date
    )


def brand_comparison(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Rank each brand's week-over-week change among brands with the same channel and metric."""
    return weekly.brand_comparison(
        weekly.with_week_over_week(load_weekly_values(spark, data_dir, refresh_date))
    )


def normalised_focus(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Return each brand's top mover after normalising changes by each channel's usual volatility."""
    return insights.normalised_focus(
        weekly.with_week_over_week(load_weekly_values(spark, data_dir, refresh_date))
    )


def campaign_movers(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Return the three campaigns that contribute most to each channel's change in the current week."""
    return insights.campaign_movers(
        *load_metrics_and_channels(spark, data_dir), refresh_date
    )


def robust_channel_baseline(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Compute an outlier-robust daily baseline for each channel from data before the current week."""
    return insights.compute_robust_baseline(
        *load_metrics_and_channels(spark, data_dir), refresh_date - timedelta(weeks=1)
    )


def forecast_channel_metric(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Forecast each channel's current-week value from its history and return it alongside the actual value."""
    return insights.forecast_metric(load_weekly_values(spark, data_dir, refresh_date))


def channel_contribution(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Break down each brand's conversions and their cost by channel for the current and previous week."""
    return feed.channel_contribution(load_feed_metrics(spark, data_dir), refresh_date)


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and quarterly totals for each brand, by channel and overall."""
    return feed.quarterly_performance(load_feed_metrics(spark, data_dir))


def approx_channel_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of daily rates and costs per sector and channel."""
    return feed.compute_channel_benchmarks(
        load_feed_metrics(spark, data_dir), read_table(spark, data_dir, "brands")
    )


def focus_recommendations(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Return each brand's recommended actions in priority order, with the reason for each."""
    return advice.build_recommendations(
        *load_metrics_and_channels(spark, data_dir),
        read_table(spark, data_dir, "brands"),
        refresh_date
    )
