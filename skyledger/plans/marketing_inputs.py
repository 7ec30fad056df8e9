"""Input loaders shared by the marketing queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.marketing.feed import latest_pulls
from skyledger.operators.marketing.weekly import compare_weeks, compute_weekly_values
from skyledger.sources.inputs import read_table


def load_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed metrics, keeping the latest pull for each campaign and day."""
    return latest_pulls(read_table(spark, data_dir, "channel_feed"))


def load_metrics_and_channels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the latest feed metrics and each brand's expected channels."""
    return load_feed_metrics(spark, data_dir), read_table(
        spark, data_dir, "brand_channels"
    )


def load_weekly_values(
    spark: SparkSession, data_dir: str, refresh_date: date
) -> DataFrame:
    """Load each expected channel's metric value for every week in which it reported data."""
    return compute_weekly_values(
        *load_metrics_and_channels(spark, data_dir), refresh_date
    )


def load_week_over_week(
    spark: SparkSession, data_dir: str, refresh_date: date
) -> DataFrame:
    """Load the comparison of each expected channel's latest week with the previous week."""
    return compare_weeks(*load_metrics_and_channels(spark, data_dir), refresh_date)
