"""Weekly channel scorecard queries. The current week is the seven days before ``refresh_date``."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.functions.clock import utc_datetime
from skyledger.jobs.publishing import PublicationStore, read_refresh
from skyledger.operators.marketing import scorecard, weekly
from skyledger.plans.defaults import REFRESH_DATE
from skyledger.plans.marketing_inputs import (
    load_weekly_values,
    load_metrics_and_channels,
    load_week_over_week,
)
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.scratch import new_scratch_path
from skyledger.sources.upload_folder import get_uploads_as_of


def weekly_channel_metrics(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Compute the primary metric by brand, channel and week."""
    return weekly.compute_weekly_metrics(
        *load_metrics_and_channels(spark, data_dir), refresh_date
    )


def wow_status(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Compute the week-over-week change and resulting status for each week."""
    return weekly.with_week_over_week(load_weekly_values(spark, data_dir, refresh_date))


def focus_highlight(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Build a one-sentence summary of each brand's channel with the largest change this week."""
    return scorecard.build_focus_highlight(
        load_week_over_week(spark, data_dir, refresh_date)
    )


def channel_cards(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Build the dashboard card for each expected channel."""
    return scorecard.channel_cards(load_week_over_week(spark, data_dir, refresh_date))


def custom_threshold_status(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Compute the current week's status using brand-specific thresholds."""
    return scorecard.compute_custom_threshold_status(
        load_week_over_week(spark, data_dir, refresh_date),
        read_table(spark, data_dir, "brands"),
    )


def missing_channels(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Compare the expected channels with those that reported in the current week."""
    return scorecard.missing_channels(
        *load_metrics_and_channels(spark, data_dir), refresh_date
    )


def data_freshness(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Report data freshness and the next scheduled refresh for each expected channel."""
    return scorecard.data_freshness(
        *load_metrics_and_channels(spark, data_dir), refresh_date
    )


def restated_weeks(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Return the weekly values that have been restated since they were first reported."""
    return weekly.restated_weeks(
        *read_tables(spark, data_dir, "channel_feed", "brand_channels"), refresh_date
    )


def snapshot_history(
    spark: SparkSession,
    data_dir: str,
    refresh_date: date = REFRESH_DATE,
    weeks: int = 4,
) -> DataFrame:
    """Store and return point-in-time snapshots of the last ``weeks`` refreshes."""
    store = PublicationStore(spark, new_scratch_path(spark, "published"))
    refresh_dates = [refresh_date - timedelta(weeks=offset) for offset in range(weeks)]
    store.store_snapshots(
        *read_tables(spark, data_dir, "channel_feed", "brand_channels"), refresh_dates
    )
    return store.snapshots.read()


def drop_alerts(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Publish and return alerts for channels whose drop this week exceeds the brand's threshold."""
    store = PublicationStore(spark, new_scratch_path(spark, "published"))
    store.publish_alerts(
        *load_metrics_and_channels(spark, data_dir),
        read_table(spark, data_dir, "brands"),
        refresh_date
    )
    return read_refresh(store.alerts, refresh_date)


def brand_dashboard(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Publish and return the dashboard page record for each brand."""
    store = PublicationStore(spark, new_scratch_path(spark, "published"))
    store.publish_pages(
        *load_metrics_and_channels(spark, data_dir),
        read_table(spark, data_dir, "brands"),
        refresh_date
    )
    return read_refresh(store.pages, refresh_date)


def refresh_scorecard(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Write the weekly scorecards from the CSV uploads, one directory per brand, and read them back."""
    store = PublicationStore(
        spark, new_scratch_path(spark, "published"), folder_per_brand=True
    )
    store.refresh_scorecards(
        *read_tables(spark, data_dir, "export_files", "brand_channels"), refresh_date
    )
    return store.read_scorecards(refresh_date)


def publish_brand_pages(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Publish each brand's full page from the CSV uploads in one refresh and return one row per card."""
    store = PublicationStore(spark, new_scratch_path(spark, "published"))
    tables = read_tables(spark, data_dir, "export_files", "brand_channels", "brands")
    store.refresh(*tables, utc_datetime(refresh_date, weekly.REFRESH_HOUR))
    return read_refresh(store.cards, refresh_date)


def refresh_shared_folder(
    spark: SparkSession,
    data_dir: str,
    refresh_date: date = REFRESH_DATE,
    weeks: int = 3,
) -> DataFrame:
    """Replay weekly refreshes on the uploads as of each refresh and return the scorecards. The last one runs twice."""
    uploads, channels = read_tables(spark, data_dir, "export_files", "brand_channels")
    store = PublicationStore(spark, new_scratch_path(spark, "published"))
    refresh_dates = [
        refresh_date - timedelta(weeks=offset) for offset in reversed(range(weeks))
    ]
    for day in (*refresh_dates, refresh_date):
        store.refresh_scorecards(
            get_uploads_as_of(uploads, utc_datetime(day, weekly.REFRESH_HOUR)),
            channels,
            day,
        )
    results = (
        store.read_scorecards(day).select(lit(day).alias("refresh_date"), "*")
        for day in refresh_dates
    )
    return reduce(DataFrame.union, results)
