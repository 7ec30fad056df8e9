"""Queries that ingest and validate campaign metrics from CSV uploads and the platform feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.clock import utc_datetime
from skyledger.jobs.figures import FeedStore, UploadStore, combine_sources
from skyledger.operators.marketing import exports, feed
from skyledger.plans.defaults import REFRESH_DATE
from skyledger.plans.marketing_inputs import load_feed_metrics
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.scratch import new_scratch_path


def read_channel_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of all uploads into a common schema of string columns."""
    return exports.read_exports(read_table(spark, data_dir, "export_files")).drop(
        "uploaded_at", "line"
    )


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store all uploaded rows, returning the typed valid rows and the quarantined rows with errors."""
    validated = _parse_and_validate(read_table(spark, data_dir, "export_files"))
    store = UploadStore(spark, new_scratch_path(spark, "uploads"))
    store.file_lines(validated)
    stored = store.lines.read().unionByName(
        store.quarantine.read(), allowMissingColumns=True
    )
    return stored.select(*validated.columns).drop("uploaded_at", "line")


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload against the expected path and columns, and report any violations."""
    return exports.audit_headers(read_table(spark, data_dir, "export_files"))


def merge_export_uploads(
    spark: SparkSession, data_dir: str, new_from: date = REFRESH_DATE
) -> DataFrame:
    """Merge uploads in two batches, split at ``new_from``, and return the campaign-day table."""
    files = read_table(spark, data_dir, "export_files")
    store = UploadStore(spark, new_scratch_path(spark, "uploads"))
    is_new = col("uploaded_at") >= utc_datetime(new_from)
    store.merge(_parse_and_validate(files.filter(~is_new)))
    store.merge(_parse_and_validate(files.filter(is_new)))
    return store.campaign_days.read().drop("uploaded_at")


def upsert_channel_feed(
    spark: SparkSession,
    data_dir: str,
    new_from: date = REFRESH_DATE - timedelta(weeks=1),
) -> DataFrame:
    """Upsert feed pulls in two batches, split at ``new_from``, and return the table of latest metrics."""
    pulls = read_table(spark, data_dir, "channel_feed")
    store = FeedStore(spark, new_scratch_path(spark, "feed"))
    is_new = col("pulled_at") >= utc_datetime(new_from)
    store.merge(pulls.filter(~is_new))
    store.merge(pulls.filter(is_new))
    return store.latest.read()


def reconcile_exports_with_feed(
    spark: SparkSession, data_dir: str, refresh_date: date = REFRESH_DATE
) -> DataFrame:
    """Reconcile uploaded metrics with the platform feed for the two weeks covered by the scorecard."""
    uploaded = exports.load_uploaded_metrics(
        read_table(spark, data_dir, "export_files")
    )
    return exports.reconcile_uploads_with_feed(
        uploaded, load_feed_metrics(spark, data_dir), refresh_date
    )


def combine_channel_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily channel metrics into one table, preferring the platform feed and falling back to uploads."""
    return combine_sources(
        *read_tables(spark, data_dir, "channel_feed", "export_files"),
        new_scratch_path(spark, "sources")
    )


def spot_check_sample(
    spark: SparkSession,
    data_dir: str,
    refresh_date: date = REFRESH_DATE,
    size: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample the current week's campaign days per brand and channel for manual verification."""
    return feed.spot_check_sample(
        load_feed_metrics(spark, data_dir), refresh_date, size, seed
    )


def _parse_and_validate(files: DataFrame) -> DataFrame:
    return exports.validate_exports(exports.read_exports(files))
