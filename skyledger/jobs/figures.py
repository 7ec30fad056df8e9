"""Storage for campaign metrics from CSV uploads and platform pulls.

Batches may arrive out of order or be replayed. Incremental counters would not be idempotent, so
counts are derived from a deduplicated log of lines or pulls.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DataType

from skyledger.functions.clock import in_last_weeks, utc_day
from skyledger.jobs.layouts import (
    with_bucketing,
    week_partitioned_table,
    week_partition,
)
from skyledger.operators.marketing import exports
from skyledger.operators.marketing.exports import LINE_KEY
from skyledger.operators.marketing.feed import (
    CAMPAIGN_DAY_KEY,
    BRAND_CHANNEL_KEY,
    latest_pulls,
)
from skyledger.operators.ranking import greatest_row
from skyledger.schemas import (
    BIGINT,
    BOOLEAN,
    BRAND_AND_CHANNEL,
    CHANNEL_FEED,
    DATE,
    MEASURE_FIELDS,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources.platforms import PlatformClient, parse_feed_rows
from skyledger.sources.scratch import cached, checkpointed
from skyledger.sources.tables import ParquetTable, get_partition_periods

_LINEAGE_FIELDS = build_schema(file_id=BIGINT, line_no=INT, uploaded_at=TIMESTAMP)
EXPORT_LINES = build_schema(
    build_schema(BRAND_AND_CHANNEL, campaign=STRING, report_date=DATE, city=STRING),
    MEASURE_FIELDS,
    _LINEAGE_FIELDS,
)
REJECTED_LINES = build_schema(
    BRAND_AND_CHANNEL, _LINEAGE_FIELDS, line=STRING, error=STRING
)
UPLOAD_LOG = build_schema(file_id=BIGINT, file_path=STRING, uploaded_at=TIMESTAMP)
PULL_LOG = build_schema(campaign_id=BIGINT, report_date=DATE, pulled_at=TIMESTAMP)


def line_quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of rejected CSV lines, each with its file, line number, raw text and rejection reason."""
    return week_partitioned_table(
        spark, path, REJECTED_LINES, utc_day("uploaded_at"), *LINE_KEY
    )


def feed_table(
    spark: SparkSession, path: str, **extra_columns: DataType
) -> ParquetTable:
    """Return a table with the channel feed schema followed by any extra columns."""
    return week_partitioned_table(
        spark,
        path,
        build_schema(CHANNEL_FEED, **extra_columns),
        "report_date",
        "report_date",
        *BRAND_CHANNEL_KEY,
    )


def combine_sources(feed: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """Write daily channel metrics to ``root/combined`` and return them. The feed takes precedence over uploads.

    Rejected upload lines are written to ``root/quarantine``.
    """
    spark = feed.sparkSession
    store = UploadStore(spark, root)
    store.take_in(uploads)
    daily_metrics = exports.combine_with_feed(
        exports.get_latest_lines(store.lines.read()), latest_pulls(feed)
    )
    combined_table = week_partitioned_table(
        spark,
        f"{root}/combined",
        daily_metrics.schema,
        "report_date",
        *BRAND_CHANNEL_KEY,
    )
    combined_table.overwrite(daily_metrics)
    return combined_table.read()


def fetch_platform_reports(
    requests: DataFrame, client: PlatformClient, root: str
) -> DataFrame:
    """Fetch platform reports, append the new pulls to ``root/feed`` and return the full feed.

    Reports that fail, cannot be parsed or have no endpoint go to ``root/quarantine`` without affecting the others.
    """
    spark = requests.sparkSession
    reports = checkpointed(client.fetch(requests))
    failed_reports = reports.filter(col("reason").isNotNull()).drop("campaigns")
    week_partitioned_table(
        spark, f"{root}/quarantine", failed_reports.schema, "report_date"
    ).append(failed_reports)
    feed = feed_table(spark, f"{root}/feed")
    feed.append(parse_feed_rows(reports))
    return feed.read()


class UploadStore:
    """Stores all valid and rejected upload lines, plus the latest line for each campaign and day."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.lines, self.campaign_days = (
            with_bucketing(
                week_partitioned_table(
                    spark, f"{root}/{name}", schema, "report_date", *BRAND_CHANNEL_KEY
                ),
                "brand",
                buckets,
            )
            for name, schema in (
                ("lines", EXPORT_LINES),
                ("campaign_days", build_schema(EXPORT_LINES, versions=BIGINT)),
            )
        )
        self.quarantine = line_quarantine_table(spark, f"{root}/quarantine")
        self.files = week_partitioned_table(
            spark, f"{root}/files", UPLOAD_LOG, utc_day("uploaded_at"), "file_id"
        )

    def take_in(self, uploads: DataFrame) -> None:
        """Parse and store the uploads not yet ingested. A file is logged only after its lines are written."""
        with cached(
            uploads.join(self.files.read(), "file_id", "left_anti")
        ) as new_uploads:
            if not new_uploads.isEmpty():
                self.file_lines(
                    exports.validate_exports(exports.read_exports(new_uploads))
                )
                self.files.append(new_uploads.select(*UPLOAD_LOG.names))

    def scorecard_figures(self, refresh_date: date) -> DataFrame:
        """Return the latest lines for the two weeks before a refresh, plus each channel's last earlier report date."""
        recent_dates = [
            refresh_date - timedelta(days=days_ago) for days_ago in range(1, 15)
        ]
        recent_lines = self.lines.read(set(map(week_partition, recent_dates)))
        latest_lines = exports.get_latest_lines(
            recent_lines.filter(in_last_weeks(col("report_date"), refresh_date, 2))
        )
        older_lines = self.lines.read().filter(col("report_date") < min(recent_dates))
        last_report_dates = older_lines.groupBy(*BRAND_CHANNEL_KEY).agg(
            F.max("report_date").alias("report_date")
        )
        return latest_lines.unionByName(last_report_dates, allowMissingColumns=True)

    def file_lines(self, validated_lines: DataFrame) -> set[str]:
        """Store the valid lines from ``validate_exports``, quarantine the rest, and return the affected partitions."""
        with cached(validated_lines):
            self.quarantine.append_missing(
                exports.get_rejected_lines(validated_lines), LINE_KEY
            )
            return self.lines.append_missing(
                exports.get_valid_lines(validated_lines), LINE_KEY
            )

    def merge(self, validated_lines: DataFrame) -> set[str]:
        """Store the lines, upsert the campaign days in the affected partitions, and return those partitions."""
        affected_partitions = self.file_lines(validated_lines)
        self.campaign_days.overwrite(
            exports.get_latest_lines(self.lines.read(affected_partitions))
        )
        return affected_partitions


class BucketedPulls:
    """Stores the latest pull for each campaign and day, bucketed by the downstream grouping key.

    A restatement can change that key. The replaced row then stays in its bucket as a ``superseded`` tombstone,
    so that a batch replayed after an interruption still finds every bucket it affects.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int):
        self.table = with_bucketing(
            feed_table(spark, path, superseded=BOOLEAN), key, buckets
        )
        self._row_key = (*CAMPAIGN_DAY_KEY, key)

    def merge(self, feed: DataFrame) -> set[str]:
        """Upsert a batch and return the affected partitions. Only keys are read from other partitions in its weeks."""
        self.table.recover()
        weeks = (
            ()
            if self.table.is_new()
            else get_partition_periods(self.table.partitions_of(feed))
        )
        restated = self.table.read(weeks).join(
            feed, list(CAMPAIGN_DAY_KEY), "left_semi"
        )
        is_older = col("pulled_at") < F.max("pulled_at").over(
            Window.partitionBy(*CAMPAIGN_DAY_KEY)
        )

        def upsert_pulls(existing: DataFrame) -> DataFrame:
            pulls = existing.unionByName(feed.withColumn("superseded", lit(False)))
            # Apply the window with fewer partition keys first, so that the second window reuses its shuffle.
            flagged_pulls = pulls.withColumn("superseded", col("superseded") | is_older)
            return greatest_row(flagged_pulls, self._row_key, ["pulled_at"])

        return self.table.merge(
            feed.select(*self._row_key).union(restated.select(*self._row_key)),
            upsert_pulls,
        )

    def read(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, excluding superseded rows."""
        return self.table.read(partitions).filter(~col("superseded")).drop("superseded")


class FeedStore:
    """Stores the latest metrics for each campaign and day, with the first pull time and the pull count."""

    def __init__(self, spark: SparkSession, root: str):
        self.pulls = week_partitioned_table(
            spark, f"{root}/pulls", PULL_LOG, "report_date", *CAMPAIGN_DAY_KEY
        )
        self.latest = feed_table(
            spark, f"{root}/latest", first_pulled_at=TIMESTAMP, pulls=BIGINT
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert a batch of pulls."""
        weeks = self.pulls.append_missing(
            feed.select(*PULL_LOG.names).distinct(), PULL_LOG.names
        )
        pull_stats = (
            self.pulls.read(weeks)
            .groupBy(*CAMPAIGN_DAY_KEY)
            .agg(F.min("pulled_at").alias("first_pulled_at"), count("*").alias("pulls"))
        )

        def upsert_pulls(existing: DataFrame) -> DataFrame:
            return latest_pulls(
                existing.select(*CHANNEL_FEED.names).unionByName(feed)
            ).join(pull_stats, list(CAMPAIGN_DAY_KEY))

        self.latest.rewrite(weeks, upsert_pulls)
