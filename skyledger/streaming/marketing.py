"""Streaming jobs that maintain marketing tables from uploads and platform pulls.

Week indexes are relative to a refresh date that is fixed for a job's root directory. Restarting with a
different date is rejected, because it would change the meaning of the stored week indexes.
"""

from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.functions.clock import week_index
from skyledger.jobs.figures import BucketedPulls, UploadStore
from skyledger.jobs.layouts import (
    with_bucketing,
    week_partitioned_table,
    week_partition,
)
from skyledger.jobs.upkeep import DailyRollup
from skyledger.operators.marketing import exports
from skyledger.operators.marketing.feed import BRAND_CHANNEL_KEY
from skyledger.operators.marketing.scorecard import drop_alerts
from skyledger.operators.marketing.weather_impact import (
    brand_city_days,
    with_daily_weather,
)
from skyledger.operators.marketing.weekly import (
    compute_weekly_values,
    with_week_over_week,
)
from skyledger.schemas import (
    BIGINT,
    BRAND_AND_CHANNEL,
    DATE,
    DOUBLE,
    INT,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources.files import Location
from skyledger.sources.scratch import cached
from skyledger.sources.tables import ParquetTable, get_matching_bucket_partitions
from skyledger.streaming.runner import (
    DEFAULT_BUCKETS,
    StreamJob,
    TwoStreamJob,
    start_stream_job,
)

WEEKLY_UPLOADS_SCHEMA = build_schema(
    BRAND_AND_CHANNEL,
    week=INT,
    metric=STRING,
    value=DOUBLE,
    lines=BIGINT,
    last_uploaded_at=TIMESTAMP,
)
OPEN_ALERTS_SCHEMA = build_schema(
    BRAND_AND_CHANNEL, week=INT, wow_pct=DOUBLE, threshold_pct=DOUBLE
)
CAMPAIGN_WEATHER_SCHEMA = build_schema(
    brand=STRING,
    city=STRING,
    report_date=DATE,
    conversions=BIGINT,
    spend=MONEY_TOTAL,
    weather_hours=BIGINT,
    rainy_hours=BIGINT,
)


def refresh_from_uploads(
    uploads: DataFrame,
    channels: DataFrame,
    refresh_date: date,
    root: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Update weekly metrics as CSV uploads arrive, writing rejected lines to ``root/quarantine``."""
    spark = uploads.sparkSession
    Location(spark, root).pin("refresh_date", refresh_date)
    upload_store = UploadStore(spark, root, buckets)
    metrics_table = with_bucketing(
        ParquetTable(
            spark,
            f"{root}/weeks",
            WEEKLY_UPLOADS_SCHEMA,
            "week",
            sort_by=BRAND_CHANNEL_KEY,
        ),
        "brand",
        buckets,
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            exports.validate_exports(exports.read_exports(batch_df))
        ) as validated_df:
            affected_partitions = upload_store.merge(validated_df)
            weeks = _collect_reporting_weeks(
                exports.get_valid_lines(validated_df), refresh_date
            )
        provenance_aggs = count("*").alias("lines"), F.max("uploaded_at").alias(
            "last_uploaded_at"
        )
        daily_metrics_df = _read_weeks(
            upload_store.campaign_days, affected_partitions, weeks, refresh_date
        )
        metrics_table.overwrite(
            compute_weekly_values(
                daily_metrics_df, channels, refresh_date, *provenance_aggs
            )
        )

    return start_stream_job(uploads, root, every, process_batch, metrics_table.read)


def track_drop_alerts(
    feed: DataFrame,
    channels: DataFrame,
    brands: DataFrame,
    refresh_date: date,
    root: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Maintain open week-over-week drop alerts, retracting any that later pulls invalidate."""
    spark = feed.sparkSession
    Location(spark, root).pin("refresh_date", refresh_date)
    pull_store = BucketedPulls(spark, f"{root}/figures", "brand", buckets)
    alerts_table = with_bucketing(
        ParquetTable(
            spark,
            f"{root}/alerts",
            OPEN_ALERTS_SCHEMA,
            "week",
            sort_by=BRAND_CHANNEL_KEY,
        ),
        "brand",
        buckets,
    )

    def process_batch(batch_df: DataFrame) -> None:
        affected_partitions = pull_store.merge(batch_df)
        weeks = _collect_reporting_weeks(batch_df, refresh_date)
        # Each week is the baseline for the next, so re-evaluate the following week too.
        affected_weeks = weeks | {week + 1 for week in weeks if week < -1}
        daily_metrics_df = _read_weeks(
            pull_store,
            affected_partitions,
            affected_weeks | {week - 1 for week in affected_weeks},
            refresh_date,
        )
        wow_df = with_week_over_week(
            compute_weekly_values(daily_metrics_df, channels, refresh_date)
        )
        alerts_table.overwrite(
            drop_alerts(wow_df.filter(col("week").isin(affected_weeks)), brands),
            get_matching_bucket_partitions(affected_partitions, affected_weeks),
        )

    return start_stream_job(feed, root, every, process_batch, alerts_table.read)


def join_campaigns_with_weather(
    feed: DataFrame,
    readings: DataFrame,
    root: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> TwoStreamJob:
    """Join each brand's daily results per city with that day's weather, regardless of which side arrives first.

    A stream-stream join cannot retract a row when either side is updated. Each side is therefore stored by
    week and city, and the affected buckets are joined again. Each side has its own query because Spark does
    not push filters down into a micro-batch: in a shared query, every scan of one side would read both.
    """
    spark = feed.sparkSession
    pull_store = BucketedPulls(spark, f"{root}/figures", "city", buckets)
    weather_rollup = DailyRollup(spark, f"{root}/weather", buckets)
    joined_table = with_bucketing(
        week_partitioned_table(
            spark, f"{root}/joined", CAMPAIGN_WEATHER_SCHEMA, "report_date", "brand"
        ),
        "city",
        buckets,
    )
    write_lock = Lock()

    def process_batch(
        merge_batch: Callable[[DataFrame], set[str]], batch_df: DataFrame
    ) -> None:
        with write_lock:
            # Both sides write this table, so its bucket count check keeps them consistent.
            joined_table.recover()
            affected_partitions = merge_batch(batch_df)
            if affected_partitions and not (
                pull_store.table.is_new() or weather_rollup.days.is_new()
            ):
                daily_weather_df = weather_rollup.days.read(
                    affected_partitions
                ).withColumnRenamed("hours", "weather_hours")
                joined_table.overwrite(
                    with_daily_weather(
                        brand_city_days(pull_store.read(affected_partitions)),
                        daily_weather_df,
                    ),
                    affected_partitions,
                )

    pulls_job = start_stream_job(
        feed,
        f"{root}/pulls",
        every,
        partial(process_batch, pull_store.merge),
        joined_table.read,
    )
    try:
        readings_job = start_stream_job(
            readings,
            f"{root}/readings",
            every,
            partial(process_batch, weather_rollup.apply),
            joined_table.read,
        )
    except BaseException:
        pulls_job.stop()
        raise
    return TwoStreamJob(pulls_job.query, joined_table.read, readings_job.query)


def _collect_reporting_weeks(
    daily_metrics_df: DataFrame, refresh_date: date
) -> set[int]:
    """Return the distinct reporting week indexes of rows dated before the refresh date."""
    weeks_df = daily_metrics_df.filter(col("report_date") < refresh_date).select(
        week_index("report_date", refresh_date)
    )
    return {week for (week,) in weeks_df.distinct().collect()}


def _read_weeks(
    table: ParquetTable | BucketedPulls,
    affected_partitions: Collection[str],
    weeks: Collection[int],
    refresh_date: date,
) -> DataFrame:
    """Read the given reporting weeks from the affected buckets of a table partitioned by calendar week."""
    days = [
        refresh_date + timedelta(weeks=week, days=day)
        for week in weeks
        for day in range(7)
    ]
    daily_metrics_df = table.read(
        get_matching_bucket_partitions(
            affected_partitions, set(map(week_partition, days))
        )
    )
    return daily_metrics_df.filter(
        week_index("report_date", refresh_date).isin(list(weeks))
    )
