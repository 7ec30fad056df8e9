"""Weekly values and week-over-week changes of each expected channel's primary metric.

Weeks are indexed backwards from the refresh date: week -1 is the seven days before it. Metrics are
always aggregated before being joined to the channel list, so large brands do not skew the join and
each channel's window partition has one row per week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    bit_count,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    weekday,
    when,
)

from skyledger.functions.clock import (
    utc_timestamp_at_hour,
    in_last_weeks,
    slot_bitmask,
    utc_datetime,
    week_index,
    week_start,
)
from skyledger.functions.metrics import (
    round_for_comparison,
    sum_measures,
    metric_value,
    percent_change,
    classify_status,
)
from skyledger.operators.marketing.feed import (
    CAMPAIGN_DAY_KEY,
    BRAND_CHANNEL_KEY,
    latest_pulls,
)
from skyledger.operators.ranking import dense_rank_descending
from skyledger.schemas import MEASURES

# The UTC hour at which a weekly refresh runs.
REFRESH_HOUR = 8


def channel_week_window() -> WindowSpec:
    """Return a per-channel window ordered by week. Range frames count calendar weeks, including those with no row."""
    return Window.partitionBy(*BRAND_CHANNEL_KEY).orderBy("week")


def aggregate_metric_by_period(
    metrics_df: DataFrame, channels_df: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each expected channel's metric ``value``, plus any ``extra_aggs``, for every period that has rows."""
    return (
        metrics_df.groupBy(*BRAND_CHANNEL_KEY, period)
        .agg(sum_measures().alias("totals"), *extra_aggs)
        .join(channels_df.select(*BRAND_CHANNEL_KEY, "metric"), list(BRAND_CHANNEL_KEY))
        .withColumn("value", metric_value("totals"))
        .drop("totals")
    )


def compute_weekly_values(
    metrics_df: DataFrame,
    channels_df: DataFrame,
    refresh_date: date,
    *extra_aggs: Column
) -> DataFrame:
    """Apply ``aggregate_metric_by_period`` to the weeks before the refresh date."""
    history_df = metrics_df.filter(col("report_date") < refresh_date)
    return aggregate_metric_by_period(
        history_df,
        channels_df,
        week_index("report_date", refresh_date).alias("week"),
        *extra_aggs,
    )


def compute_weekly_metrics(
    metrics_df: DataFrame, channels_df: DataFrame, refresh_date: date
) -> DataFrame:
    """Compute weekly values with each week's start date and reporting day count. Partial weeks are not scaled up."""
    day_count = bit_count(slot_bitmask(weekday("report_date"))).alias("days")
    return compute_weekly_values(
        metrics_df, channels_df, refresh_date, day_count
    ).select(
        *BRAND_CHANNEL_KEY,
        "week",
        week_start(col("week"), refresh_date).alias("week_start"),
        "metric",
        "value",
        "days",
    )


def with_week_over_week(weekly_df: DataFrame) -> DataFrame:
    """Add ``prior_value``, ``wow_pct`` and ``status``. A missing prior week is never filled from an older one."""
    week_window = channel_week_window()
    prior_value = when(
        lag("week").over(week_window) == col("week") - 1, lag("value").over(week_window)
    )
    return _with_change_and_status(weekly_df.withColumn("prior_value", prior_value))


def compare_weeks(
    metrics_df: DataFrame,
    channels_df: DataFrame,
    refresh_date: date,
    *extra_aggs: Column
) -> DataFrame:
    """Compare this week with last week for every expected channel, including channels without data.

    Only those two weeks are read unless ``extra_aggs`` are given, which cover all days before the refresh date.
    """
    report_date = col("report_date")
    totals_df = (
        metrics_df.filter(
            report_date < refresh_date
            if extra_aggs
            else in_last_weeks(report_date, refresh_date, 2)
        )
        .withColumn("week", week_index(report_date, refresh_date))
        .groupBy(*BRAND_CHANNEL_KEY)
        .agg(
            sum_measures("week = -1").alias("latest"),
            sum_measures("week = -2").alias("prior"),
            *extra_aggs,
        )
    )
    value_cols = {"value": metric_value("latest"), "prior_value": metric_value("prior")}
    return _with_change_and_status(
        channels_df.join(totals_df, list(BRAND_CHANNEL_KEY), "left")
        .withColumns(value_cols)
        .drop("latest", "prior")
    )


def build_snapshot(
    feed_df: DataFrame, channels_df: DataFrame, refresh_date: date
) -> DataFrame:
    """Build a point-in-time snapshot of a refresh, using only the pulls that had arrived by then."""
    as_of_df = feed_df.filter(
        col("pulled_at") <= utc_datetime(refresh_date, REFRESH_HOUR)
    )
    return compare_weeks(latest_pulls(as_of_df), channels_df, refresh_date).select(
        lit(refresh_date).alias("refresh_date"),
        *BRAND_CHANNEL_KEY,
        "value",
        "prior_value",
        "wow_pct",
        "status",
    )


def restated_weeks(
    feed_df: DataFrame, channels_df: DataFrame, refresh_date: date
) -> DataFrame:
    """Find weekly values changed by late-arriving or restated pulls after the refresh that first published them."""
    week = week_index("report_date", refresh_date)
    is_on_time = col("pulled_at") <= utc_timestamp_at_hour(
        week_start(week + 1, refresh_date), REFRESH_HOUR
    )
    pull = struct("pulled_at", *BRAND_CHANNEL_KEY, *MEASURES)
    pull_versions = create_map(
        lit(True), F.max(when(is_on_time, pull)), lit(False), F.max(pull)
    )
    shown_value = col("shown_value")
    current_value = col("current_value")
    change_type = (
        when(shown_value.isNull(), "arrived_late")
        .when(current_value.isNull(), "withdrawn")
        .otherwise("restated")
    )
    return (
        feed_df.filter(col("report_date") < refresh_date)
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(pull_versions.alias("views"))
        .select(week.alias("week"), explode("views").alias("as_shown", "pull"))
        .filter(col("pull").isNotNull())
        .select("week", "as_shown", "pull.*")
        .groupBy(*BRAND_CHANNEL_KEY, "week")
        .agg(
            sum_measures("as_shown").alias("shown"),
            sum_measures("NOT as_shown").alias("now"),
        )
        .join(channels_df, list(BRAND_CHANNEL_KEY))
        .select(
            *BRAND_CHANNEL_KEY,
            "week",
            metric_value("shown").alias("shown_value"),
            metric_value("now").alias("current_value"),
        )
        .filter(
            ~round_for_comparison(shown_value).eqNullSafe(
                round_for_comparison(current_value)
            )
        )
        .withColumn("kind", change_type)
    )


def channel_health(
    weekly_df: DataFrame, lookback_weeks: int = 4, tolerance_pct: float = 10
) -> DataFrame:
    """Classify each weekly value as 'above', 'at' or 'below' the mean of the preceding ``lookback_weeks`` weeks."""
    trailing_window = channel_week_window().rangeBetween(-lookback_weeks, -1)
    gap_pct = round_for_comparison(col("gap_pct"))
    health = (
        when(gap_pct > tolerance_pct, "above")
        .when(gap_pct < -tolerance_pct, "below")
        .when(gap_pct.isNotNull(), "at")
    )
    return (
        weekly_df.filter(col("value").isNotNull())
        .select(
            *BRAND_CHANNEL_KEY,
            "week",
            "value",
            avg("value").over(trailing_window).alias("baseline"),
            count("value").over(trailing_window).cast("int").alias("baseline_weeks"),
        )
        .withColumn("gap_pct", percent_change(col("value"), col("baseline")))
        .withColumn("health", health)
    )


def compute_weekly_trend(
    metrics_df: DataFrame,
    channels_df: DataFrame,
    refresh_date: date,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Collect each expected channel's last ``lookback_weeks`` values, oldest first, with nulls for missing weeks."""
    recent_df = metrics_df.filter(
        in_last_weeks(col("report_date"), refresh_date, lookback_weeks)
    )
    value_by_week = map_from_entries(collect_list(struct("week", "value")))
    values_df = (
        compute_weekly_values(recent_df, channels_df, refresh_date)
        .groupBy(*BRAND_CHANNEL_KEY)
        .agg(value_by_week.alias("by_week"))
    )
    trend = array(
        *(try_element_at("by_week", lit(week)) for week in range(-lookback_weeks, 0))
    )
    return (
        channels_df.join(values_df, list(BRAND_CHANNEL_KEY), "left")
        .select(*BRAND_CHANNEL_KEY, "metric", trend.alias("trend"))
        .withColumn("weeks_with_data", array_size(array_compact("trend")))
    )


def brand_comparison(changes_df: DataFrame) -> DataFrame:
    """Rank brands by week-over-week change within each channel, metric and week."""
    scored_df = changes_df.filter(col("wow_pct").isNotNull()).withColumn(
        "score", round_for_comparison(col("wow_pct"))
    )
    return dense_rank_descending(
        scored_df, ["channel", "metric", "week"], "score"
    ).select(
        *BRAND_CHANNEL_KEY,
        "week",
        "metric",
        "wow_pct",
        col("rank").cast("int").alias("brand_rank"),
        col("group_size").alias("peers"),
    )


def _with_change_and_status(df: DataFrame) -> DataFrame:
    changes_df = df.withColumn(
        "wow_pct", percent_change(col("value"), col("prior_value"))
    )
    return changes_df.withColumn("status", classify_status(col("wow_pct")))
