"""Brand page content: channel cards, focus highlights, alerts, and data completeness and freshness checks.

``comparison_df`` is the output of ``compare_weeks``, with one row per expected channel. Missing data is
always reported explicitly. It is never replaced with zero or with an older week's value.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lit,
    printf,
    sort_array,
    struct,
    weekday,
    when,
    zeroifnull,
)

from skyledger.functions.clock import in_last_weeks, slot_bitmask
from skyledger.functions.lookup import map_lookup
from skyledger.functions.metrics import (
    NO_DATA,
    ON_TRACK_PCT,
    UNDERPERFORMING_PCT,
    to_improvement_pct,
    round_for_comparison,
    has_any_measure,
    classify_status,
)
from skyledger.operators.marketing.feed import BRAND_CHANNEL_KEY
from skyledger.operators.marketing.weekly import compare_weeks

ALERT_DROP_PCT = 10.0

# Card display settings for each metric and direction.
METRIC_LABELS = {
    "ctr": "Click-through rate",
    "open_rate": "Open rate",
    "cpc": "Cost per click",
    "spend": "Spend this week",
    "impressions": "Impressions",
    "sessions": "Sessions from organic",
}
METRIC_FORMATS = {
    "ctr": "%.1f%%",
    "open_rate": "%.1f%%",
    "cpc": "%,.2f",
    "spend": "%,.2f",
}
STATUS_ARROWS = {"up": "▲", "down": "▼", "flat": "●"}
STATUS_COLOURS = {"up": "green", "down": "red", "flat": "amber"}


def channel_cards(comparison_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one card per expected channel. ``direction`` reflects improvement, so a rising cost points down."""
    value = col("value")
    metric = col("metric")
    direction = col("direction")
    improvement = round_for_comparison(
        to_improvement_pct(col("wow_pct"), col("lower_is_better"))
    )
    direction_expr = (
        when(improvement > 0, "up")
        .when(improvement < UNDERPERFORMING_PCT, "down")
        .when(improvement.isNotNull(), "flat")
    )
    value_text = printf(
        coalesce(map_lookup(metric, METRIC_FORMATS), lit("%,.0f")), value
    )
    return comparison_df.withColumn("direction", direction_expr).select(
        *BRAND_CHANNEL_KEY,
        value,
        when(value.isNotNull(), value_text).alias("value_text"),
        when(
            value.isNotNull(), coalesce(map_lookup(metric, METRIC_LABELS), metric)
        ).alias("label"),
        "wow_pct",
        direction,
        map_lookup(direction, STATUS_ARROWS).alias("arrow"),
        coalesce(map_lookup(direction, STATUS_COLOURS), lit("grey")).alias("colour"),
        "status",
        when(value.isNull(), NO_DATA).alias("note"),
        *extra_cols,
    )


def build_focus_highlight(comparison_df: DataFrame) -> DataFrame:
    """Return each brand's channel with the largest absolute change, along with a summary sentence."""
    change = round_for_comparison(col("wow_pct"))
    template = when(change < 0, "%s is the one to watch (-%.0f%% %s)").otherwise(
        "%s is your standout this week (+%.0f%% %s)"
    )
    return (
        comparison_df.groupBy("brand")
        .agg(_biggest_mover().alias("focus"))
        .filter(col("focus").isNotNull())
        .select("brand", "focus.channel", "focus.metric", "focus.wow_pct")
        .withColumn(
            "sentence", printf(template, "channel", F.round(F.abs(change)), "metric")
        )
    )


def compute_custom_threshold_status(
    comparison_df: DataFrame, brands_df: DataFrame
) -> DataFrame:
    """Classify status using per-brand thresholds, treating a decrease in a cost metric as an improvement."""
    return (
        comparison_df.join(brands_df, "brand", "left")
        .select(
            *BRAND_CHANNEL_KEY,
            to_improvement_pct(col("wow_pct"), col("lower_is_better")).alias(
                "gain_pct"
            ),
            coalesce("upper_pct", lit(ON_TRACK_PCT)).alias("upper_pct"),
            coalesce("lower_pct", lit(UNDERPERFORMING_PCT)).alias("lower_pct"),
        )
        .withColumn(
            "status",
            classify_status(col("gain_pct"), col("upper_pct"), col("lower_pct")),
        )
    )


def drop_alerts(
    changes_df: DataFrame, brands_df: DataFrame, default_pct: float = ALERT_DROP_PCT
) -> DataFrame:
    """Return the rows whose ``wow_pct`` shows a decrease of more than their brand's ``threshold_pct``."""
    return (
        changes_df.join(brands_df.select("brand", "alert_drop_pct"), "brand", "left")
        .withColumn("threshold_pct", coalesce("alert_drop_pct", lit(default_pct)))
        .filter(round_for_comparison(col("wow_pct")) < -col("threshold_pct"))
        .drop("alert_drop_pct")
    )


def missing_channels(
    metrics_df: DataFrame, channels_df: DataFrame, refresh_date: date
) -> DataFrame:
    """Return every channel that is expected or reported this week, with its number of days with data."""
    reported_df = (
        metrics_df.filter(
            in_last_weeks(col("report_date"), refresh_date, 1) & has_any_measure()
        )
        .groupBy(*BRAND_CHANNEL_KEY)
        .agg(bit_count(slot_bitmask(weekday("report_date"))).alias("days"))
    )
    days = col("days")
    return (
        channels_df.select(*BRAND_CHANNEL_KEY, lit(True).alias("listed"))
        .join(reported_df, list(BRAND_CHANNEL_KEY), "full")
        .select(
            *BRAND_CHANNEL_KEY,
            col("listed").isNotNull().alias("expected"),
            zeroifnull(days).alias("days_with_data"),
            days.isNotNull().alias("has_data"),
            when(days.isNull(), NO_DATA).alias("note"),
        )
    )


def data_freshness(
    metrics_df: DataFrame, channels_df: DataFrame, refresh_date: date
) -> DataFrame:
    """Report freshness per expected channel. A channel is stale unless it has data for the day before the refresh."""
    latest_df = (
        metrics_df.filter((col("report_date") < refresh_date) & has_any_measure())
        .groupBy(*BRAND_CHANNEL_KEY)
        .agg(
            F.max("report_date").alias("data_as_of"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
    )
    days_behind = datediff(lit(refresh_date - timedelta(days=1)), "data_as_of")
    return channels_df.join(latest_df, list(BRAND_CHANNEL_KEY), "left").select(
        *BRAND_CHANNEL_KEY,
        "data_as_of",
        "last_pulled_at",
        days_behind.alias("days_behind"),
        lit(refresh_date + timedelta(weeks=1)).alias("next_refresh"),
        coalesce(days_behind > 0, lit(True)).alias("is_stale"),
    )


def scorecard(
    metrics_df: DataFrame, channels_df: DataFrame, refresh_date: date
) -> DataFrame:
    """Build the weekly scorecard per expected channel: change, status, focus flag, freshness and missing-data note."""
    comparison_df = compare_weeks(
        metrics_df, channels_df, refresh_date, F.max("report_date").alias("data_as_of")
    )
    focus = _biggest_mover().over(Window.partitionBy("brand"))
    return comparison_df.select(
        *BRAND_CHANNEL_KEY,
        "metric",
        "value",
        "prior_value",
        "wow_pct",
        "status",
        focus["channel"].eqNullSafe(col("channel")).alias("is_focus"),
        "data_as_of",
        when(col("value").isNull(), NO_DATA).alias("note"),
    )


def build_brand_pages(
    metrics_df: DataFrame,
    channels_df: DataFrame,
    brands_df: DataFrame,
    refresh_date: date,
) -> DataFrame:
    """Build one record per brand with its status counts, channels without data, focus channel and freshness."""
    data_as_of = F.max(when(has_any_measure(), col("report_date"))).alias("data_as_of")
    count_exprs = {
        "channels": count("*"),
        "on_track": count_if(col("status") == "On track"),
        "watch": count_if(col("status") == "Watch"),
        "underperforming": count_if(col("status") == "Underperforming"),
    }
    pages_df = (
        compare_weeks(metrics_df, channels_df, refresh_date, data_as_of)
        .groupBy("brand")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            collect_list(when(col("value").isNull(), col("channel"))).alias("silent"),
            _biggest_mover().alias("focus"),
            F.max("data_as_of").alias("data_as_of"),
        )
    )
    return brands_df.join(pages_df, "brand", "left").select(
        "brand",
        "brand_name",
        *(zeroifnull(name).alias(name) for name in count_exprs),
        sort_array(coalesce("silent", array())).alias("no_data_channels"),
        col("focus.channel").alias("focus_channel"),
        col("focus.wow_pct").alias("focus_wow_pct"),
        "data_as_of",
    )


def build_page_cards(
    scorecard_df: DataFrame,
    channels_df: DataFrame,
    brands_df: DataFrame,
    refresh_date: date,
    refreshed_at: datetime,
) -> DataFrame:
    """Build page cards from the output of ``scorecard``, each with its alert flag, brand name and focus sentence."""
    comparison_df = scorecard_df.join(
        channels_df.select(*BRAND_CHANNEL_KEY, "lower_is_better"),
        list(BRAND_CHANNEL_KEY),
    )
    return (
        channel_cards(comparison_df, "data_as_of")
        .join(
            drop_alerts(scorecard_df, brands_df).select(
                *BRAND_CHANNEL_KEY, "threshold_pct"
            ),
            list(BRAND_CHANNEL_KEY),
            "left",
        )
        .join(
            build_focus_highlight(scorecard_df).select(
                "brand", col("sentence").alias("focus_sentence")
            ),
            "brand",
            "left",
        )
        .join(brands_df.select("brand", "brand_name"), "brand", "left")
        .withColumns(
            {
                "alert": col("threshold_pct").isNotNull(),
                "is_stale": ~col("data_as_of").eqNullSafe(
                    refresh_date - timedelta(days=1)
                ),
                "last_refreshed_at": lit(refreshed_at),
                "next_refresh": lit(refresh_date + timedelta(weeks=1)),
            }
        )
        .drop("threshold_pct")
    )


def filter_by_brand(df: DataFrame, brand: str) -> DataFrame:
    """Filter any result to a single brand. For stored results, the predicate is pushed down to the file scan."""
    return df.filter(col("brand") == brand)


def _biggest_mover() -> Column:
    """Aggregate to the row with the largest absolute change, breaking ties by channel; null if all changes are null."""
    change = col("wow_pct")
    candidate = struct(
        (-F.abs(round_for_comparison(change))).alias("order"),
        "channel",
        "metric",
        change,
    )
    return F.min(when(change.isNotNull(), candidate))
