"""Daily campaign metrics from the marketing platforms, and aggregations that need no primary metric.

Throughout the marketing operators, ``metrics_df`` has one row per campaign and day, as returned by
``latest_pulls`` and ``load_uploaded_metrics``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    dayofmonth,
    explode,
    format_string,
    inline,
    lit,
    percentile_approx,
    quarter,
    struct,
    substring,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from skyledger.functions.clock import in_last_weeks, slot_bitmask
from skyledger.functions.metrics import RATIO_METRICS, percent, safe_divide
from skyledger.operators.ranking import greatest_row, top_n_per_group
from skyledger.schemas import MEASURES, MONEY_TOTAL

BRAND_CHANNEL_KEY = ("brand", "channel")
CAMPAIGN_DAY_KEY = ("campaign_id", "report_date")
ALL_CHANNELS = "(all)"

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def latest_pulls(feed_df: DataFrame) -> DataFrame:
    """Keep the latest pull per campaign and day. Each pull restates the full day, so earlier values are not merged."""
    return greatest_row(feed_df, CAMPAIGN_DAY_KEY, ["pulled_at"])


def with_sector(df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """Add the brand's ``sector``, defaulting to 'unknown' if it is null or the brand is not listed."""
    return df.join(brands_df.select("brand", "sector"), "brand", "left").fillna(
        {"sector": "unknown"}
    )


def channel_contribution(metrics_df: DataFrame, refresh_date: date) -> DataFrame:
    """Compute each channel's share of its brand's conversions this week and last, and its cost per conversion."""
    is_current_week = in_last_weeks(col("report_date"), refresh_date, 1)
    conversions = col("conversions")
    prior_conversions = col("prior_conversions")
    channel_totals_df = (
        metrics_df.filter(in_last_weeks(col("report_date"), refresh_date, 2))
        .groupBy(*BRAND_CHANNEL_KEY)
        .agg(
            F.sum(when(is_current_week, conversions)).alias("conversions"),
            F.sum(when(~is_current_week, conversions)).alias("prior_conversions"),
            F.sum(when(is_current_week, col("spend"))).alias("spend"),
        )
        .filter(conversions.isNotNull() | prior_conversions.isNotNull())
    )
    brand_window = Window.partitionBy("brand")
    return channel_totals_df.select(
        *BRAND_CHANNEL_KEY,
        conversions,
        prior_conversions,
        (zeroifnull(conversions) - zeroifnull(prior_conversions)).alias("change"),
        percent(conversions, F.sum(conversions).over(brand_window)).alias("share_pct"),
        percent(prior_conversions, F.sum(prior_conversions).over(brand_window)).alias(
            "prior_share_pct"
        ),
        "spend",
        safe_divide(col("spend"), conversions).alias("cost_per_conversion"),
    )


def quarterly_performance(metrics_df: DataFrame) -> DataFrame:
    """Compute monthly and quarterly totals per brand and channel, with brand-level rollups under '(all)'.

    Rows are pre-aggregated by campaign and month before being exploded into their four groups. Days
    are encoded as bitmasks, so only campaigns need a distinct count.
    """
    month = col("month")
    measure_sums = [F.sum(name).alias(name) for name in MEASURES]
    periods = array(
        substring(month.cast("string"), 1, 7),
        format_string("%04d-Q%d", year(month), quarter(month)),
    )

    def count_days(month_of_quarter: int) -> Column:
        return bit_count(
            bit_or(
                when(F.month(month) % 3 == month_of_quarter, col("day_mask")).otherwise(
                    0
                )
            )
        )

    return (
        metrics_df.groupBy(
            *BRAND_CHANNEL_KEY,
            "campaign_id",
            trunc("report_date", "month").alias("month"),
        )
        .agg(slot_bitmask(dayofmonth("report_date")).alias("day_mask"), *measure_sums)
        .withColumn(
            "channel", explode(array_distinct(array("channel", lit(ALL_CHANNELS))))
        )
        .withColumn("period", explode(periods))
        .groupBy(*BRAND_CHANNEL_KEY, "period")
        .agg(
            sum(map(count_days, range(3))).alias("days"),
            count_distinct("campaign_id").alias("campaigns"),
            *measure_sums,
        )
        .withColumn("spend", col("spend").cast(MONEY_TOTAL))
        .withColumn(
            "cost_per_conversion", safe_divide(col("spend"), col("conversions"))
        )
    )


def compute_channel_benchmarks(
    metrics_df: DataFrame, brands_df: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Approximate the daily ratio metrics' quartiles per sector and channel, within ``relative_error`` in rank."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            when(
                col(denominator) > 0,
                col(numerator).cast("double") * scale / col(denominator),
            ).alias("value"),
        )
        for metric, (numerator, denominator, scale) in RATIO_METRICS.items()
    ]
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    return (
        with_sector(metrics_df, brands_df)
        .select("sector", "channel", inline(array(*metric_structs)))
        .filter(col("value").isNotNull())
        .groupBy("sector", "channel", "metric")
        .agg(
            count("*").alias("value_count"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def spot_check_sample(
    metrics_df: DataFrame, refresh_date: date, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` of this week's rows per brand and channel for manual checks against the platforms.

    Rows are selected by a hash of their key, so the sample is deterministic for a given seed.
    """
    week_df = metrics_df.filter(in_last_weeks(col("report_date"), refresh_date, 1))
    sample_df = top_n_per_group(
        week_df,
        BRAND_CHANNEL_KEY,
        [xxhash64(lit(seed), *CAMPAIGN_DAY_KEY), *CAMPAIGN_DAY_KEY],
        sample_size,
    )
    counts_df = week_df.groupBy(*BRAND_CHANNEL_KEY).agg(count("*").alias("candidates"))
    return sample_df.join(counts_df, list(BRAND_CHANNEL_KEY)).select(
        *CAMPAIGN_DAY_KEY, *BRAND_CHANNEL_KEY, *MEASURES, "candidates"
    )
