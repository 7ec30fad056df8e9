"""Change attribution, anomaly scoring, baselines and forecasts for channel metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    signum,
    sort_array,
    stddev_samp,
    transform,
    when,
    zeroifnull,
)

from skyledger.functions.clock import in_last_weeks, week_index
from skyledger.functions.exact import exact_mean
from skyledger.functions.metrics import (
    merge_measure_totals,
    round_for_comparison,
    sum_measures,
    metric_denominator,
    metric_numerator,
    metric_value,
)
from skyledger.operators.marketing.feed import BRAND_CHANNEL_KEY
from skyledger.operators.marketing.weekly import (
    aggregate_metric_by_period,
    channel_week_window,
)
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.shaping import join_skewed_aggregate

# Scales a median absolute deviation to the standard deviation of normally distributed data.
_MAD_TO_SIGMA = 1.4826
# Enough iterations to narrow an interval to double precision.
_BISECTION_ITERATIONS = 52
# Candidate weights on last week's value for the forecast's grid search.
_RECENCY_WEIGHTS = [step / 10 for step in range(11)]


def campaign_movers(
    metrics_df: DataFrame, channels_df: DataFrame, refresh_date: date, limit: int = 3
) -> DataFrame:
    """Return the campaigns that contributed most to each channel's week-over-week change.

    A campaign's share of a weekly value is its own numerator over the channel's total denominator, so
    the contributions of all campaigns sum to the channel's change, even for ratio metrics.
    """
    campaign_totals_df = (
        metrics_df.filter(in_last_weeks(col("report_date"), refresh_date, 2))
        .withColumn("week", week_index("report_date", refresh_date))
        .groupBy(*BRAND_CHANNEL_KEY, "campaign_id")
        .agg(
            sum_measures("week = -1").alias("own_latest"),
            sum_measures("week = -2").alias("own_prior"),
        )
    )
    denominators_df = (
        campaign_totals_df.groupBy(*BRAND_CHANNEL_KEY)
        .agg(
            merge_measure_totals("own_latest").alias("latest"),
            merge_measure_totals("own_prior").alias("prior"),
        )
        .join(channels_df, list(BRAND_CHANNEL_KEY))
        .filter(metric_value("latest").isNotNull() & metric_value("prior").isNotNull())
        .select(
            *BRAND_CHANNEL_KEY,
            "metric",
            metric_denominator("latest").alias("latest"),
            metric_denominator("prior").alias("prior"),
        )
    )
    latest_share, prior_share = (
        zeroifnull(metric_numerator(f"own_{week}")) / col(week)
        for week in ("latest", "prior")
    )
    contributions_df = join_skewed_aggregate(
        campaign_totals_df, denominators_df, BRAND_CHANNEL_KEY
    ).select(
        *BRAND_CHANNEL_KEY,
        "campaign_id",
        "metric",
        (latest_share - prior_share).alias("contribution"),
    )
    return top_n_per_group(
        contributions_df,
        BRAND_CHANNEL_KEY,
        [F.abs(round_for_comparison(col("contribution"))).desc(), "campaign_id"],
        limit,
    )


def normalised_focus(changes_df: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Return each brand's channel whose change this week has the largest absolute z-score against its own history."""
    change = col("wow_pct")
    historical_change = when(col("week") < -1, change)
    scored_df = (
        changes_df.groupBy(*BRAND_CHANNEL_KEY)
        .agg(
            F.max(when(col("week") == -1, change)).alias("wow_pct"),
            avg(historical_change).alias("usual_pct"),
            stddev_samp(historical_change).alias("spread_pct"),
            count(historical_change).alias("weeks"),
        )
        .filter(
            change.isNotNull()
            & (col("weeks") >= min_weeks)
            & (col("spread_pct") > 1e-6)
        )
        .withColumn("z", (change - col("usual_pct")) / col("spread_pct"))
    )
    return top_n_per_group(
        scored_df,
        ["brand"],
        [F.abs(round_for_comparison(col("z"))).desc(), "channel"],
        1,
    ).drop("weeks", "place")


def compute_robust_baseline(
    metrics_df: DataFrame,
    channels_df: DataFrame,
    cutoff_date: date,
    min_days: int = 7,
    clip_sigmas: float = 1.5,
) -> DataFrame:
    """Compute an outlier-resistant daily baseline for each channel using the Huber location estimator.

    Metrics are first aggregated to one value per day, so each collected array is bounded by the number of days.
    """
    daily_df = aggregate_metric_by_period(
        metrics_df.filter(col("report_date") < cutoff_date),
        channels_df,
        col("report_date"),
    )
    values = col("values")
    median = col("median")
    spread = col("spread")
    return (
        daily_df.groupBy(*BRAND_CHANNEL_KEY)
        .agg(sort_array(collect_list("value")).alias("values"))
        .withColumn("days", array_size(values))
        .filter(col("days") >= min_days)
        .withColumn("median", _median_of_sorted(values))
        .withColumn(
            "deviations",
            sort_array(transform(values, lambda value: F.abs(value - median))),
        )
        .withColumn("spread", _MAD_TO_SIGMA * _median_of_sorted(col("deviations")))
        .select(
            *BRAND_CHANNEL_KEY,
            "days",
            median,
            spread,
            _huber_location(values, median, clip_sigmas * spread).alias("baseline"),
        )
    )


def forecast_metric(weekly_df: DataFrame) -> DataFrame:
    """Forecast each channel's metric for this week from the three preceding weeks.

    The forecast is a weighted average of last week's value and the three-week median. The weight is
    fitted per metric by grid search over all earlier weeks of all channels.
    """
    week_window = channel_week_window()
    trailing_values = array(
        lag("value", 2).over(week_window), lag("value").over(week_window), "value"
    )
    features_df = (
        weekly_df.filter(col("value").isNotNull())
        .select(
            *BRAND_CHANNEL_KEY,
            "metric",
            "week",
            "value",
            sort_array(trailing_values)[1].alias("median"),
            (lag("week", 2).over(week_window) == col("week") - 2).alias("unbroken"),
            when(
                lead("week").over(week_window) == col("week") + 1,
                lead("value").over(week_window),
            ).alias("actual"),
        )
        .filter("unbroken")
    )
    weight = coalesce("weight", lit(1.0))
    actual = col("actual")
    forecast = weight * col("value") + (1 - weight) * col("median")
    errors_df = (
        features_df.filter((col("week") < -2) & (actual > 0))
        .withColumn("weight", explode(lit(_RECENCY_WEIGHTS)))
        .groupBy("metric", "weight")
        .agg(
            exact_mean(F.abs(forecast - actual) / (F.abs(forecast) + actual)).alias(
                "error"
            )
        )
    )
    # Safe to broadcast: only the ten known metrics have values, so this has at most ten rows.
    best_weights_df = top_n_per_group(
        errors_df, ["metric"], ["error", desc("weight")], 1
    )
    return (
        features_df.filter(col("week") == -2)
        .join(broadcast(best_weights_df), "metric", "left")
        .select(*BRAND_CHANNEL_KEY, "metric", actual, forecast.alias("forecast"))
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    size = array_size(sorted_values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _huber_location(values: Column, median: Column, threshold: Column) -> Column:
    """Return the estimate that equals the mean of the values after clipping them to within ``threshold`` of it.

    The solution is within ``threshold`` of the median, and the sign of the summed clipped residuals gives its
    direction. Bisection therefore finds it in a fixed number of steps, whereas iterative averaging can be slow.
    """

    def bisection_step(estimate: Column, iteration: Column) -> Column:
        residual_sum = aggregate(
            values,
            lit(0.0),
            lambda acc, value: acc
            + least(greatest(value - estimate, -threshold), threshold),
        )
        return estimate + signum(residual_sum) * threshold / F.pow(2, iteration)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), median, bisection_step
    )
