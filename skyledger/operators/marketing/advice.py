"""Rule-based recommendations for each brand, simple enough for an analyst to verify by hand."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    desc,
    format_string,
    inline_outer,
    lit,
    row_number,
    struct,
    when,
)

from skyledger.functions.clock import in_last_weeks
from skyledger.functions.metrics import (
    UNDERPERFORMING_PCT,
    to_improvement_pct,
    round_for_comparison,
    safe_divide,
)
from skyledger.operators.marketing.weekly import compare_weeks
from skyledger.schemas import MONEY_TOTAL

# Most urgent first: missing data blocks analysis, and a decline should be investigated before budget is moved.
ACTIONS = ("restore_data", "investigate", "shift_budget", "hold")


def build_recommendations(
    metrics_df: DataFrame,
    channels_df: DataFrame,
    brands_df: DataFrame,
    refresh_date: date,
    weeks: int = 4,
    min_conversions: int = 30,
    cost_ratio: float = 1.25,
    budget_share: float = 0.1,
) -> DataFrame:
    """Return recommended actions for each brand, ranked by ``priority``, with a human-readable ``reason``.

    * ``restore_data``: an expected channel has no value this week.
    * ``investigate``: a channel's week-over-week performance change is below the brand's lower threshold.
    * ``shift_budget``: cost per conversion over the last ``weeks`` exceeds ``cost_ratio`` times that of the brand's
      cheapest active channel with at least ``min_conversions``. Move ``budget_share`` of this week's spend there.
    * ``hold``: none of these applies to any of the brand's channels.
    """
    report_date = col("report_date")
    weekly_df = compare_weeks(
        metrics_df.filter(in_last_weeks(report_date, refresh_date, weeks)),
        channels_df,
        refresh_date,
        F.sum(when(in_last_weeks(report_date, refresh_date, 1), col("spend"))).alias(
            "budget"
        ),
        F.sum("conversions").alias("conversions"),
        safe_divide(F.sum("spend"), F.sum("conversions")).alias("cost"),
    )
    is_active = (col("budget") > 0) & (col("cost") > 0)
    is_eligible = is_active & (col("conversions") >= min_conversions)
    cheapest_channel = F.min(when(is_eligible, struct("cost", "channel"))).over(
        Window.partitionBy("brand")
    )
    improvement_pct = round_for_comparison(
        to_improvement_pct(col("wow_pct"), col("lower_is_better"))
    )
    recommendations = array(
        when(
            col("value").isNull(),
            _build_recommendation(
                "restore_data", "%s has no %s this week", "channel", "metric"
            ),
        ),
        when(
            improvement_pct < coalesce("lower_pct", lit(UNDERPERFORMING_PCT)),
            _build_recommendation(
                "investigate",
                "%s is %.0f%% worse on %s than last week",
                "channel",
                -improvement_pct,
                "metric",
            ),
        ),
        when(
            is_active & (col("cost") > cost_ratio * col("cheapest.cost")),
            _recommend_budget_shift(budget_share),
        ),
    )
    return _rank_recommendations(
        weekly_df.join(brands_df.select("brand", "lower_pct"), "brand", "left")
        .withColumn("cheapest", cheapest_channel)
        .select(
            "brand",
            "channel",
            improvement_pct.alias("gain"),
            inline_outer(array_compact(recommendations)),
        )
    )


def _build_recommendation(
    action: str, reason_template: str, *format_args: Column | str
) -> Column:
    return struct(
        lit(action).alias("action"),
        lit(None).cast("string").alias("to_channel"),
        lit(None).cast(MONEY_TOTAL).alias("amount"),
        format_string(reason_template, *format_args).alias("reason"),
    )


def _recommend_budget_shift(budget_share: float) -> Column:
    reason_template = "a conversion costs %,.2f in %s but %,.2f in %s"
    return (
        _build_recommendation(
            "shift_budget",
            reason_template,
            "cost",
            "channel",
            "cheapest.cost",
            "cheapest.channel",
        )
        .withField("to_channel", col("cheapest.channel"))
        .withField("amount", (col("budget") * budget_share).cast(MONEY_TOTAL))
    )


def _rank_recommendations(recommendations_df: DataFrame) -> DataFrame:
    """Rank recommendations per brand. Rows with no action sort last, so a brand with none keeps one 'hold' row."""
    action = coalesce("action", lit("hold"))
    action_rank = array_position(lit(list(ACTIONS)), action)
    priority = row_number().over(
        Window.partitionBy("brand").orderBy(
            action_rank, desc("amount"), "gain", "channel"
        )
    )
    has_action = col("action").isNotNull()
    return (
        recommendations_df.withColumn("priority", priority)
        .filter(has_action | (col("priority") == 1))
        .select(
            "brand",
            "priority",
            action.alias("action"),
            when(has_action, col("channel")).alias("channel"),
            "to_channel",
            "amount",
            coalesce(
                "reason", lit("every channel is reporting and none calls for a change")
            ).alias("reason"),
        )
    )
