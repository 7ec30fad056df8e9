"""Relate campaign performance to the weather in each campaign's city.

Weather is aggregated to one row per city and day before any join, so duplicate hourly readings never
inflate spend, and including the date in the join key reduces skew from cities with many campaigns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    explode,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from skyledger.functions.exact import exact_mean, exact_sum, varies
from skyledger.functions.metrics import percent, percent_change, safe_divide
from skyledger.functions.weather import is_plausible, plausible_or_null, rainy_hours
from skyledger.operators.marketing.feed import (
    CAMPAIGN_DAY_KEY,
    BRAND_CHANNEL_KEY,
    with_sector,
)
from skyledger.operators.weather.history import deduplicate_readings
from skyledger.operators.weather.patterns import dominant_daily_condition
from skyledger.operators.weather.places import aggregate_daily_rain
from skyledger.operators.weather.reports import aggregate_by_city_day
from skyledger.schemas import MONEY_TOTAL

# Rain and temperature are treated as collinear unless their unshared fraction of variance (1 - r^2) exceeds this.
_COLLINEARITY_TOLERANCE = 1e-10


def with_daily_weather(
    df: DataFrame, weather_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows with a ``city`` and ``report_date`` to weather keyed by ``city`` and ``date``."""
    keyed_weather_df = weather_df.withColumn(
        "report_date", col("date").cast("date")
    ).drop("date")
    return df.join(keyed_weather_df, ["city", "report_date"], how)


def brand_city_days(metrics_df: DataFrame) -> DataFrame:
    """Sum conversions and spend across channels per brand, targeted city and day, excluding national campaigns."""
    return (
        metrics_df.filter(col("city").isNotNull())
        .groupBy("brand", "city", "report_date")
        .agg(F.sum("conversions").alias("conversions"), F.sum("spend").alias("spend"))
    )


def enrich_campaign_days(metrics_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Left join each campaign day to its city's daily weather, keeping exactly one row per campaign day."""
    weather_df = aggregate_by_city_day(
        deduplicate_readings(readings_df, "temperature_c", "precipitation_mm"),
        weather_hours=count("*"),
        avg_temp_c=exact_mean(plausible_or_null("temperature_c"), 1),
        total_rain_mm=exact_sum(plausible_or_null("precipitation_mm"), 1),
        rainy_hours=rainy_hours(),
    )
    return with_daily_weather(metrics_df, weather_df, "left").select(
        *CAMPAIGN_DAY_KEY,
        *BRAND_CHANNEL_KEY,
        "city",
        "spend",
        "conversions",
        zeroifnull("weather_hours").alias("weather_hours"),
        "avg_temp_c",
        "total_rain_mm",
        "rainy_hours",
    )


def rain_effect(metrics_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Compare each brand's mean conversions and spend per city-day between rainy and dry days."""
    weather_df = aggregate_by_city_day(
        deduplicate_readings(readings_df, "precipitation_mm"),
        rainy=F.max("precipitation_mm") > 0,
    )
    city_days_df = with_daily_weather(
        brand_city_days(metrics_df).dropna(subset="conversions"),
        weather_df.dropna(subset="rainy"),
    )
    is_rainy, is_dry = col("rainy"), ~col("rainy")

    def mean_if(measure: str, condition: Column) -> Column:
        value = when(condition, col(measure))
        return safe_divide(F.sum(value), count(value))

    return city_days_df.groupBy("brand").agg(
        count_if(is_rainy).alias("rainy_days"),
        count_if(is_dry).alias("dry_days"),
        mean_if("conversions", is_rainy).alias("rainy_avg"),
        mean_if("conversions", is_dry).alias("dry_avg"),
        percent_change(
            mean_if("conversions", is_rainy), mean_if("conversions", is_dry)
        ).alias("lift_pct"),
        mean_if("spend", is_rainy).alias("rainy_spend"),
        mean_if("spend", is_dry).alias("dry_spend"),
    )


def performance_by_condition(
    metrics_df: DataFrame, readings_df: DataFrame, brands_df: DataFrame
) -> DataFrame:
    """Compute conversion rate and spend per sector, channel and dominant daily weather condition."""
    conditions_df = dominant_daily_condition(readings_df).select(
        "city", "date", "weather_description"
    )
    brand_totals_df = (
        with_daily_weather(
            metrics_df.dropna(subset=["clicks", "conversions"]), conditions_df
        )
        .groupBy(*BRAND_CHANNEL_KEY, "weather_description")
        .agg(
            count("*").alias("days"),
            *(F.sum(name).alias(name) for name in ("clicks", "conversions", "spend")),
        )
    )
    return (
        with_sector(brand_totals_df, brands_df)
        .groupBy("sector", "channel", "weather_description")
        .agg(
            F.sum("days").alias("campaign_days"),
            count("*").alias("brand_count"),
            F.sum("clicks").alias("clicks"),
            F.sum("conversions").alias("conversions"),
            F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
            percent(F.sum("conversions"), F.sum("clicks")).alias("conversion_pct"),
        )
    )


def compute_rain_lag_correlation(
    metrics_df: DataFrame,
    readings_df: DataFrame,
    max_lag_days: int = 3,
    min_pairs: int = 7,
) -> DataFrame:
    """Correlate daily conversions with rainfall lagged by 0 to ``max_lag_days`` days, per brand and city."""
    lagged_rain_df = (
        aggregate_daily_rain(readings_df)
        .dropna(subset="rain_mm")
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag_days))))
        .withColumn("date", date_add(col("date").cast("date"), "lag_days"))
    )
    stddev_product = stddev_pop("rain_mm") * stddev_pop("conversions")
    correlation = try_divide(
        _covariance_or_null("rain_mm", "conversions"), stddev_product
    )
    return (
        with_daily_weather(
            brand_city_days(metrics_df).dropna(subset="conversions"), lagged_rain_df
        )
        .groupBy("brand", "city", "lag_days")
        .agg(count("*").alias("pairs"), correlation.alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )


def fit_conversion_model(
    metrics_df: DataFrame, readings_df: DataFrame, min_observations: int = 20
) -> DataFrame:
    """Regress conversions on a rainy-day indicator and temperature per brand, with campaign fixed effects.

    Least squares with an intercept per campaign is equivalent to least squares on data demeaned by
    campaign. The cross products are summed per brand, leaving two normal equations to solve.
    """
    hourly_df = deduplicate_readings(readings_df, "temperature_c", "precipitation_mm")
    weather_df = aggregate_by_city_day(
        hourly_df.filter(
            col("precipitation_mm").isNotNull() & is_plausible("temperature_c")
        ),
        rain=(F.max("precipitation_mm") > 0).cast("double"),
        warmth=exact_mean(col("temperature_c")),
    )
    cross_products = {
        "rr": ("rain", "rain"),
        "rw": ("rain", "warmth"),
        "ww": ("warmth", "warmth"),
        "rc": ("rain", "conversions"),
        "wc": ("warmth", "conversions"),
    }
    rr, rw, ww, rc, wc = map(F.sum, cross_products)
    determinant = rr * ww - rw * rw
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * rr * ww
    day_count = count("*")
    return (
        with_daily_weather(metrics_df.dropna(subset="conversions"), weather_df)
        .groupBy("brand", "campaign_id")
        .agg(
            day_count.alias("days"),
            *(
                (zeroifnull(_covariance_or_null(*pair)) * day_count).alias(name)
                for name, pair in cross_products.items()
            ),
        )
        .groupBy("brand")
        .agg(
            F.sum("days").alias("observations"),
            count("*").alias("campaigns"),
            when(is_full_rank, (ww * rc - rw * wc) / determinant).alias("rain_effect"),
            when(is_full_rank, (rr * wc - rw * rc) / determinant).alias(
                "warmth_effect"
            ),
        )
        .filter(col("observations") >= min_observations)
    )


def _covariance_or_null(x_col: str, y_col: str) -> Column:
    """Aggregate to the population covariance of two columns, or null if either is constant."""
    return when(varies(x_col) & varies(y_col), covar_pop(x_col, y_col))
