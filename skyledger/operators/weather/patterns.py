"""Rain spells, trends, outliers and gaps in each city's weather, computed on deduplicated hours.

No window partition holds all the hours of a city. Hourly data is partitioned into time blocks, and only
rows at block boundaries are combined per city.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from skyledger.functions.clock import (
    MICROS_PER_HOUR,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_bucket,
    utc_day,
    utc_hour,
)
from skyledger.functions.exact import MILLION, from_micro_units, to_micro_units
from skyledger.functions.weather import (
    MISSING_CODE,
    describe_weather,
    is_plausible,
    is_raining,
    plausible_or_null,
)
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.shaping import join_skewed_aggregate, estimate_partition_count
from skyledger.operators.weather.history import deduplicate_readings
from skyledger.operators.weather.reports import aggregate_by_city_day, rainy_days

_BLOCK_SECONDS = 14 * SECONDS_PER_DAY


def wettest_days_per_city(readings: DataFrame, limit: int = 3) -> DataFrame:
    """Return each city's wettest days, breaking ties by earliest date."""
    daily_rain = rainy_days(deduplicate_readings(readings, "precipitation_mm"))
    return top_n_per_group(daily_rain, ["city"], [desc("total_rain_mm"), "date"], limit)


def dominant_daily_condition(readings: DataFrame) -> DataFrame:
    """Return the most frequent weather code per city-day, breaking ties by the higher, more severe code."""
    most_frequent = F.max(struct("count", "weather_code"))
    return (
        deduplicate_readings(readings, "weather_code")
        .filter(col("weather_code") != MISSING_CODE)
        .groupBy("city", utc_day("hour_ts").alias("day"), "weather_code")
        .count()
        .groupBy("city", "day")
        .agg(most_frequent.alias("commonest"), F.sum("count").alias("coded_hours"))
        .select(
            "city",
            col("day").cast("string").alias("date"),
            "commonest.weather_code",
            describe_weather(col("commonest.weather_code")).alias(
                "weather_description"
            ),
            col("commonest.count").alias("hours"),
            "coded_hours",
        )
    )


def compute_rolling_trend(readings: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling temperature and rain over ``days`` calendar days, and temperature change from the prior period."""
    temperature = plausible_or_null("temperature_c")
    # Deduplication scatters a day's hours across partitions, so partial aggregation would hold almost one group per hour.
    daily = aggregate_by_city_day(
        deduplicate_readings(readings, "temperature_c", "precipitation_mm").repartition(
            "city", utc_day("hour_ts")
        ),
        hours=count("*"),
        warmth=F.sum(to_micro_units(temperature)),
        measured=count(temperature),
        rain=F.sum(to_micro_units(plausible_or_null("precipitation_mm"))),
    ).withColumn("day", unix_date(col("date").cast("date")))
    city_window = Window.partitionBy("city").orderBy("day")
    current_period = city_window.rangeBetween(1 - days, 0)
    previous_period = city_window.rangeBetween(1 - 2 * days, -days)
    current_mean, previous_mean = (
        from_micro_units(F.sum("warmth").over(frame), F.sum("measured").over(frame))
        for frame in (current_period, previous_period)
    )
    return daily.select(
        "city",
        "date",
        F.sum("hours").over(current_period).alias(f"hours_{days}d"),
        current_mean.alias(f"avg_temp_{days}d_c"),
        from_micro_units(F.sum("rain").over(current_period)).alias(f"rain_{days}d_mm"),
        (current_mean - previous_mean).alias("temp_change_c"),
    )


def temperature_anomalies(
    readings: DataFrame, threshold_c: float = 12, min_samples: int = 7
) -> DataFrame:
    """Return readings more than ``threshold_c`` from their city's median temperature for that hour of the day."""
    temperatures = (
        deduplicate_readings(readings, "temperature_c")
        .filter(col("temperature_c").isNotNull())
        .withColumns(
            {
                "hour_of_day": utc_hour("hour_ts"),
                "value": to_micro_units(col("temperature_c")),
            }
        )
    )
    baseline = col("usual")
    scaled_threshold = threshold_c * MILLION
    # The exact median buffers one count per distinct temperature rather than every reading.
    median = F.median("value")
    max_deviation = greatest(median - F.min("value"), F.max("value") - median)
    outlier_groups = (
        temperatures.groupBy("city", "hour_of_day")
        .agg(
            median.alias("usual"),
            count("*").alias("peers"),
            max_deviation.alias("farthest"),
        )
        .filter((col("peers") >= min_samples) & (col("farthest") > scaled_threshold))
    )
    deviation = col("value") - baseline
    return (
        join_skewed_aggregate(temperatures, outlier_groups, ["city", "hour_of_day"])
        .filter(F.abs(deviation) > scaled_threshold)
        .select(
            "city",
            "hour_ts",
            "temperature_c",
            from_micro_units(baseline).alias("usual_c"),
            from_micro_units(deviation).alias("deviation_c"),
            "peers",
        )
    )


def rain_spells(readings: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive rainy hours. A dry, null or missing hour ends a spell."""
    block_window = Window.partitionBy("city", "block").orderBy("hour_ts")
    raining = is_raining(col("precipitation_mm"))
    continues_spell = lag(raining).over(block_window) & _is_next_hour(
        lag("hour_ts").over(block_window), "hour_ts"
    )
    # AQE coalesces partitions by compressed size, which would leave each with many millions of these narrow rows to sort.
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        estimate_partition_count(readings.count()),
    )
    segments = (
        deduplicate_readings(readings, "precipitation_mm")
        .withColumn("block", time_bucket("hour_ts", _BLOCK_SECONDS))
        .repartition(num_partitions, "city", "block")
        .withColumns(
            {
                "starts": ~continues_spell.eqNullSafe(True),
                "opens_block": lag("hour_ts").over(block_window).isNull(),
                "closes_block": lead("hour_ts").over(block_window).isNull(),
            }
        )
        .filter(raining)
        .withColumn("piece", count_if("starts").over(block_window))
        .groupBy("city", "block", "piece")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            count("*").alias("hours"),
            F.sum("precipitation_mm").alias("total_rain_mm"),
            F.max("precipitation_mm").alias("peak_mm"),
            bool_or("opens_block").alias("opens_block"),
            bool_or("closes_block").alias("closes_block"),
        )
    )
    return _joined_across_blocks(segments)


def fill_temperature_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Build a regular hourly series per city, linearly interpolating short gaps and marking long ones 'missing'."""
    anchors = (
        deduplicate_readings(readings, "temperature_c")
        .filter(
            (unix_micros("hour_ts") % MICROS_PER_HOUR == 0)
            & is_plausible("temperature_c")
        )
        .select(
            "city",
            time_bucket("hour_ts", _BLOCK_SECONDS).alias("block"),
            time_bucket("hour_ts", SECONDS_PER_HOUR).alias("hour"),
            "temperature_c",
        )
    )
    gap = coalesce(col("next.hour") - col("hour"), lit(1))
    step = col("step")
    weighted_sum = (
        to_micro_units(col("temperature_c")) * (gap - step)
        + to_micro_units(col("next.temperature_c")) * step
    )
    is_observed = step == 0
    is_short_gap = gap <= max_gap_hours
    # A single outlier timestamp can create a gap of millions of hours, so gaps are exploded one block at a time.
    block_hours = _BLOCK_SECONDS // SECONDS_PER_HOUR
    return (
        _with_next_anchor(anchors)
        .withColumn("first_step", explode(sequence(lit(0), gap - 1, lit(block_hours))))
        .withColumn(
            "step",
            explode(
                sequence("first_step", least(col("first_step") + block_hours, gap) - 1)
            ),
        )
        .select(
            "city",
            timestamp_seconds((col("hour") + step) * SECONDS_PER_HOUR).alias("hour_ts"),
            when(is_observed, col("temperature_c"))
            .when(is_short_gap, from_micro_units(weighted_sum, gap))
            .alias("temperature_c"),
            when(is_observed, "observed")
            .when(is_short_gap, "interpolated")
            .otherwise("missing")
            .alias("source"),
        )
    )


def _is_next_hour(earlier: Column | str, later: Column | str) -> Column:
    return unix_micros(later) - unix_micros(earlier) == MICROS_PER_HOUR


def _joined_across_blocks(segments: DataFrame) -> DataFrame:
    """Merge spell segments that continue across a block boundary. Interior segments stay partitioned by block."""
    partition_key = when(~col("opens_block") & ~col("closes_block"), col("block"))
    merge_window = Window.partitionBy("city", "lane").orderBy("first_hour")
    continues_spell = (
        col("opens_block")
        & lag("closes_block").over(merge_window)
        & _is_next_hour(lag("last_hour").over(merge_window), "first_hour")
    )
    return (
        segments.withColumn("lane", partition_key)
        .withColumn("starts", ~continues_spell.eqNullSafe(True))
        .withColumn("spell", count_if("starts").over(merge_window))
        .groupBy("city", "lane", "spell")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum("hours").alias("hours"),
            F.sum("total_rain_mm").alias("total_rain_mm"),
            F.max("peak_mm").alias("peak_mm"),
        )
        .drop("lane", "spell")
    )


def _with_next_anchor(anchors: DataFrame) -> DataFrame:
    """Add ``next``, the hour and temperature of the following interpolation anchor, or null for a city's last."""
    anchor = struct("hour", "temperature_c")
    block_window = Window.partitionBy("city", "block").orderBy("hour")
    with_next = anchors.withColumns(
        {
            "next": lead(anchor).over(block_window),
            "place": row_number().over(block_window),
        }
    )
    is_boundary = (col("place") == 1) | col("next").isNull()
    next_across_blocks = lead(anchor).over(Window.partitionBy("city").orderBy("hour"))
    boundary_rows = with_next.filter(is_boundary).withColumn(
        "next", coalesce("next", next_across_blocks)
    )
    return with_next.filter(~is_boundary).unionByName(boundary_rows)
