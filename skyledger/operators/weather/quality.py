"""Data quality checks for daily loads: completeness, coverage and value profiling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.weather import is_plausible
from skyledger.schemas import MEASUREMENTS

# 2**14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
_SKETCH_BITS = 14

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def load_check(readings: DataFrame, today: date) -> DataFrame:
    """Count rows and cities loaded each day from the first load through ``today``, flagging days with no data."""
    loads = (
        readings.filter(col("run_date") <= today.isoformat())
        .groupBy("run_date")
        .agg(
            struct(
                count("*").alias("rows"), count_distinct("city").alias("cities")
            ).alias("load")
        )
    )
    start_date = coalesce(F.min(col("run_date").cast("date")), lit(today))
    # A lookup map with one entry per day is small and avoids the second scan that a join would need.
    calendar = loads.agg(
        sequence(start_date, lit(today)).cast("array<string>").alias("days"),
        map_from_entries(collect_list(struct("run_date", "load"))).alias("loads"),
    )
    load_stats = try_element_at("loads", "run_date")
    return calendar.withColumn("run_date", explode("days")).select(
        "run_date",
        zeroifnull(load_stats["rows"]).alias("row_count"),
        zeroifnull(load_stats["cities"]).alias("cities"),
        load_stats.isNull().alias("alert"),
    )


def estimate_load_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct city-hours per daily load and cumulatively, in a single scan.

    Only HyperLogLog sketches are shuffled, and the running totals merge one sketch per load date.
    """
    load_sketches = readings.groupBy("run_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("city", "hour_ts"), _SKETCH_BITS).alias("city_hours"),
        hll_sketch_agg(xxhash64("city"), _SKETCH_BITS).alias("cities"),
    )
    cumulative_window = Window.orderBy("run_date")
    return load_sketches.select(
        "run_date",
        "row_count",
        hll_sketch_estimate("city_hours").alias("city_hours"),
        hll_sketch_estimate(hll_union_agg("city_hours").over(cumulative_window)).alias(
            "city_hours_to_date"
        ),
        hll_sketch_estimate(hll_union_agg("cities").over(cumulative_window)).alias(
            "cities_to_date"
        ),
    )


def profile_data_quality(readings: DataFrame) -> DataFrame:
    """Count null and implausible values, and the cities they affect, per load date and measurement."""
    profiles = [
        struct(
            lit(name).alias("measure"),
            (count("*") - count(name)).alias("nulls"),
            count_if(~is_plausible(name)).alias("implausible"),
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
        )
        for name in MEASUREMENTS
    ]
    city_profiles = readings.groupBy("run_date", "city").agg(
        count("*").alias("rows"), array(*profiles).alias("profiles")
    )
    return (
        city_profiles.select("run_date", "rows", inline("profiles"))
        .groupBy("run_date", "measure")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_count"),
            F.sum("implausible").alias("implausible_count"),
            count_if(col("nulls") + col("implausible") > 0).alias("cities_affected"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
        )
    )


def compute_weather_percentiles(
    readings: DataFrame,
    measurements: Sequence[str] = (
        "temperature_c",
        "windspeed_kmh",
        "precipitation_mm",
    ),
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute approximate percentiles per city and measurement, each within ``rank_error`` of its true rank."""
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(
                name, list(PERCENTILES.values()), round(1 / rank_error)
            ).alias("quantiles"),
        )
        for name in measurements
    ]
    quantiles = [col("quantiles")[i].alias(name) for i, name in enumerate(PERCENTILES)]
    return (
        readings.groupBy("city")
        .agg(array(*summaries).alias("summaries"))
        .select("city", inline("summaries"))
        .filter(col("value_count") > 0)
        .select("city", "measure", "value_count", *quantiles)
    )
