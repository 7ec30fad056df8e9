"""The five standard weather reports.

Each accepts raw readings or the hourly table and does not deduplicate, so duplicate hours carry extra
weight. Apply ``deduplicate_readings`` first to count each hour once.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from skyledger.functions.clock import utc_day, utc_hour, utc_datetime
from skyledger.functions.exact import exact_mean, exact_sum, round_half_up
from skyledger.functions.weather import (
    describe_weather,
    last_run_date,
    rainy_hours,
    thermal_delta,
    wind_category,
)
from skyledger.operators.ranking import rank_and_sort


def aggregate_by_city_day(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``city`` and UTC ``date``. The date is cast to string once per group, not per reading."""
    return (
        readings.groupBy("city", utc_day("hour_ts").alias("date"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("date", col("date").cast("string"))
    )


def filter_recent_days(readings: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Return the readings from ``days`` days before ``today`` onwards, including forecasts.

    The predicate is pushed down to the scan: as a partition filter if ``date`` exists, otherwise on ``hour_ts``.
    """
    first_day = today - timedelta(days=days)
    if "date" in readings.columns:
        return readings.filter(col("date") >= first_day.isoformat())
    return readings.filter(col("hour_ts") >= utc_datetime(first_day))


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate temperature and rainfall per city and day, rounded to one decimal, with the latest run date."""
    temperature = col("temperature_c")
    return aggregate_by_city_day(
        readings,
        hours=count("*"),
        avg_temp_c=exact_mean(temperature, 1),
        min_temp_c=round_half_up(F.min(temperature), 1),
        max_temp_c=round_half_up(F.max(temperature), 1),
        total_rain_mm=exact_sum(col("precipitation_mm"), 1),
        rainy_hours=rainy_hours(),
        last_run_date=last_run_date(),
    )


def daily_summary(readings: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Summarize daily temperature and rainfall for the last ``days`` days, sorted by city, then date descending."""
    summary = aggregate_daily_weather(filter_recent_days(readings, today, days)).drop(
        "hours", "last_run_date"
    )
    return rank_and_sort(summary, "city", [desc("date")])


def diurnal_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature and feels-like delta per city and UTC hour of day, sorted by city and hour."""
    temperature = col("temperature_c")
    return (
        readings.groupBy("city", utc_hour("hour_ts").alias("hour_of_day"))
        .agg(
            exact_mean(temperature, 1).alias("avg_temp_c"),
            exact_mean(thermal_delta(col("feels_like_c"), temperature), 2).alias(
                "avg_feels_like_delta"
            ),
        )
        .orderBy("city", "hour_of_day")
    )


def wind_distribution(readings: DataFrame) -> DataFrame:
    """Compute the percentage of each city's hours in each wind category, most frequent first."""
    ranked = _count_hours_by(
        readings, "wind_category", wind_category(col("windspeed_kmh"))
    )
    per_mille = (
        col("hour_count") * 1000 / F.sum("hour_count").over(Window.partitionBy("city"))
    )
    return ranked.select(
        "city",
        "wind_category",
        "hour_count",
        (F.round(per_mille) / 10).alias("pct_of_hours"),
        "place",
    ).orderBy("city", "place")


def condition_frequency(readings: DataFrame) -> DataFrame:
    """Count hours per city and weather description, most frequent first."""
    return _count_hours_by(
        readings, "weather_description", describe_weather(col("weather_code"))
    )


def rainy_days(readings: DataFrame) -> DataFrame:
    """Return the city-days whose total rainfall, rounded to two decimals, is above zero."""
    totals = aggregate_by_city_day(
        readings,
        total_rain_mm=exact_sum(col("precipitation_mm"), 2),
        rainy_hours=rainy_hours(),
    )
    return totals.filter(col("total_rain_mm") > 0)


def wettest_days(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` city-days by rainfall across all cities, breaking ties by city, then earliest date."""
    sort_keys = [desc("total_rain_mm"), "city", "date"]
    wettest = (
        rainy_days(readings)
        .withColumnRenamed("rainy_hours", "rainy_hours_count")
        .orderBy(*sort_keys)
        .limit(limit)
    )
    return wettest.withColumn("place", row_number().over(Window.orderBy(*sort_keys)))


def _count_hours_by(readings: DataFrame, name: str, label: Column) -> DataFrame:
    counts = readings.groupBy("city", label.alias(name)).agg(
        count("*").alias("hour_count")
    )
    return rank_and_sort(counts, "city", [desc("hour_count"), name])
