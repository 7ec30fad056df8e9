"""Derived columns of the hourly table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.clock import utc_day_text, utc_hour
from skyledger.functions.weather import (
    describe_weather,
    is_raining,
    thermal_delta,
    wind_category,
)
from skyledger.schemas import HOURLY_TABLE


def with_date(readings: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date as a string, which is the partition column of stored tables."""
    return readings.withColumn("date", utc_day_text("hour_ts"))


def with_derived_fields(readings: DataFrame) -> DataFrame:
    """Add the feels-like difference, UTC hour and date, rain flag and wind category."""
    return readings.withColumns(
        {
            "thermal_discomfort_delta": thermal_delta(
                col("feels_like_c"), col("temperature_c")
            ),
            "hour_of_day": utc_hour("hour_ts"),
            "date": utc_day_text("hour_ts"),
            "is_raining": is_raining(col("precipitation_mm")),
            "wind_category": wind_category(col("windspeed_kmh")),
        }
    )


def to_hourly_table(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project readings to the 17-column hourly table schema, preceded by the columns in ``keep``."""
    with_description = readings.withColumn(
        "weather_description", describe_weather(col("weather_code"))
    )
    return with_derived_fields(with_description).select(*keep, *HOURLY_TABLE.names)
