"""Derived columns and plausibility checks for hourly weather readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnan, lit, rint, when

from skyledger.functions.lookup import map_lookup

MISSING_CODE = -1

# WMO weather interpretation codes and their labels.
WEATHER_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    77: "Snow grains",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm w/ slight hail",
    99: "Thunderstorm w/ heavy hail",
}

# Wind categories and their inclusive upper bounds in km/h. WIND_FLOOR_KMH is the exclusive lower bound of the first.
WIND_FLOOR_KMH = -1
WIND_BANDS = {
    "Calm": 5,
    "Light breeze": 19,
    "Moderate breeze": 38,
    "Fresh breeze": 61,
    "Strong breeze": 88,
    "Near gale": math.inf,
}

# Physically plausible (min, max) range of each measurement.
PLAUSIBLE_RANGES = {
    "temperature_c": (-90, 60),
    "feels_like_c": (-90, 60),
    "humidity_pct": (0, 100),
    "precipitation_mm": (0, math.inf),
    "windspeed_kmh": (0, math.inf),
}


def describe_weather(code: Column) -> Column:
    """Return the label for a weather code, or 'Unknown' if the code is null or unrecognized."""
    return coalesce(map_lookup(code, WEATHER_LABELS), lit("Unknown"))


def thermal_delta(feels_like: Column, temperature: Column) -> Column:
    """Return the feels-like temperature minus the actual temperature, rounded half to even at two decimals."""
    return rint((feels_like - temperature) * 100) / 100


def is_raining(precipitation: Column) -> Column:
    """Check whether any rain fell. Null precipitation counts as dry."""
    return coalesce(precipitation > 0, lit(False))


def wind_category(speed: Column, missing: str = "nan") -> Column:
    """Categorize a wind speed. Never returns null, so readings without a valid speed form their own group."""
    category = when(speed.isNull() | isnan(speed) | (speed <= WIND_FLOOR_KMH), missing)
    for label, max_speed in WIND_BANDS.items():
        category = category.when(speed <= max_speed, label)
    return category


def is_plausible(measurement: str) -> Column:
    """Check whether the named measurement is within its plausible range. Returns null for a null value."""
    return col(measurement).between(*PLAUSIBLE_RANGES[measurement])


def plausible_or_null(measurement: str) -> Column:
    """Return the named measurement, replacing sentinels such as -999 and other out-of-range values with null."""
    return when(is_plausible(measurement), col(measurement))


def rainy_hours() -> Column:
    """Count the readings in a group that have any precipitation."""
    return count_if(col("precipitation_mm") > 0)


def last_run_date() -> Column:
    """Return a group's latest run date. Casts to date because a string max would force a sort-based aggregation."""
    return F.max(col("run_date").cast("date")).cast("string")
