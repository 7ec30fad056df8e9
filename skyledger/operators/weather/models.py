"""Lightweight models trained on the hourly history. Each is fitted by aggregating over all rows."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from skyledger.functions.clock import MICROS_PER_HOUR, utc_datetime
from skyledger.functions.exact import exact_mean, varies
from skyledger.functions.weather import is_plausible, plausible_or_null, rainy_hours
from skyledger.operators.clustering import with_cluster
from skyledger.operators.weather.history import deduplicate_readings
from skyledger.sources.scratch import checkpointed

# A predictor correlation matrix eigenvalue below this is rounding error, meaning the fit is not unique.
_COLLINEARITY_TOLERANCE = 1e-10

# Rain model bin thresholds in mm per hour. A value above a threshold falls into the next band.
_RAIN_BANDS_MM = (0, 0.5, 2)
# Smoothing weight: the examples a feature combination needs before its own rain rate outweighs the prior.
_PRIOR_EXAMPLES = 50


def climate_clusters(
    readings: DataFrame, num_clusters: int = 5, min_hours: int = 24
) -> DataFrame:
    """Cluster cities by mean temperature, humidity and wind speed, and by fraction of rainy hours."""
    measurements = (
        "temperature_c",
        "humidity_pct",
        "precipitation_mm",
        "windspeed_kmh",
    )
    features = {
        "avg_temp_c": exact_mean(col("temperature_c")),
        "avg_humidity_pct": exact_mean(col("humidity_pct")),
        "avg_wind_kmh": exact_mean(col("windspeed_kmh")),
        "rainy_share": rainy_hours() / count("*"),
    }
    city_features = (
        _filter_plausible(deduplicate_readings(readings, *measurements), *measurements)
        .groupBy("city")
        .agg(
            count("*").alias("hours"),
            *(feature.alias(name) for name, feature in features.items())
        )
        .filter(col("hours") >= min_hours)
        .drop("hours")
    )
    return with_cluster(city_features, list(features), num_clusters)


def impute_feels_like(readings: DataFrame) -> DataFrame:
    """Impute missing feels-like temperatures with a single least-squares fit over all cities.

    The predictors are temperature, humidity, wind speed and a temperature-humidity interaction term.
    """
    input_columns = ("temperature_c", "humidity_pct", "windspeed_kmh")
    valid_readings = checkpointed(
        _filter_plausible(
            deduplicate_readings(readings, "feels_like_c", *input_columns),
            *input_columns
        )
    )
    predictors = [*map(col, input_columns), col("temperature_c") * col("humidity_pct")]
    prediction, training_rows = _fit_least_squares(
        _filter_plausible(valid_readings, "feels_like_c"),
        predictors,
        col("feels_like_c"),
    )
    return valid_readings.filter(col("feels_like_c").isNull()).select(
        "city",
        "hour_ts",
        prediction.alias("predicted_c"),
        lit(training_rows).cast("long").alias("training_rows"),
    )


def predict_rain_next_hour(readings: DataFrame, score_from: date) -> DataFrame:
    """Predict the next-hour rain probability for each hour from ``score_from`` onward, training on earlier hours.

    The model is a frequency table of how often rain followed each combination of current rain, previous-hour rain
    and humidity. Rare combinations are smoothed toward the base rate for rainy or dry hours. The table has a few
    hundred rows at most, and is deterministic because it is built from counts.
    """
    # The training and scoring sets each read only their own date range, plus the adjacent hour their examples need.
    cutoff = utc_datetime(score_from)
    one_hour = timedelta(hours=1)
    hour_ts = col("hour_ts")
    training = _build_rain_examples(
        readings.filter(hour_ts < cutoff + one_hour)
    ).filter(hour_ts < cutoff)
    scoring = _build_rain_examples(
        readings.filter(hour_ts >= cutoff - one_hour)
    ).filter(hour_ts >= cutoff)

    features = ["raining", "rain_band", "earlier_band", "humidity_band"]
    prior_window = Window.partitionBy("raining")
    frequencies = checkpointed(
        training.groupBy(*features)
        .agg(count("*").alias("seen"), count_if("rained_next").alias("rainy"))
        .withColumn(
            "general",
            F.sum("rainy").over(prior_window) / F.sum("seen").over(prior_window),
        )
    )
    smoothed_rate = (col("rainy") + _PRIOR_EXAMPLES * col("general")) / (
        col("seen") + _PRIOR_EXAMPLES
    )
    probability = coalesce("specific", "general", col("raining").cast("double"))
    return (
        scoring.join(
            broadcast(frequencies.select(*features, smoothed_rate.alias("specific"))),
            features,
            "left",
        )
        .join(
            broadcast(frequencies.select("raining", "general").distinct()),
            "raining",
            "left",
        )
        .select("city", "hour_ts", "rained_next", probability.alias("probability"))
    )


def _filter_plausible(readings: DataFrame, *measurements: str) -> DataFrame:
    for measurement in measurements:
        readings = readings.filter(is_plausible(measurement))
    return readings


def _fit_least_squares(
    training: DataFrame, predictors: list[Column], target: Column
) -> tuple[Column, int]:
    """Return the prediction expression (null if the fit is not unique) and the number of training rows."""
    columns = [*predictors, target]
    upper_indices = np.triu_indices(len(columns))
    row_count, all_vary, means, upper_cov = training.agg(
        count("*"),
        least(*map(varies, predictors)),
        array(*map(avg, columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = (
        upper_cov if row_count else 0
    )
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddev = np.sqrt(cov_xx.diagonal())
    if (
        not (all_vary and stddev.all())
        or np.linalg.eigvalsh(cov_xx / np.outer(stddev, stddev)).min()
        < _COLLINEARITY_TOLERANCE
    ):
        return lit(None).cast("double"), row_count
    coefficients = np.linalg.solve(cov_xx, cov_xy).tolist()
    return (
        sum(
            (column - mean) * coef
            for column, mean, coef in zip(predictors, means, coefficients)
        )
        + means[-1],
        row_count,
    )


def _build_rain_examples(readings: DataFrame) -> DataFrame:
    """Build features and a label for each hour with precipitation measured in both that hour and the next.

    Each reading is exploded to its adjacent hours, which avoids sorting a city's entire series in one task.
    """
    band = sum(
        (col("precipitation_mm") > threshold).cast("int")
        for threshold in _RAIN_BANDS_MM
    )
    exploded = (
        deduplicate_readings(readings, "humidity_pct", "precipitation_mm")
        .filter(col("precipitation_mm").isNotNull())
        .select(
            "city",
            "hour_ts",
            band.alias("band"),
            floor(plausible_or_null("humidity_pct") / 5).alias("humidity"),
            explode(lit([-1, 0, 1])).alias("offset"),
        )
    )

    def value_at_offset(offset: int, column: str) -> Column:
        return F.max(when(col("offset") == offset, col(column)).otherwise(-1))

    example_hour = timestamp_micros(
        unix_micros("hour_ts") - col("offset").cast("long") * MICROS_PER_HOUR
    )
    return (
        exploded.groupBy("city", example_hour.alias("hour_ts"))
        .agg(
            value_at_offset(-1, "band").alias("earlier_band"),
            value_at_offset(0, "band").alias("rain_band"),
            value_at_offset(1, "band").alias("next_band"),
            coalesce(value_at_offset(0, "humidity"), lit(-1)).alias("humidity_band"),
        )
        .filter((col("rain_band") >= 0) & (col("next_band") >= 0))
        .withColumns(
            {"raining": col("rain_band") > 0, "rained_next": col("next_band") > 0}
        )
    )
