"""Deduplication, upserts and revision analysis for city-hours stored repeatedly by overlapping runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lag,
    lead,
    nth_value,
    rank,
    row_number,
    struct,
    when,
)

from skyledger.functions.clock import utc_day, utc_day_text
from skyledger.functions.exact import from_micro_units, to_micro_units
from skyledger.functions.weather import is_raining, plausible_or_null
from skyledger.operators.ranking import greatest_row
from skyledger.operators.shaping import repartition_by_key_range, repartition_for_sort
from skyledger.schemas import MEASUREMENTS

HOUR_KEY = ("city", "hour_ts")
OBSERVATION_COLUMNS = (*MEASUREMENTS, "weather_code")
# The latest load takes precedence. The other columns are tie-breakers that make the result deterministic.
PRECEDENCE_COLUMNS = ("run_date", "latitude", "longitude", *OBSERVATION_COLUMNS)


def greatest_reading(
    readings: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Apply ``greatest_row`` to the readings, counting them first to size the scan and shuffle partitions."""
    return greatest_row(repartition_for_sort(readings, keys), keys, by)


def deduplicate_readings(
    readings: DataFrame,
    *columns: str,
    pick: Callable[..., DataFrame] = greatest_reading
) -> DataFrame:
    """Return the highest-precedence row for each city and hour, unchanged.

    If ``columns`` are given, only the key and those columns are returned. Tie-breakers ranked after the last
    of them cannot affect the result, so they are neither read nor shuffled. ``pick`` is a ``greatest_row``
    variant whose partitioning suits the next step.
    """
    if not columns:
        return pick(readings, HOUR_KEY, PRECEDENCE_COLUMNS)
    order_columns = PRECEDENCE_COLUMNS[
        : max(map(PRECEDENCE_COLUMNS.index, columns)) + 1
    ]
    return pick(readings, HOUR_KEY, order_columns).select(*HOUR_KEY, *columns)


def dedupe_hourly(readings: DataFrame) -> DataFrame:
    """Return the current reading for each city and hour, with the number of stored rows in ``copies``."""
    deduplicated = readings.groupBy(*HOUR_KEY).agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("row"), count("*").alias("copies")
    )
    return deduplicated.select(*HOUR_KEY, "row.*", "copies")


def latest_conditions(readings: DataFrame) -> DataFrame:
    """Return each city's most recent reading, excluding forecasts for days after their load date."""
    observed = readings.filter(utc_day_text("hour_ts") <= col("run_date"))
    return greatest_row(observed, ["city"], ("hour_ts", *PRECEDENCE_COLUMNS))


def get_latest_fetched_hours(flattened: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each city and hour from flattened responses."""
    order_columns = ("fetched_at", "response_id", "pos")
    return greatest_row(flattened, HOUR_KEY, order_columns).drop(*order_columns)


def get_latest_fetched_days(flattened: DataFrame) -> DataFrame:
    """For each city and day, return all flattened rows from the latest response covering that day."""
    recency_window = Window.partitionBy("city", utc_day("hour_ts")).orderBy(
        desc("fetched_at"), desc("response_id")
    )
    latest = flattened.withColumn("rank", rank().over(recency_window)).filter(
        col("rank") == 1
    )
    return latest.drop("rank", "fetched_at", "response_id", "pos")


def upsert_hours(existing: DataFrame, incoming: DataFrame, batch: str) -> DataFrame:
    """Upsert incoming hours into the existing ones, recording the outcome in ``batch`` and ``action``.

    An incoming hour is 'inserted', 'updated', or 'stale' if its load is older than the existing one.
    An hour already tagged with this batch keeps its action, so replaying a batch is idempotent.
    """
    old = col("old")
    new = col("new")
    row = struct(*PRECEDENCE_COLUMNS)
    is_stale = new["run_date"] < old["run_date"]
    action = (
        when(new.isNull() | (col("batch") == batch), col("action"))
        .when(old.isNull(), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    return (
        existing.select(*HOUR_KEY, "batch", "action", row.alias("old"))
        .join(incoming.select(*HOUR_KEY, row.alias("new")), list(HOUR_KEY), "full")
        .withColumn("kept", when(new.isNull() | is_stale, old).otherwise(new))
        .select(
            *HOUR_KEY,
            "kept.*",
            when(new.isNull(), col("batch")).otherwise(batch).alias("batch"),
            action.alias("action"),
        )
    )


def duplicate_inflation(readings: DataFrame) -> DataFrame:
    """Report how much duplicates inflate each city's row count and rain total, and how many hours conflict."""
    precedence_window = Window.partitionBy(*HOUR_KEY).orderBy(
        *map(desc_nulls_last, PRECEDENCE_COLUMNS)
    )
    cumulative_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row = struct(*PRECEDENCE_COLUMNS)
    observation = struct(*OBSERVATION_COLUMNS)
    rain = to_micro_units(col("precipitation_mm"))
    flagged = (
        repartition_by_key_range(readings, HOUR_KEY)
        .withColumns(
            {
                "current": row_number().over(precedence_window) == 1,
                "repeat": row == lag(row).over(precedence_window),
                "differs": observation != lag(observation).over(precedence_window),
            }
        )
        .withColumn(
            "first_conflict",
            col("differs") & (count_if("differs").over(cumulative_window) == 1),
        )
    )
    return flagged.groupBy("city").agg(
        count("*").alias("stored_rows"),
        count_if("current").alias("distinct_hours"),
        count_if("repeat").alias("exact_repeats"),
        count_if("first_conflict").alias("conflicting_hours"),
        from_micro_units(F.sum(rain), places=2).alias("stored_rain_mm"),
        from_micro_units(F.sum(when(col("current"), rain)), places=2).alias(
            "current_rain_mm"
        ),
    )


def revision_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per city-hour. Each version is valid from its load until the next change."""
    load_window = Window.partitionBy(*HOUR_KEY).orderBy("run_date")
    observation = struct(*OBSERVATION_COLUMNS)
    return (
        _deduplicate_per_load(readings)
        .withColumn(
            "changed", ~observation.eqNullSafe(lag(observation).over(load_window))
        )
        .filter("changed")
        .select(
            *HOUR_KEY,
            row_number().over(load_window).alias("version"),
            col("run_date").cast("date").alias("valid_from"),
            lead("run_date").over(load_window).cast("date").alias("valid_to"),
            *OBSERVATION_COLUMNS,
        )
    )


def forecast_error_by_lead(readings: DataFrame) -> DataFrame:
    """Compute forecast error per city and lead time in days, against actuals loaded after the day ended."""
    loads = _deduplicate_per_load(readings).select(
        *HOUR_KEY,
        datediff(utc_day("hour_ts"), col("run_date").cast("date")).alias("lead_days"),
        to_micro_units(plausible_or_null("temperature_c")).alias("temperature"),
        is_raining(col("precipitation_mm")).alias("raining"),
    )
    recency_window = Window.partitionBy(*HOUR_KEY).orderBy("lead_days")
    actual = nth_value(struct("lead_days", "temperature", "raining"), 1).over(
        recency_window
    )
    error = col("temperature") - col("outcome.temperature")
    return (
        loads.withColumn("outcome", actual)
        .filter(
            (col("lead_days") >= 0) & (col("outcome.lead_days") < 0) & error.isNotNull()
        )
        .groupBy("city", "lead_days")
        .agg(
            count("*").alias("pairs"),
            from_micro_units(F.sum(error), count("*")).alias("bias_c"),
            from_micro_units(F.sum(F.abs(error)), count("*")).alias("mae_c"),
            count_if(col("outcome.raining") & ~col("raining")).alias("rain_missed"),
            count_if(col("raining") & ~col("outcome.raining")).alias(
                "rain_false_alarms"
            ),
        )
    )


def _deduplicate_per_load(readings: DataFrame) -> DataFrame:
    """Keep one row per city-hour and load date, which bounds a per-hour window by the number of load dates."""
    return greatest_reading(readings, (*HOUR_KEY, "run_date"), PRECEDENCE_COLUMNS[1:])
