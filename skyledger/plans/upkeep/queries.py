"""Queries that write the hourly history, apply one maintenance operation and read the table back."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from skyledger.jobs import upkeep
from skyledger.jobs.layouts import readings_table
from skyledger.operators.shaping import ensure_min_parallelism
from skyledger.operators.weather import history
from skyledger.operators.weather.reports import filter_recent_days
from skyledger.operators.weather.responses import flatten_hourly, validate_responses
from skyledger.plans.defaults import HISTORY_COMPLETE_THROUGH, TODAY
from skyledger.schemas import BIGINT, STRING
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.scratch import new_scratch_path


def append_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the history's schema by appending a batch with a new cloud cover column."""
    readings, responses = read_tables(
        spark, data_dir, "hourly_readings", "weather_responses"
    )
    table = readings_table(spark, new_scratch_path(spark, "readings"))
    table.append(readings)
    validated = validate_responses(
        ensure_min_parallelism(responses), optional_variables=["cloudcover"]
    )
    table.append(
        flatten_hourly(
            validated, keep=(), extra={"cloud_cover_pct": "cloudcover"}
        ).drop("pos")
    )
    return table.read()


def write_partitioned_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write the history partitioned by date and read back the last week using partition pruning."""
    table = readings_table(spark, new_scratch_path(spark, "readings"), date=STRING)
    table.append(read_table(spark, data_dir, "hourly_readings"))
    return filter_recent_days(table.read(), today)


def compact_hourly(
    spark: SparkSession, data_dir: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Write one file per date and load, compact, and return the rows with per-date file counts before and after."""
    table = readings_table(spark, new_scratch_path(spark, "readings"), date=STRING)
    upkeep.backfill_daily_loads(table, read_table(spark, data_dir, "hourly_readings"))
    sizes_before = table.file_sizes()
    table.compact(target_bytes)
    file_counts = [
        (day, len(sizes_before[day]), len(sizes))
        for day, sizes in table.file_sizes().items()
    ]
    counts_df = spark.createDataFrame(
        file_counts, "date string, files_before bigint, files_after bigint"
    )
    return (
        table.read()
        .join(broadcast(counts_df), "date")
        .select(*table.declared.names, "files_before", "files_after")
    )


def overwrite_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored rows of each refetched city-day and return the updated history."""
    readings, responses = read_tables(
        spark, data_dir, "hourly_readings", "weather_responses"
    )
    table = readings_table(spark, new_scratch_path(spark, "readings"), date=STRING)
    table.append(readings)
    upkeep.overwrite_days(table, ensure_min_parallelism(responses))
    return table.read()


def dedupe_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history deduplicated by city and hour, recording the original row count per key."""
    table = readings_table(spark, new_scratch_path(spark, "readings"), copies=BIGINT)
    table.overwrite(
        history.dedupe_hourly(read_table(spark, data_dir, "hourly_readings"))
    )
    return table.read()


def upsert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed responses into the deduplicated history and return each row with its merge outcome."""
    readings, responses = read_tables(
        spark, data_dir, "hourly_readings", "weather_responses"
    )
    store = upkeep.LatestReadingsStore(spark, new_scratch_path(spark, "current"))
    store.seed(readings)
    store.upsert(ensure_min_parallelism(responses), batch="landed")
    return store.after("landed")


def refresh_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = HISTORY_COMPLETE_THROUGH - timedelta(days=1),
) -> DataFrame:
    """Build a city-day rollup from loads before ``cutoff_date``, then update it incrementally with the rest."""
    readings = read_table(spark, data_dir, "hourly_readings")
    rollup = upkeep.DailyRollup(spark, new_scratch_path(spark, "rollup"))
    is_new = col("run_date") >= cutoff_date.isoformat()
    rollup.apply(readings.filter(~is_new))
    rollup.apply(readings.filter(is_new))
    return rollup.days.read().select(
        "city",
        "date",
        "hours",
        "rainy_hours",
        "avg_temp_c",
        "total_rain_mm",
        "last_run_date",
    )
