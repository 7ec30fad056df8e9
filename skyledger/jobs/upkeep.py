"""Maintenance jobs for stored weather tables. The jobs that apply refetched hours are idempotent."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from skyledger.functions.clock import utc_day_text
from skyledger.jobs.layouts import (
    with_bucketing,
    readings_table,
    week_partitioned_table,
)
from skyledger.operators.shaping import (
    ROWS_PER_TASK,
    repartition_by_allocation,
    batch_by_size,
    tune_shuffle_partitions,
)
from skyledger.operators.weather import history
from skyledger.operators.weather.hourly import to_hourly_table, with_date
from skyledger.operators.weather.reports import aggregate_daily_weather
from skyledger.operators.weather.responses import flatten_hourly, validate_responses
from skyledger.schemas import BIGINT, DOUBLE, HOURLY_READINGS, STRING, build_schema
from skyledger.sources.tables import ParquetTable

CITY_DAY_KEY = ("city", "date")
# A request usually covers a week. This estimate is only used to size shuffles.
_HOURS_PER_RESPONSE = 7 * 24

DAILY_WEATHER = build_schema(
    city=STRING,
    date=STRING,
    hours=BIGINT,
    avg_temp_c=DOUBLE,
    min_temp_c=DOUBLE,
    max_temp_c=DOUBLE,
    total_rain_mm=DOUBLE,
    rainy_hours=BIGINT,
    last_run_date=STRING,
)


def append_history(table: ParquetTable, readings: DataFrame) -> None:
    """Append raw readings to the hourly table. Derived columns are added after the shuffle to reduce its size."""
    table.append(to_hourly_table(table.rebalanced(readings)), rebalance=False)


def backfill_daily_loads(
    table: ParquetTable, readings: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> None:
    """Backfill historical readings with the file layout of daily loads, so that no file mixes run dates.

    Large loads are split across tasks by day. A day gets multiple files only if it exceeds ``rows_per_task``.
    """
    partition_key = concat_ws("/", "run_date", utc_day_text("hour_ts"))
    counts_by_run_date = defaultdict(dict)
    for run_date, key, row_count in (
        readings.groupBy("run_date", partition_key).count().collect()
    ):
        counts_by_run_date[run_date][key] = row_count
    batches = [
        batch
        for day_counts in counts_by_run_date.values()
        for batch in batch_by_size(day_counts, rows_per_task)
    ]
    if allocations := [
        (keys, math.ceil(row_count / rows_per_task)) for keys, row_count in batches
    ]:
        table.append(
            repartition_by_allocation(readings, partition_key, allocations),
            rebalance=False,
        )


def overwrite_days(table: ParquetTable, responses: DataFrame) -> None:
    """Overwrite the stored rows of each refetched city-day, preserving other cities' rows for that day.

    ``table`` must have a ``date`` column, and is either the hourly table or a table of raw readings.
    """
    tune_shuffle_partitions(responses, _HOURS_PER_RESPONSE)
    replace_days(table, validate_responses(responses))


def replace_days(table: ParquetTable, validated: DataFrame) -> None:
    """Overwrite refetched city-days like ``overwrite_days``, using already validated responses."""

    def build_replacement_rows(_: DataFrame, incoming: DataFrame) -> DataFrame:
        return to_hourly_table(table.rebalanced(incoming)).select(*table.declared.names)

    table.amend(
        history.get_latest_fetched_days(_flatten_responses(validated)),
        "city",
        build_replacement_rows,
    )


def merge_current(table: ParquetTable, readings: DataFrame) -> set[str]:
    """Merge readings into a table with one row per city and hour, and return the affected day partitions."""
    return table.merge(
        readings,
        lambda existing: _prepare_latest_readings(
            table, existing.unionByName(readings)
        ),
        rebalance=False,
    )


class LatestReadingsStore:
    """Stores the latest reading per city and hour, with the last batch that contained it and the action taken."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = readings_table(spark, path, batch=STRING, action=STRING)

    def seed(self, readings: DataFrame) -> None:
        """Initialize the table from historical readings, deduplicated by city and hour."""
        latest_readings = _prepare_latest_readings(self.table, readings)
        if self.table.is_new():
            self.table.append(latest_readings, rebalance=False)
        else:
            self.table.append_missing(latest_readings, history.HOUR_KEY)

    def upsert(self, responses: DataFrame, batch: str) -> None:
        """Insert new hours, update revised ones and ignore stale ones. ``batch`` identifies this load."""

        def merge_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return self.table.rebalanced(
                history.upsert_hours(existing, incoming, batch)
            )

        self.table.amend(
            history.get_latest_fetched_hours(
                _flatten_responses(validate_responses(responses))
            ),
            "city",
            merge_readings,
        )

    def after(self, batch: str) -> DataFrame:
        """Return all readings with the ``action`` taken by ``batch``, or 'untouched' for hours not in that batch."""
        action = when(col("batch") == batch, col("action")).otherwise("untouched")
        return self.table.read().select(*HOURLY_READINGS.names, action.alias("action"))


class DailyRollup:
    """An incrementally maintained city-day aggregate of the latest readings.

    A revised hour can invalidate a day's minimum or maximum, so affected days are recomputed from
    the stored hourly readings rather than adjusted with deltas.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        daily_table = week_partitioned_table(
            spark, f"{root}/days", DAILY_WEATHER, "date", "date", "city"
        )
        self.hours = with_bucketing(
            readings_table(spark, f"{root}/hours"), "city", buckets
        )
        self.days = with_bucketing(daily_table, "city", buckets)

    def apply(self, readings: DataFrame) -> set[str]:
        """Merge the readings, recompute the affected city-days and return their partitions."""
        affected_days = merge_current(self.hours, readings)
        if self.days.is_new():
            return self.days.upsert(
                aggregate_daily_weather(self.hours.read()), CITY_DAY_KEY
            )
        affected_keys = with_date(readings).select(*CITY_DAY_KEY).distinct()
        # An inner join stays above the aggregate and shuffles daily rows. A semi join would be pushed down to hourly rows.
        return self.days.upsert(
            aggregate_daily_weather(self.hours.read(affected_days)).join(
                affected_keys, list(CITY_DAY_KEY)
            ),
            CITY_DAY_KEY,
        )


def _prepare_latest_readings(table: ParquetTable, readings: DataFrame) -> DataFrame:
    """Return the latest reading per city and hour, partitioned for writing to ``table``."""
    return history.deduplicate_readings(readings, pick=table.greatest_rows)


def _flatten_responses(validated: DataFrame) -> DataFrame:
    return flatten_hourly(validated, keep=("response_id", "fetched_at"))
