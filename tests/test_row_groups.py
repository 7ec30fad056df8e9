"""Tests that history stored in one large Parquet row group is sorted in small partitions, with unchanged results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import shaping
from skyledger.operators.weather import history, patterns
from skyledger.plans.catalogue import discover_queries
from skyledger.schemas import HOURLY_READINGS
from tests.builders import make_arrow_table, make_reading, make_hourly_series, values

FIRST_HOUR = "2026-05-01T00:00"
ROWS_PER_TASK = 20


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8"})
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def answer(spark, tmp_path, monkeypatch):
    """Return a function that runs a query on a single row group.

    The function also asserts that the first sort receives every row and that none of its partitions is oversized.
    """
    partition_sizes = []
    original_greatest_row = history.greatest_row

    def greatest_row_spy(df, *args):
        partition_sizes.extend(count_rows_per_partition(df))
        return original_greatest_row(df, *args)

    def run_query(name: str, rows: list[dict]):
        pq.write_table(
            make_arrow_table(HOURLY_READINGS, rows),
            tmp_path / "hourly_readings.parquet",
        )
        result_df = discover_queries()[name](spark, str(tmp_path))
        assert (
            max(partition_sizes) < 3 * ROWS_PER_TASK < sum(partition_sizes) == len(rows)
        )
        return result_df

    monkeypatch.setattr(history, "greatest_row", greatest_row_spy)
    return run_query


@pytest.mark.parametrize(("count", "tasks"), [(0, 0), (40, 1), (41, 2), (200, 5)])
def test_repartition_for_sort_splits_only_large_partitions_and_preserves_rows(
    spark, tmp_path, count, tasks
):
    keys = pa.array([i // 2 or None for i in range(count)], pa.int64())
    pq.write_table(pa.table({"key": keys}), tmp_path / "keys.parquet")
    df = spark.read.parquet(str(tmp_path))
    repartitioned_df = shaping.repartition_for_sort(df, ["key"])
    assert len(count_rows_per_partition(repartitioned_df)) == tasks
    assert values(repartitioned_df) == values(df)


def test_revision_history_uses_small_partitions(answer):
    loads = [("21", 1.0), ("21", 2.0), ("22", 2.0), ("23", None)]
    rows = [
        row
        for day, temperature in loads
        for row in make_hourly_series(
            FIRST_HOUR, "temperature_c", [temperature] * 40, run_date=f"2026-05-{day}"
        )
    ]
    assert (
        values(answer("revision_history", rows), "version", "temperature_c")
        == [(1, 2.0)] * 40 + [(2, None)] * 40
    )


def test_training_row_selection_uses_small_partitions(answer):
    features = [
        {"temperature_c": n % 7, "humidity_pct": 50 + n % 5, "windspeed_kmh": n % 3}
        for n in range(80)
    ]
    stale_rows = [
        make_reading(city=str(n), run_date="2026-05-24", **columns)
        for n, columns in enumerate(features)
    ]
    current_rows = [
        make_reading(
            city=str(n),
            feels_like_c=columns["temperature_c"] - 2 if n > 1 else None,
            **columns,
        )
        for n, columns in enumerate(features)
    ]
    predictions = values(
        answer("impute_feels_like", stale_rows + current_rows),
        "city",
        "predicted_c",
        "training_rows",
    )
    assert predictions == [("0", pytest.approx(-2), 78), ("1", pytest.approx(-1), 78)]


def test_climate_clusters_use_small_partitions(answer):
    loads = [
        ("Aldmoor", 5.0),
        ("Aldmoor", 10.0),
        ("Brine", 10.0),
        ("Cove", 10.0),
        ("Cove", 30.0),
    ]
    rows = [
        row
        for city, temperature in loads
        for row in make_hourly_series(
            FIRST_HOUR, "temperature_c", [temperature] * 24, city=city
        )
    ]
    _, means, clusters = zip(
        *values(answer("climate_clusters", rows), "city", "avg_temp_c", "cluster")
    )
    assert means == (10.0, 10.0, 30.0) and clusters in {(0, 0, 1), (1, 1, 0)}


def test_rain_spells_use_small_partitions(answer):
    rows = make_hourly_series(
        FIRST_HOUR, "precipitation_mm", [9.0] * 80, run_date="2026-05-24"
    )
    rows += make_hourly_series(
        FIRST_HOUR, "precipitation_mm", [1.0] * 30 + [0.0] + [2.0] * 49
    )
    assert values(answer("rain_spells", rows), "hours", "total_rain_mm") == [
        (30, 30.0),
        (49, 98.0),
    ]


def test_hour_blocks_are_not_coalesced_into_large_partitions(
    spark, answer, monkeypatch
):
    monkeypatch.setattr(patterns, "_joined_across_blocks", lambda df: df)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    rows = [
        make_reading(city=str(i), precipitation_mm=1.0)
        for i in range(num_tasks * ROWS_PER_TASK)
    ]
    partition_sizes = count_rows_per_partition(answer("rain_spells", rows))
    assert max(partition_sizes) < 3 * ROWS_PER_TASK and sum(partition_sizes) == len(
        rows
    )


def test_rolling_trend_uses_small_partitions(answer):
    rows = make_hourly_series(
        FIRST_HOUR, "temperature_c", [40.0] * 72, run_date="2026-05-24"
    )
    rows += make_hourly_series(
        FIRST_HOUR, "temperature_c", [10.0] * 24 + [20.0] * 24 + [30.0] * 24
    )
    trend = values(answer("rolling_weather_trend", rows), "hours_7d", "avg_temp_7d_c")
    assert trend == [(24, 10.0), (48, 15.0), (72, 20.0)]


def test_daily_aggregation_runs_only_after_hourly_rows_are_colocated(answer):
    trend_df = answer(
        "rolling_weather_trend",
        make_hourly_series(FIRST_HOUR, "temperature_c", [10.0] * 144),
    )
    _, aggregate_stage, dedup_stage, _ = (
        trend_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "HashAggregate" in aggregate_stage and "HashAggregate" not in dedup_stage
