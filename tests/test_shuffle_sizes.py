"""Shuffle partitions must grow in number, not in size, as the input grows, regardless of the session's setting."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import shaping
from skyledger.operators.weather import models
from skyledger.plans.catalogue import discover_queries
from skyledger.schemas import INPUT_TABLES
from skyledger.sources.tables import ParquetTable
from skyledger.streaming import weather
from tests.builders import make_arrow_table, make_reading, make_response, values

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_shuffle_partition_counts(df) -> set[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE_REQUIREMENTS", plan
            ),
        )
    )


@pytest.fixture
def query(spark, tmp_path, settings, monkeypatch):
    """Return a query runner over 12 single-reading files, with 2 rows per task and 2 session shuffle partitions."""
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            INITIAL_PARTITION_NUM_KEY: "2",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    spark.conf.unset(INITIAL_PARTITION_NUM_KEY)
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 2)
    readings_dir = tmp_path / "hourly_readings.parquet"
    readings_dir.mkdir()
    for file_index in range(12):
        arrow_table = make_arrow_table(
            INPUT_TABLES["hourly_readings"], [make_reading(city=str(file_index))]
        )
        pq.write_table(arrow_table, readings_dir / f"{file_index}.parquet")
    pq.write_table(
        make_arrow_table(INPUT_TABLES["weather_responses"], [make_response()]),
        tmp_path / "weather_responses.parquet",
    )
    return lambda name: discover_queries()[name](spark, str(tmp_path))


@pytest.fixture
def tasks_before(monkeypatch):
    """Return a helper that spies on a function and records the shuffle partition counts of its input DataFrame."""

    def install_spy(target, name: str, arg_index: int = 0) -> list[set[int]]:
        partition_counts = []
        original_func = getattr(target, name)

        def spy(*args):
            partition_counts.append(get_shuffle_partition_counts(args[arg_index]))
            return original_func(*args)

        monkeypatch.setattr(target, name, spy)
        return partition_counts

    return install_spy


@pytest.mark.parametrize(
    ("first", "wanted", "tasks"), [(8, 0, 8), (8, 20, 20), (50, 20, 50), (4, 6, 8)]
)
def test_ensure_min_shuffle_partitions_never_reduces_count(
    spark, settings, first, wanted, tasks
):
    settings(
        {"spark.sql.shuffle.partitions": "8", INITIAL_PARTITION_NUM_KEY: str(first)}
    )
    shaping.ensure_min_shuffle_partitions(spark, wanted)
    assert get_shuffle_partition_counts(
        spark.range(0, 9, 1, 3).selectExpr("id % 2").distinct()
    ) == {tasks}


@pytest.mark.parametrize(("wanted", "tasks"), [(0, 8), (6, 8), (20, 20)])
def test_min_shuffle_partitions_applies_when_coalescing_is_disabled(
    spark, settings, many_tasks, wanted, tasks
):
    settings({"spark.sql.shuffle.partitions": "8", INITIAL_PARTITION_NUM_KEY: "50"})
    shaping.ensure_min_shuffle_partitions(spark, wanted)
    assert get_shuffle_partition_counts(
        spark.range(0, 9, 1, 3).selectExpr("id % 2").distinct()
    ) == {tasks}


@pytest.mark.parametrize(
    ("size", "tasks", "after"),
    [("1g", 2, str(64 << 20)), ("1g", 1, "1g"), ("8m", 2, "8m")],
)
def test_advisory_partition_size_is_capped_only_for_multiple_partitions(
    spark, settings, size, tasks, after
):
    settings({ADVISORY_PARTITION_SIZE_KEY: size})
    shaping.ensure_min_shuffle_partitions(spark, tasks)
    assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == after


def test_default_advisory_partition_size_is_left_unset(spark, settings):
    settings({ADVISORY_PARTITION_SIZE_KEY: "1g"})
    spark.conf.unset(ADVISORY_PARTITION_SIZE_KEY)
    shaping.ensure_min_shuffle_partitions(spark, 2)
    assert ADVISORY_PARTITION_SIZE_KEY not in spark.conf.getAll


def test_forecast_error_partitions_scale_with_history_size(query):
    assert get_shuffle_partition_counts(query("forecast_error_by_lead")) == {6}


def test_latest_conditions_partitions_match_batch_partitions(query, tasks_before):
    partition_counts = tasks_before(weather, "cached")
    assert query("stream_latest_conditions").count() == 12
    assert partition_counts == [{12}]


def test_overwrite_days_partitions_scale_with_refetched_hours(query, tasks_before):
    partition_counts = tasks_before(ParquetTable, "amend", 1)
    assert query("overwrite_days").count() == 14
    assert partition_counts == [{84}]


def test_revision_history_partitions_scale_with_history_size(query):
    assert get_shuffle_partition_counts(query("revision_history")) == {6}


def test_dominant_condition_partitions_scale_with_history_size(query):
    assert get_shuffle_partition_counts(query("dominant_daily_condition")) == {6}


def test_training_data_partitions_scale_with_history_size(query, tasks_before):
    partition_counts = tasks_before(models, "checkpointed")
    assert query("impute_feels_like").count() == 0
    assert partition_counts == [{6}]


@pytest.mark.parametrize(
    "session",
    [
        {"spark.sql.adaptive.enabled": "false"},
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"},
    ],
    ids=["not adaptive", "never merged", "merged by size"],
)
def test_training_data_is_sorted_in_small_partitions_for_any_aqe_config(
    spark, tmp_path, settings, monkeypatch, session
):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            INITIAL_PARTITION_NUM_KEY: "2",
            ADVISORY_PARTITION_SIZE_KEY: "1g",
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1", **session})
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(shaping, "SHUFFLE_BYTES_PER_TASK", 1024)
    rows_per_partition = []
    original_checkpointed = models.checkpointed

    def checkpoint_spy(df):
        checkpointed_df = original_checkpointed(df)
        rows_per_partition.extend(
            values(checkpointed_df.groupBy(spark_partition_id()).count(), "count")
        )
        return checkpointed_df

    monkeypatch.setattr(models, "checkpointed", checkpoint_spy)
    feature_rows = [
        {"temperature_c": n % 7, "humidity_pct": 50 + n % 5, "windspeed_kmh": n % 3}
        for n in range(400)
    ]
    rows = [
        make_reading(
            city=str(n),
            feels_like_c=features["temperature_c"] - 2 if n > 1 else None,
            **features,
        )
        for n, features in enumerate(feature_rows)
    ]
    pq.write_table(
        make_arrow_table(INPUT_TABLES["hourly_readings"], rows),
        tmp_path / "hourly_readings.parquet",
    )
    predictions = values(
        discover_queries()["impute_feels_like"](spark, str(tmp_path)),
        "city",
        "predicted_c",
        "training_rows",
    )
    assert predictions == [("0", pytest.approx(-2), 398), ("1", pytest.approx(-1), 398)]
    assert max(rows_per_partition) < 100 and sum(rows_per_partition) == 400


def test_climate_clusters_partitions_scale_with_history_size(query, tasks_before):
    partition_counts = tasks_before(models, "with_cluster")
    assert query("climate_clusters").count() == 0
    assert partition_counts == [{6}]


def test_rain_spells_partitions_scale_with_history_size(query):
    assert get_shuffle_partition_counts(query("rain_spells")) == {6}


def test_rolling_trend_partitions_scale_with_history_size(query):
    assert get_shuffle_partition_counts(query("rolling_weather_trend")) == {6}


def test_stream_daily_weather_partitions_scale_with_batch_size(query, tasks_before):
    partition_counts = tasks_before(ParquetTable, "upsert", 1)
    assert query("stream_daily_weather").count() == 12
    assert partition_counts == [{6}]
