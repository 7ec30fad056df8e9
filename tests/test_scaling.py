"""Tests for shuffle counts and partition sizes in the jobs that process historical data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from skyledger.jobs import upkeep
from skyledger.jobs.figures import BucketedPulls
from skyledger.jobs.layouts import hourly_table, readings_table
from skyledger.jobs.publishing import PublicationStore
from skyledger.operators.shaping import limit_scan_partition_size
from skyledger.operators.weather.history import duplicate_inflation
from skyledger.plans.catalogue import discover_queries
from skyledger.schemas import HOURLY_READINGS, STRING
from skyledger.sources import tables
from skyledger.streaming import weather
from tests.builders import (
    REFRESH_DATE,
    make_arrow_table,
    expected,
    payload,
    pull,
    make_reading,
    make_response,
    table,
    values,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def broadcasts_other_rows_without_shuffle(plan: str) -> bool:
    plan_above_join, anti_join_node, _ = re.split(
        "(.*LeftAnti.*|\\Z)", plan, maxsplit=1
    )
    return "BroadcastHashJoin" in anti_join_node and shuffles(plan_above_join) == 0


@pytest.fixture
def writes(monkeypatch):
    """Record the physical plan of each Parquet write, in call order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


@pytest.fixture
def history(spark):
    return table(
        spark,
        "hourly_readings",
        [make_reading("2026-05-26T09:00", city) for city in ("Aldmoor", "Brine")],
    )


@pytest.fixture
def refetch(spark):
    return table(spark, "weather_responses", [make_response()])


def test_append_and_overwrite_shuffle_history_once_without_derived_columns(
    spark, tmp_path, history, refetch, writes, many_tasks
):
    target_table = hourly_table(spark, str(tmp_path))
    upkeep.append_history(target_table, history)
    upkeep.overwrite_days(target_table, refetch)
    append_plan, staging_plan, publish_plan = writes
    assert (
        shuffles(append_plan) == 1
        and "wind_category" not in append_plan.partition("Exchange")[2]
    )
    assert (
        broadcasts_other_rows_without_shuffle(staging_plan)
        and shuffles(publish_plan) == 0
    )


@pytest.mark.parametrize("keys", [1, 2])
def test_overwrite_days_gives_same_result_when_keys_exceed_broadcast_limit(
    spark, tmp_path, history, monkeypatch, keys
):
    monkeypatch.setattr(tables, "_MAX_BROADCAST_KEYS", keys)
    target_table = hourly_table(spark, str(tmp_path))
    upkeep.append_history(target_table, history)
    responses = table(
        spark,
        "weather_responses",
        [make_response(1, payload(25)), make_response(2, city="Cove")],
    )
    upkeep.overwrite_days(target_table, responses)
    assert values(target_table.read().groupBy("city", "date").count()) == [
        ("Aldmoor", "2026-05-26", 24),
        ("Aldmoor", "2026-05-27", 1),
        ("Brine", "2026-05-26", 1),
        ("Cove", "2026-05-26", 2),
    ]


def test_seed_shuffles_once_and_upsert_does_not_shuffle_unaffected_cities(
    spark, tmp_path, history, refetch, writes, many_tasks
):
    store = upkeep.LatestReadingsStore(spark, str(tmp_path))
    store.seed(history)
    store.upsert(refetch, "wednesday")
    seed_plan, staging_plan, _ = writes
    assert shuffles(seed_plan) == 1 and broadcasts_other_rows_without_shuffle(
        staging_plan
    )
    assert (
        values(store.after("wednesday"), "action")
        == ["inserted"] * 2 + ["untouched"] * 2
    )


def test_backfill_splits_large_load_across_tasks_without_mixing_run_dates(
    spark, tmp_path
):
    rows = [make_reading(city=str(i)) for i in range(500)] + [
        make_reading(run_date="2026-05-23")
    ]
    upkeep.backfill_daily_loads(
        readings_table(spark, str(tmp_path)),
        table(spark, "hourly_readings", rows),
        rows_per_task=100,
    )
    run_dates_per_file = [
        pq.read_table(file)["run_date"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(map(len, run_dates_per_file)) == 501
        and max(map(len, run_dates_per_file)) < 150
    )
    assert all(len(set(run_dates)) == 1 for run_dates in run_dates_per_file)


def test_pulls_and_readings_are_merged_without_redundant_shuffles(
    spark, tmp_path, history, writes
):
    BucketedPulls(spark, f"{tmp_path}/pulls", "city", 2).merge(
        table(spark, "channel_feed", [pull(1), pull(2)])
    )
    upkeep.merge_current(readings_table(spark, f"{tmp_path}/hours"), history)
    assert list(map(shuffles, writes)) == [2, 1]


def test_rollup_aggregates_before_joining_to_affected_days(
    spark, tmp_path, history, monkeypatch, many_tasks
):
    rollup = upkeep.DailyRollup(spark, str(tmp_path))
    upserted_dfs = []
    rollup.apply(history)
    monkeypatch.setattr(
        tables.ParquetTable, "upsert", lambda _, df, keys: upserted_dfs.append(df)
    )
    rollup.apply(table(spark, "hourly_readings", [make_reading("2026-05-26T10:00")]))
    (daily_df,) = upserted_dfs
    assert get_executed_plan(daily_df).index("Join") < get_executed_plan(
        daily_df
    ).index("Aggregate")
    assert values(daily_df, "city", "hours") == [("Aldmoor", 2)]


@pytest.fixture
def one_default_split(tmp_path, settings):
    """Write twelve history files that fit in one default-sized scan partition, given Spark's 4 MB open cost per file."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "128MB",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    table_dir = tmp_path / "hourly_readings.parquet"
    table_dir.mkdir()
    for i in range(12):
        pq.write_table(
            make_arrow_table(HOURLY_READINGS, [make_reading(city=str(i))]),
            table_dir / f"{i}.parquet",
        )
    return str(tmp_path)


@pytest.mark.parametrize("smaller", ["1m", "512KB", "4096b", "4096"])
def test_limit_scan_partition_size_preserves_smaller_setting(spark, settings, smaller):
    settings({"spark.sql.files.maxPartitionBytes": smaller})
    limit_scan_partition_size(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == smaller


SORTING_QUERIES = [
    "dedupe_hourly",
    "forecast_error_by_lead",
    "revision_history",
    "dominant_daily_condition",
    "impute_feels_like",
    "climate_clusters",
    "rain_spells",
    "rolling_weather_trend",
]


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_sorting_query_scans_history_in_small_partitions(
    spark, one_default_split, monkeypatch, name
):
    scans, original_read = [], DataFrameReader.parquet

    def read_spy(*args):
        scans.append(original_read(*args))
        return scans[-1]

    monkeypatch.setattr(DataFrameReader, "parquet", read_spy)
    discover_queries()[name](spark, one_default_split)
    assert scans[0].rdd.getNumPartitions() == 3


SORTING_STREAMS = [
    ("stream_dedupe_hourly", "merge_current"),
    ("stream_latest_conditions", "latest_conditions"),
]


@pytest.mark.parametrize(("name", "step"), SORTING_STREAMS)
def test_stream_splits_large_micro_batch_into_small_partitions(
    spark, one_default_split, monkeypatch, name, step
):
    partition_counts = []
    original_step = getattr(weather, step)

    def step_spy(*args):
        partition_counts.append(args[-1].rdd.getNumPartitions())
        return original_step(*args)

    monkeypatch.setattr(weather, step, step_spy)
    assert discover_queries()[name](spark, one_default_split).count() == 12
    assert partition_counts[0] == 3


def test_overwrite_days_on_readings_table_does_not_shuffle_existing_rows(
    spark, tmp_path, history, refetch, writes
):
    target_table = readings_table(spark, str(tmp_path), date=STRING)
    target_table.append(history)
    upkeep.overwrite_days(target_table, refetch)
    _, staging_plan, publish_plan = writes
    assert (
        broadcasts_other_rows_without_shuffle(staging_plan)
        and staging_plan.count("FileScan") == 1
        and shuffles(publish_plan) == 0
    )


def test_append_missing_does_not_broadcast_existing_keys(
    spark, tmp_path, history, writes
):
    target_table = readings_table(spark, str(tmp_path))
    for _ in range(2):
        target_table.append_missing(history, ["city", "hour_ts"])
    assert "LeftAnti" in writes[-1] and "Broadcast" not in writes[-1]
    assert target_table.read().count() == 2


def test_duplicate_inflation_shuffles_readings_once(spark):
    loads = [
        ("21", 1.0),
        ("21", 1.0),
        ("22", None),
        ("22", None),
        ("23", 4.0),
        ("23", 2.0),
    ]
    rows = [
        make_reading(run_date=f"2026-05-{day}", precipitation_mm=rain)
        for day, rain in loads
    ]
    rows += [
        make_reading("2026-05-22T01:00", latitude=latitude, precipitation_mm=None)
        for latitude in (None, 1.0)
    ]
    inflation_df = duplicate_inflation(table(spark, "hourly_readings", rows))
    assert shuffles(get_executed_plan(inflation_df).rpartition("partial_sum")[2]) == 1
    assert values(inflation_df) == [("Aldmoor", 8, 2, 2, 1, 8.0, 4.0)]


def test_scorecards_are_partitioned_by_brand_only_when_enabled(spark, tmp_path):
    uploads = table(spark, "export_files", [])
    channels = table(
        spark, "brand_channels", [expected(brand=f"brand{i}") for i in range(30)]
    )

    def refresh_and_list_files(store):
        store.refresh_scorecards(uploads, channels, REFRESH_DATE)
        assert store.read_scorecards(REFRESH_DATE).count() == 30
        assert values(store.read_scorecards(REFRESH_DATE, "brand7"), "brand") == [
            "brand7"
        ]
        return list((tmp_path / "scorecards").rglob("*.parquet"))

    assert len(refresh_and_list_files(PublicationStore(spark, str(tmp_path)))) == 1
    per_brand_files = refresh_and_list_files(
        PublicationStore(spark, str(tmp_path), folder_per_brand=True)
    )
    assert {file.parent.name for file in per_brand_files} == {
        f"folder=brand{i}" for i in range(30)
    }


def test_daily_stream_shuffles_readings_once(spark, one_default_split, writes):
    assert (
        values(
            discover_queries()["stream_daily_weather"](spark, one_default_split),
            "hours",
        )
        == [1] * 12
    )
    assert shuffles(writes[0]) == 1
