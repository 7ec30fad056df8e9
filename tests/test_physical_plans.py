"""Tests for the physical plan properties that let queries scale to very large or skewed inputs."""

import re

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from skyledger.jobs.layouts import readings_table
from skyledger.operators.marketing.weather_impact import enrich_campaign_days
from skyledger.operators.shaping import join_skewed_aggregate
from skyledger.plans.catalogue import discover_queries
from tests.builders import pull, make_reading, table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df._jdf.queryExecution().toRdd().count()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def query(spark, data_root, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    return lambda name: discover_queries()[name](spark, str(data_root / "sf0.001"))


@pytest.fixture
def small_cluster_limits(settings):
    """Disable auto-broadcast and lower the AQE size thresholds so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("daily_summary", r"PushedFilters: \[[^]]*GreaterThanOrEqual\(hour_ts"),
        (
            "channel_cards",
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(report_date,2026-05-12",
        ),
        ("write_partitioned_history", r"PartitionFilters: \[[^]]*>= 2026-05-21"),
    ],
)
def test_date_filters_are_pushed_down_to_scan(query, name, pushed):
    assert re.search(pushed, get_executed_plan(query(name)))


def test_reports_prune_unused_columns(query):
    assert "ReadSchema: struct<city:string,windspeed_kmh:double>" in get_executed_plan(
        query("wind_distribution")
    )
    assert "windspeed_kmh" not in get_executed_plan(query("rain_spells"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("derive_hourly_fields", 0),
        ("wettest_days", 1),
        ("daily_summary", 2),
        ("wind_distribution", 2),
        ("rain_spells", 3),
    ],
)
def test_query_has_no_redundant_shuffles(query, name, shuffles):
    assert get_executed_plan(query(name)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "flatten_hourly",
        "extract_variable_subset",
        "payload_schema_drift",
        "ingest_run_summary",
        "ingest_dry_run",
    ],
)
def test_json_is_parsed_in_one_plan_node_without_python_udfs(query, name):
    plan = get_executed_plan(query(name))
    assert sum("from_json" in node for node in plan.splitlines()) == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["rolling_weather_trend", "wow_status"])
def test_duplicates_are_dropped_before_first_shuffle(query, name):
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(query(name)))


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("plan_backfill", "hourly_readings"),
        ("load_check", "hourly_readings"),
        ("temperature_anomalies", "hourly_readings"),
        ("fill_temperature_gaps", "hourly_readings"),
        ("brand_comparison", "channel_feed"),
        ("campaign_movers", "channel_feed"),
        ("forecast_channel_metric", "channel_feed"),
    ],
)
def test_reused_intermediate_result_scans_source_once(query, name, source):
    assert len(re.findall(f"FileScan .*{source}", get_final_plan(query(name)))) == 1


def test_rain_model_scoring_does_not_rescan_training_data(query):
    (scan,) = re.findall("FileScan .*", get_final_plan(query("predict_rain_next_hour")))
    assert "GreaterThanOrEqual(hour_ts" in scan


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_join_with_aggregate_splits_skewed_key(spark, small_cluster_limits, how):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    assert "skew=true" in get_final_plan(
        join_skewed_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    )


def test_campaign_weather_join_splits_skewed_city(spark, small_cluster_limits):
    campaign_metrics_df = (
        table(spark, "channel_feed", [pull(day=3)])
        .withColumn("campaign_id", explode(sequence(lit(0), lit(90_000))))
        .withColumn(
            "city",
            expr("if(campaign_id % 3 = 0, 'Aldmoor', string(campaign_id % 1000))"),
        )
        .repartition(8)
    )
    assert "skew=true" in get_final_plan(
        enrich_campaign_days(
            campaign_metrics_df,
            table(spark, "hourly_readings", [make_reading(), make_reading(city="1")]),
        )
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, small_cluster_limits, tmp_path
):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "timestamp_seconds(0) AS hour_ts", "string(id) AS city"
    )
    readings_table(spark, str(tmp_path)).append(skewed_df)
    assert len(list((tmp_path / "date=1970-01-01").glob("*.parquet"))) >= 4
