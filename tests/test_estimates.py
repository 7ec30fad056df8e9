"""Test sketches, sampling and models against brute-force results or held-out data."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from skyledger.operators.clustering import with_cluster
from skyledger.operators.marketing import feed, insights
from skyledger.operators.weather import models
from skyledger.plans.catalogue import discover_queries
from skyledger.plans.marketing_inputs import load_weekly_values
from skyledger.plans.sql import load_sql
from tests.builders import (
    REFRESH_DATE,
    at,
    make_df,
    pull,
    make_reading,
    make_hourly_series,
    table,
    values,
)
from tests.comparing import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def query(spark, data_dir, name) -> pd.DataFrame:
    return discover_queries()[name](spark, data_dir).toArrow().to_pandas()


def run_reference_sql(data_dir, name) -> pd.DataFrame:
    return run_sql(data_dir, load_sql(name)).to_pandas()


def assert_quantiles(row, population, quantiles):
    assert row.value_count == len(population)
    for name, quantile in quantiles.items():
        estimate = getattr(row, name)
        is_equal = np.isclose(population, estimate, rtol=1e-9, atol=0)
        assert ((population < estimate) & ~is_equal).mean() <= quantile + 0.01
        assert ((population < estimate) | is_equal).mean() >= quantile - 0.01


def test_weather_percentile_rank_error_is_within_one_percent(spark, data_dir):
    readings = pd.read_parquet(f"{data_dir}/hourly_readings.parquet")
    long_form = readings.melt(
        "city", ["temperature_c", "windspeed_kmh", "precipitation_mm"], "measure"
    ).dropna()
    populations = dict(list(long_form.groupby(["city", "measure"])["value"]))
    result = query(spark, data_dir, "approx_weather_percentiles")
    assert len(result) == len(populations)
    for row in result.itertuples():
        assert_quantiles(
            row,
            populations[row.city, row.measure].to_numpy(),
            {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99},
        )


def test_channel_benchmark_rank_error_is_within_one_percent(spark, data_dir):
    daily = (
        run_reference_sql(data_dir, "latest_pulls")
        .merge(pd.read_parquet(f"{data_dir}/brands.parquet"), "left")
        .fillna({"sector": "unknown"})
    )
    daily["ctr"] = 100 * daily.clicks / daily.impressions.where(daily.impressions > 0)
    daily["open_rate"] = 100 * daily.opens / daily.sends.where(daily.sends > 0)
    daily["cpc"] = daily.spend.astype(float) / daily.clicks.where(daily.clicks > 0)
    long_form = daily.melt(
        ["sector", "channel"], ["ctr", "open_rate", "cpc"], "metric"
    ).dropna()
    populations = dict(
        list(long_form.groupby(["sector", "channel", "metric"])["value"])
    )
    result = query(spark, data_dir, "approx_channel_benchmarks")
    assert len(result) == len(populations)
    for row in result.itertuples():
        assert_quantiles(
            row,
            populations[row.sector, row.channel, row.metric].to_numpy(),
            {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        )


def test_load_coverage_is_within_five_percent(spark, data_dir):
    readings = pd.read_parquet(
        f"{data_dir}/hourly_readings.parquet", columns=["run_date", "city", "hour_ts"]
    )
    first_loads = readings.groupby(["city", "hour_ts"]).run_date.min()
    result = query(spark, data_dir, "approx_load_coverage")
    assert set(result.run_date) == set(readings.run_date)
    for row in result.itertuples():
        batch = readings[readings.run_date == row.run_date]
        cumulative = first_loads[first_loads <= row.run_date]
        expected = [
            len(batch.drop_duplicates()),
            len(cumulative),
            cumulative.index.unique("city").size,
        ]
        assert row.row_count == len(batch)
        assert [
            row.city_hours,
            row.city_hours_to_date,
            row.cities_to_date,
        ] == pytest.approx(expected, rel=0.05, abs=2)


def test_spot_check_samples_unmodified_rows_from_reporting_week(spark, data_dir):
    candidates = run_reference_sql(data_dir, "latest_pulls").query("week == -1")
    sample = query(spark, data_dir, "spot_check_sample")
    group_sizes = candidates.groupby(["brand", "channel"]).size()
    assert (
        len(sample.merge(candidates))
        == len(sample.drop_duplicates(["campaign_id", "report_date"]))
        == len(sample)
    )
    assert sample.groupby(["brand", "channel"]).size().equals(group_sizes.clip(upper=3))
    assert (sample.groupby(["brand", "channel"]).candidates.max() == group_sizes).all()


def test_spot_check_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [
        pull(brand, day=day, brand=str(brand), clicks=day)
        for brand in range(700)
        for day in range(7)
    ]

    def draw_sample(pulls, seed):
        sample_df = feed.spot_check_sample(
            feed.latest_pulls(table(spark, "channel_feed", pulls)),
            REFRESH_DATE,
            1,
            seed,
        )
        return values(sample_df, "report_date", "campaign_id")

    sample = draw_sample(rows, 1)
    assert sample == draw_sample(rows[::-1] + rows[:999], 1) != draw_sample(rows, 2)
    assert list(Counter(day for day, _ in sample).values()) == pytest.approx(
        [100] * 7, abs=35
    )


def test_imputation_matches_numpy_least_squares(spark, data_dir):
    valid = run_reference_sql(data_dir, "dedupe_hourly").query(
        "-90 <= temperature_c <= 60 and 0 <= humidity_pct <= 100 and windspeed_kmh >= 0"
    )
    features = valid[["temperature_c", "humidity_pct", "windspeed_kmh"]].assign(
        one=1, both=valid.temperature_c * valid.humidity_pct
    )
    train_mask = valid.feels_like_c.between(-90, 60)
    fitted = valid.assign(
        wanted=features
        @ np.linalg.lstsq(features[train_mask], valid.feels_like_c[train_mask])[0]
    )
    result = query(spark, data_dir, "impute_feels_like").merge(
        fitted[fitted.feels_like_c.isna()], "outer"
    )
    assert set(result.training_rows) == {train_mask.sum()}
    assert list(result.predicted_c) == pytest.approx(list(result.wanted), abs=1e-8)


@pytest.mark.parametrize(
    "wind",
    [lambda i: 5.0, lambda i: 0.3 * i + 1],
    ids=["constant", "follows temperature"],
)
def test_imputation_returns_null_for_collinear_features(spark, wind):
    rows = [
        make_reading(
            city=str(i),
            temperature_c=float(i),
            humidity_pct=float(i * i % 17),
            windspeed_kmh=wind(i),
        )
        for i in range(30)
    ]
    imputed_df = models.impute_feels_like(
        table(spark, "hourly_readings", [*rows, make_reading(feels_like_c=None)])
    )
    assert values(imputed_df, "predicted_c", "training_rows") == [(None, 30)]


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def best_known_inertia(points, k):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(100):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(points, labels))
    return best_inertia


def test_climate_cluster_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    valid = run_reference_sql(data_dir, "dedupe_hourly").query(
        "-90 <= temperature_c <= 60 and 0 <= humidity_pct <= 100 and windspeed_kmh >= 0 and precipitation_mm >= 0"
    )
    by_city = valid.assign(rainy=valid.precipitation_mm > 0).groupby("city")
    climates = by_city[
        ["temperature_c", "humidity_pct", "windspeed_kmh", "rainy"]
    ].mean()[by_city.size() >= 24]
    result = query(spark, data_dir, "climate_clusters").set_index("city").sort_index()
    points = ((climates - climates.mean()) / climates.std(ddof=0)).to_numpy()
    assert result.drop(columns="cluster").to_numpy() == pytest.approx(
        climates.to_numpy()
    )
    assert set(result.cluster) == set(range(5))
    assert within_cluster_sum_of_squares(
        points, result.cluster.to_numpy()
    ) <= 1.1 * best_known_inertia(points, 5)


def test_clustering_isolates_outlier_regardless_of_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id", "if(id = 7, 1e6, sin(id)) AS x", "cos(id * 3) AS y", "0.1D AS constant"
    )
    first, second = (
        values(
            with_cluster(df.repartition(n), ["x", "y", "constant"], 5), "id", "cluster"
        )
        for n in (1, 6)
    )
    assert first == second
    assert Counter(cluster for _, cluster in first)[first[7][1]] == 1


def test_clustering_large_input_is_partition_invariant_with_low_inertia(
    spark, many_tasks
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9, 4))[rng.integers(9, size=4_000)] * 3 + rng.normal(
        size=(4_000, 4)
    )
    df = make_df(
        spark,
        "id long, a double, b double, c double, d double",
        [(i, *p) for i, p in enumerate(points)],
    )
    first, second = (
        values(with_cluster(df.repartition(n), list("abcd"), 5), "id", "cluster")
        for n in (2, 7)
    )
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    assert first == second
    assert within_cluster_sum_of_squares(
        scaled, np.array(first)[:, 1]
    ) <= 1.1 * best_known_inertia(scaled, 5)


def test_cluster_count_is_capped_by_distinct_points(spark):
    clustered_df = with_cluster(
        make_df(spark, "x double", [(1.0,), (1.0,), (2.0,)]), ["x"], 5
    )
    assert values(clustered_df.distinct(), "cluster") == [0, 1]


def test_rain_prediction_is_no_worse_than_persistence_on_held_out_hours(
    spark, data_dir
):
    hourly = (
        run_reference_sql(data_dir, "dedupe_hourly")
        .dropna(subset="precipitation_mm")
        .eval("raining = precipitation_mm > 0")
    )
    next_hour_labels = pd.DataFrame(
        {
            "city": hourly.city,
            "hour_ts": hourly.hour_ts - timedelta(hours=1),
            "rained_next": hourly.raining,
        }
    )
    examples = hourly[["city", "hour_ts", "raining"]].merge(next_hour_labels)
    held_out = examples.hour_ts >= at("2026-05-19T00:00")
    result = query(spark, data_dir, "predict_rain_next_hour")
    scored = result.merge(examples[held_out])
    persistence = scored.raining.map(
        examples[~held_out].groupby("raining").rained_next.mean()
    )
    assert len(scored) == len(result) == held_out.sum()
    assert scored.probability.between(0, 1).all()
    model_brier, baseline_brier = (
        ((pred - scored.rained_next) ** 2).mean()
        for pred in (scored.probability, persistence)
    )
    assert model_brier <= 1.05 * baseline_brier


def test_rain_prediction_does_not_leak_future_data(spark):
    def predict_first_hour(future_precipitation):
        rows = make_hourly_series(
            "2026-05-25T00:00",
            "precipitation_mm",
            [0.0, 1.0, 1.0] * 8 + [1.0] + [future_precipitation] * 9,
        )
        scored_df = models.predict_rain_next_hour(
            table(spark, "hourly_readings", rows), REFRESH_DATE
        )
        return values(scored_df, "hour_ts", "probability")[0]

    assert predict_first_hour(0.0) == predict_first_hour(5.0)


def test_robust_baseline_matches_iterative_huber_estimate(spark, data_dir):
    daily = run_sql(
        data_dir,
        f"""SELECT brand, channel, sum(above) / coalesce(max(unit), nullif(sum(below), 0)) AS value
        FROM ({load_sql("pulled_terms")}) WHERE week < -1 GROUP BY brand, channel, report_date""",
    ).to_pandas()
    expected = {}
    for key, series in daily.dropna().groupby(["brand", "channel"])["value"]:
        location = median = series.median()
        scale = 1.4826 * (series - median).abs().median()
        for _ in range(300):
            location = (
                series.to_numpy()
                .clip(location - 1.5 * scale, location + 1.5 * scale)
                .mean()
            )
        if len(series) >= 7:
            expected[key] = pytest.approx(
                (len(series), median, scale, location), rel=1e-10
            )
    result = query(spark, data_dir, "robust_channel_baseline")
    assert {row[:2]: row[2:] for row in result.itertuples(index=False)} == expected


def test_forecast_is_no_worse_than_naive_baseline(spark, data_dir):
    weekly = run_reference_sql(data_dir, "weekly_channel_metrics").pivot(
        index=["brand", "channel"], columns="week", values="value"
    )
    weekly = weekly.dropna(subset=[-4, -3, -2])
    result = (
        query(spark, data_dir, "forecast_channel_metric")
        .set_index(["brand", "channel"])
        .sort_index()
    )

    def smape(forecast):
        return ((forecast - weekly[-1]).abs() / (forecast.abs() + weekly[-1]))[
            weekly[-1] > 0
        ].mean()

    assert result.index.equals(weekly.index)
    assert list(result.actual) == pytest.approx(list(weekly[-1]), nan_ok=True)
    assert np.isfinite(result.forecast).all()
    assert smape(result.forecast) <= smape(weekly[-2]) + (
        0.01 if len(weekly) >= 100 else 0.05
    )


def test_forecast_does_not_leak_target_week(spark, awkward_dir):
    weekly_df = load_weekly_values(spark, awkward_dir, REFRESH_DATE)
    with_target_df, without_target_df = (
        insights.forecast_metric(df).drop("actual")
        for df in (weekly_df, weekly_df.where(col("week") < -1))
    )
    assert values(with_target_df) == values(without_target_df)
