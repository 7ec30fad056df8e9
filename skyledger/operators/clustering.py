"""Deterministic k-means clustering that is independent of row order and partitioning.

MLlib's initialisation depends on the partitioning and uses a single run. Here multiple runs are initialised from
all rows with k-means++, using hashes instead of a random number generator. The runs share one pass over the data
per iteration until all have converged, and the lowest-cost run is selected. Only centroids are collected.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.exact import exact_mean, exact_sum, varies
from skyledger.sources.scratch import checkpointed

Centroids = list[list[float]]


def with_cluster(
    df: DataFrame, features: Sequence[str], k: int, num_runs: int = 16, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``cluster`` column assigning each row to one of ``k`` non-empty clusters.

    Features are standardised and must not be null. There are fewer clusters only if there are fewer distinct points.
    """
    df = checkpointed(df)
    if df.isEmpty():
        return df.withColumn("cluster", lit(0))
    points_df = df.withColumn("point", _standardise_features(df, features))
    best_centroids = _run_lloyd_iterations(
        points_df, _init_kmeans_plus_plus(points_df, k, num_runs, seed), len(features)
    )
    return _assign_clusters(points_df, {0: best_centroids}).select(
        *df.columns, "cluster"
    )


def _standardise_features(df: DataFrame, features: Sequence[str]) -> Column:
    feature_stats = df.agg(
        *(array(avg(name), when(varies(name), stddev_pop(name))) for name in features)
    ).first()
    scaled_cols = []
    for name, stats in zip(features, feature_stats):
        # Round to 10 significant digits to remove floating-point noise caused by summation order.
        mean, stddev = (float(f"{stat or 0:.10g}") for stat in stats)
        scaled_cols.append((col(name) - mean) / stddev if stddev else lit(0.0))
    return array(*scaled_cols)


def _assign_clusters(
    points_df: DataFrame, centroids_by_run: Mapping[int, Centroids]
) -> DataFrame:
    """Return one row per point and run (``start``) with the nearest ``cluster`` and squared distance as ``cost``."""
    runs_json = json.dumps(
        [
            {"start": run_id, "centres": centroids}
            for run_id, centroids in centroids_by_run.items()
        ]
    )
    exploded_runs = inline(
        from_json(
            lit(runs_json), "array<struct<start: int, centres: array<array<double>>>>"
        )
    )
    longest_centroid_list = max(centroids_by_run.values(), key=len)
    distances = array(
        *(
            _squared_distance(i, len(centroid))
            for i, centroid in enumerate(longest_centroid_list)
        )
    )
    min_distance = array_min("distances")
    return (
        points_df.select("*", exploded_runs)
        .withColumn("distances", distances.cast("array<double>"))
        .withColumns(
            {
                "cluster": (array_position("distances", min_distance) - 1).cast("int"),
                "cost": min_distance,
            }
        )
    )


def _squared_distance(centroid_index: int, dimensions: int) -> Column:
    """Return the squared distance from ``point`` to one of ``centres``, or null if the index is out of range.

    The sum is unrolled because Spark's code generation does not support higher-order functions.
    """
    diffs = (
        f"(get(centres, {centroid_index})[{axis}] - point[{axis}])"
        for axis in range(dimensions)
    )
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _init_kmeans_plus_plus(
    points_df: DataFrame, k: int, num_runs: int, seed: int
) -> dict[int, Centroids]:
    """Sample each centroid with probability proportional to cost, using exponential keys for weighted sampling."""
    centroids_by_run = {run_id: [] for run_id in range(num_runs)}
    for step in range(k):
        uniform = (
            pmod(xxhash64("point", "start", lit(step), lit(seed)), 2**52) + 1
        ) / 2**52
        weight = coalesce("cost", lit(1.0))
        sampled_point = F.min(struct(-log(uniform) / weight, "point"))["point"]
        for run_id, point in (
            _assign_clusters(points_df, centroids_by_run)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        ):
            centroids_by_run[run_id].append(point)
    return centroids_by_run


def _run_lloyd_iterations(
    points_df: DataFrame, active_runs: Mapping[int, Centroids], dimensions: int
) -> Centroids:
    """Return the best centroids from Lloyd's algorithm. A run ends when its cost stops falling or a cluster empties."""
    mean = array(*(exact_mean(col("point")[i]) for i in range(dimensions))).alias(
        "mean"
    )
    total_cost = exact_sum(col("cost")).alias("cost")
    best_by_run = {
        run_id: (math.inf, centroids) for run_id, centroids in active_runs.items()
    }
    while active_runs:
        clusters_by_run = defaultdict(list)
        for cluster in sorted(
            _assign_clusters(points_df, active_runs)
            .groupBy("start", "cluster")
            .agg(mean, total_cost)
            .collect()
        ):
            clusters_by_run[cluster["start"]].append(cluster)
        improved_runs = {}
        for run_id, centroids in active_runs.items():
            cost = sum(cluster["cost"] for cluster in clusters_by_run[run_id])
            if (
                len(clusters_by_run[run_id]) == len(centroids)
                and cost < best_by_run[run_id][0]
            ):
                best_by_run[run_id] = cost, centroids
                improved_runs[run_id] = [
                    cluster["mean"] for cluster in clusters_by_run[run_id]
                ]
        active_runs = improved_runs
    return min(best_by_run.values())[1]
