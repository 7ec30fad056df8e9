"""Partition sizing, skew handling and helpers that avoid redundant computation."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    pmod,
    spark_partition_id,
    xxhash64,
)

SCAN_BYTES_PER_TASK = 16 << 20
SHUFFLE_BYTES_PER_TASK = 64 << 20
ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 10_000


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Cap the session's file scan partition size at ``SCAN_BYTES_PER_TASK``, keeping any smaller value.

    A reading takes about five bytes in Parquet and thirty times that in a sort, so Spark's default gives a task
    gigabytes of rows. Spark has no per-scan option for this, and reads the setting only at query execution time.
    """
    cap_byte_setting(spark, "spark.sql.files.maxPartitionBytes", SCAN_BYTES_PER_TASK)


def cap_byte_setting(spark: SparkSession, setting: str, limit: int) -> None:
    """Cap a byte-size session setting at ``limit`` bytes, keeping any smaller value."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(setting).strip().lower()
    ).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") > limit:
        spark.conf.set(setting, limit)


def ensure_min_shuffle_partitions(spark: SparkSession, tasks: int) -> None:
    """Ensure the session's shuffles start with at least ``tasks`` partitions.

    Adaptive query execution (AQE) coalesces small partitions but never splits those of a window or an aggregate,
    so with a fixed partition count each would grow with the input. Unlike a repartition, this still lets Spark
    discard a hot key's surplus rows before the shuffle.

    Coalescing to a large advisory size would undo this, so that size is capped at ``SHUFFLE_BYTES_PER_TASK``.
    With coalescing disabled, Spark ignores the initial partition count, so ``spark.sql.shuffle.partitions``
    is raised instead.
    """
    setting = "spark.sql.shuffle.partitions"
    shuffle_partitions = int(spark.conf.get(setting))
    if _is_aqe_coalescing_enabled(spark):
        setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        if tasks > 1:
            cap_byte_setting(
                spark,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                SHUFFLE_BYTES_PER_TASK,
            )
    if tasks > int(spark.conf.get(setting, None) or shuffle_partitions):
        spark.conf.set(setting, max(tasks, shuffle_partitions))


def _is_aqe_coalescing_enabled(spark: SparkSession) -> bool:
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(spark.conf.get(key).strip().lower() == "true" for key in config_keys)


def estimate_partition_count(rows: int) -> int:
    """Return the number of partitions needed to sort ``rows`` rows in memory."""
    return math.ceil(rows / ROWS_PER_TASK)


def tune_shuffle_partitions(rows: DataFrame, expansion_factor: int = 1) -> None:
    """Call ``ensure_min_shuffle_partitions`` with a partition count estimated from the input's row count.

    The input should be cheap to count. ``expansion_factor`` is the approximate number of output rows per input row.
    """
    ensure_min_shuffle_partitions(
        rows.sparkSession, estimate_partition_count(rows.count() * expansion_factor)
    )


def repartition_for_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split a freshly scanned table into partitions small enough to sort before and after a shuffle on ``keys``.

    No setting splits a Parquet row group, which can hold tens of millions of rows. If a partition would exceed
    twice ``ROWS_PER_TASK``, several tasks read each split and each keeps one hash bucket of the keys. This is cheaper
    than an extra shuffle, and Spark can still discard a key's surplus rows before the next shuffle.
    """
    partition_sizes = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_rows = (
        count or 0
        for count in partition_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    ensure_min_shuffle_partitions(
        rows.sparkSession, estimate_partition_count(total_rows)
    )
    num_buckets = math.ceil(estimate_partition_count(max_rows) / 2)
    if num_buckets <= 1:
        return rows
    bucket = pmod(xxhash64(*keys), num_buckets)
    return reduce(
        DataFrame.union,
        (rows.filter(bucket == bucket_id) for bucket_id in range(num_buckets)),
    )


def batch_by_size(
    sizes: Mapping[str, int], limit: int
) -> Iterator[tuple[list[str], int]]:
    """Yield (names, total size) batches in name order. Only a single-name batch can exceed ``limit``."""
    batch, batch_size = [], 0
    for name, size in sorted(sizes.items()):
        if batch and batch_size + size > limit:
            yield batch, batch_size
            batch, batch_size = [], 0
        batch.append(name)
        batch_size += size
    if batch:
        yield batch, batch_size


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so an expensive expression is evaluated once.

    The optimizer pushes a filter through a projection by inlining the expression into the filter. It cannot
    do that with the output of a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a freshly scanned table if it has fewer partitions than the default parallelism.

    Compressed text is small on disk but slow to parse. An input with enough partitions is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def repartition_by_key_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` into partitions of at most about ``ROWS_PER_TASK`` rows.

    The input should be cheap to rescan. Equal and adjacent keys are co-located, so one shuffle serves both a window
    over the keys and a write or aggregation by the first key. Downstream shuffles are sized for the same row count.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    ensure_min_shuffle_partitions(
        rows.sparkSession, estimate_partition_count(row_count)
    )
    num_partitions = max(
        1,
        min(parallelism, row_count // _MIN_ROWS_PER_TASK),
        estimate_partition_count(row_count),
    )
    return rows.repartitionByRange(num_partitions, *keys)


def repartition_by_allocation(
    rows: DataFrame, group: Column, allocations: Sequence[tuple[Sequence[str], int]]
) -> DataFrame:
    """Hash the rows of each allocation, given as (``group`` values, partition count), across dedicated partitions."""
    partition_counts = [count for _, count in allocations]
    offsets = accumulate(partition_counts, initial=0)
    partition_ranges = [
        (name, offset, count)
        for (names, count), offset in zip(allocations, offsets)
        for name in names
    ]
    lookup = rows.sparkSession.createDataFrame(
        partition_ranges, "_group string, _first_task int, _tasks int"
    )
    partition_id = col("_first_task") + pmod(F.hash(*rows.columns), "_tasks")
    joined = rows.join(broadcast(lookup), group == col("_group"))
    return joined.repartitionById(sum(partition_counts), partition_id).select(
        *rows.columns
    )


def join_skewed_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, allowing AQE to split a hot key across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. An extra join key, hashed from the others, ensures both.
    """
    left, right = (
        df.withColumn("key_hash", xxhash64(*keys)) for df in (rows, aggregated)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")
