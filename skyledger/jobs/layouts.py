"""Partitioning and bucketing layouts for stored tables.

Hourly tables are partitioned by day, the unit in which they are queried and refetched. Daily tables
are much smaller and are partitioned by calendar week to avoid small files. Tables maintained by
streaming jobs are also bucketed, so a micro-batch rewrites only the affected buckets.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.types import DataType, StructType

from skyledger.functions.clock import utc_day
from skyledger.schemas import HOURLY_READINGS, HOURLY_TABLE, build_schema
from skyledger.sources.tables import BucketSpec, CatalogTable, ParquetTable

_HOURLY_SORT_COLUMNS = ("city", "hour_ts")


def day_partitioned_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    timestamp_col: str,
    *sort_by: str
) -> ParquetTable:
    """Return a table partitioned by the UTC date of ``timestamp_col``."""
    return ParquetTable(spark, path, schema, "date", utc_day(timestamp_col), sort_by)


def week_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, day: Column | str, *sort_by: str
) -> ParquetTable:
    """Return a table partitioned by week, keyed by the Monday on or before ``day``."""
    return ParquetTable(spark, path, schema, "week_of", trunc(day, "week"), sort_by)


def with_bucketing(
    table: ParquetTable, key: str, num_buckets: int | None
) -> ParquetTable:
    """Return the table with each partition bucketed by ``key``, or unchanged if ``num_buckets`` is None."""
    return (
        table
        if num_buckets is None
        else replace(table, buckets=BucketSpec(key, num_buckets))
    )


def week_partition(day: date) -> str:
    """Return the partition value for ``day`` in a ``week_partitioned_table``."""
    return (day - timedelta(days=day.weekday())).isoformat()


def readings_table(
    spark: SparkSession, path: str, **extra_columns: DataType
) -> ParquetTable:
    """Return a table of raw hourly readings, with ``extra_columns`` appended to the schema."""
    return day_partitioned_table(
        spark,
        path,
        build_schema(HOURLY_READINGS, **extra_columns),
        "hour_ts",
        *_HOURLY_SORT_COLUMNS
    )


def hourly_table(spark: SparkSession, target: str) -> ParquetTable | CatalogTable:
    """Return the 17-column hourly table. ``target`` is a path if it contains a slash, otherwise a catalog name."""
    if "/" in target:
        return day_partitioned_table(
            spark, target, HOURLY_TABLE, "hour_ts", *_HOURLY_SORT_COLUMNS
        )
    return CatalogTable(spark, target, HOURLY_TABLE, "date", _HOURLY_SORT_COLUMNS)
