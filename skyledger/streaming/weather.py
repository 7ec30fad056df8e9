"""Streaming jobs that maintain weather tables from responses and readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skyledger.jobs.ingest import REJECTED_RESPONSES, drop_valid_response_bodies
from skyledger.jobs.layouts import with_bucketing, readings_table
from skyledger.jobs.upkeep import DailyRollup, merge_current
from skyledger.operators.shaping import ensure_min_shuffle_partitions
from skyledger.operators.weather.history import latest_conditions
from skyledger.operators.weather.hourly import to_hourly_table
from skyledger.operators.weather.responses import flatten_hourly, validate_responses
from skyledger.schemas import BIGINT, HOURLY_READINGS, HOURLY_TABLE, INT, build_schema
from skyledger.sources.files import Location
from skyledger.sources.scratch import cached
from skyledger.sources.tables import ParquetTable
from skyledger.streaming.runner import (
    DEFAULT_BUCKETS,
    StreamJob,
    start_stream_job,
    start_batch_query,
)

STREAMED_HOURS_SCHEMA = build_schema(
    build_schema(response_id=BIGINT, pos=INT), HOURLY_TABLE
)


def ingest_responses(
    responses: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Append rows from valid responses to ``root/hourly`` and rejected responses to ``root/quarantine``.

    Each body is parsed once. Each micro-batch overwrites its own partitions, so replays are idempotent.
    """
    hourly_table = ParquetTable(
        responses.sparkSession, f"{root}/hourly", STREAMED_HOURS_SCHEMA, "run_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(df: DataFrame, path: str, *partition_cols: str) -> None:
            writer = df.withColumn("batch", lit(batch_id)).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(path, "overwrite", [*partition_cols, "batch"])

        with cached(
            drop_valid_response_bodies(validate_responses(batch_df))
        ) as validated_df:
            write_batch(
                to_hourly_table(
                    flatten_hourly(validated_df), keep=("response_id", "pos")
                ),
                hourly_table.path,
                "run_date",
            )
            write_batch(
                validated_df.filter(~col("accepted")).select(*REJECTED_RESPONSES.names),
                f"{root}/quarantine",
            )

    return StreamJob(
        start_batch_query(responses, root, every, process_batch), hourly_table.read
    )


def dedupe_readings(
    readings: DataFrame,
    root: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Deduplicate readings by city and hour, keeping the row from the latest load."""
    hourly_table = with_bucketing(
        readings_table(readings.sparkSession, f"{root}/hours"), "city", buckets
    )
    return start_stream_job(
        readings,
        root,
        every,
        lambda batch_df: merge_current(hourly_table, batch_df),
        hourly_table.read,
    )


def summarise_days(
    readings: DataFrame,
    root: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Maintain daily temperature and rain aggregates per city. A revised hour replaces its earlier values."""
    rollup = DailyRollup(readings.sparkSession, root, buckets)
    return start_stream_job(readings, root, every, rollup.apply, rollup.days.read)


def track_latest_conditions(
    readings: DataFrame,
    root: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Maintain the latest hourly observation for each city."""
    bucket_col = pmod(xxhash64("city"), buckets)
    cities_table = ParquetTable(
        readings.sparkSession,
        f"{root}/cities",
        HOURLY_READINGS,
        "bucket",
        bucket_col,
        ["city"],
    )
    Location(readings.sparkSession, cities_table.path).pin("buckets", buckets)

    def process_batch(batch_df: DataFrame) -> None:
        # Each input task shuffles one row per city it holds, so shuffle size grows with the input partition count.
        ensure_min_shuffle_partitions(
            batch_df.sparkSession, batch_df.rdd.getNumPartitions()
        )
        with cached(latest_conditions(batch_df)) as latest_df:
            cities_table.merge(
                latest_df,
                lambda existing_df: latest_conditions(
                    existing_df.unionByName(latest_df)
                ),
            )

    return start_stream_job(readings, root, every, process_batch, cities_table.read)
