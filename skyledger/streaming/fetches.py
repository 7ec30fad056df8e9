"""Streaming jobs that maintain fetch alerts and incidents from incoming responses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, unix_micros

from skyledger.functions.clock import SECONDS_PER_DAY, utc_day
from skyledger.jobs.layouts import (
    day_partitioned_table,
    week_partitioned_table,
    week_partition,
)
from skyledger.operators.weather.fetches import (
    INCIDENT_GAP_SECONDS,
    filter_failed_fetches,
    count_fetch_errors_by_window,
    fetch_incidents,
)
from skyledger.schemas import BIGINT, TIMESTAMP, build_schema
from skyledger.sources.scratch import cached
from skyledger.sources.tables import ParquetTable
from skyledger.streaming.runner import StreamJob, start_stream_job, state_partitions

INCIDENTS_SCHEMA = build_schema(
    first_at=TIMESTAMP, last_at=TIMESTAMP, failures=BIGINT, cities=BIGINT, runs=BIGINT
)


def watch_error_rates(
    responses: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain error counts per ten-minute window. State grows by 144 small rows a day, so it needs no eviction."""
    error_counts_df = count_fetch_errors_by_window(responses)
    windows_table = week_partitioned_table(
        responses.sparkSession,
        f"{root}/windows",
        error_counts_df.schema,
        utc_day("window_start"),
    )
    with state_partitions(responses.sparkSession, 4):
        return start_stream_job(
            error_counts_df,
            root,
            every,
            lambda batch_df: windows_table.upsert(batch_df, ["window_start"]),
            windows_table.read,
        )


def track_incidents(
    responses: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain one row per incident, including an ongoing one. A late-arriving failure can merge two incidents."""
    spark = responses.sparkSession
    failures_df = filter_failed_fetches(responses)
    failures_table = day_partitioned_table(
        spark, f"{root}/failures", failures_df.schema, "fetched_at", "fetched_at"
    )
    incidents_table = week_partitioned_table(
        spark, f"{root}/incidents", INCIDENTS_SCHEMA, utc_day("first_at"), "first_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            start_micros, end_micros = batch_df.agg(
                F.min(unix_micros("fetched_at")), F.max(unix_micros("fetched_at"))
            ).first()
            if start_micros is not None:
                failures_table.append_missing(batch_df, ["response_id"])
                _recompute_incidents(
                    incidents_table, failures_table, start_micros, end_micros
                )

    return start_stream_job(
        failures_df, root, every, process_batch, incidents_table.read
    )


def _recompute_incidents(
    incidents_table: ParquetTable,
    failures_table: ParquetTable,
    start_micros: int,
    end_micros: int,
) -> None:
    """Recompute incidents for an epoch-microsecond range of new failures, extended to cover adjoining incidents."""
    incidents_table.recover()
    gap_micros = INCIDENT_GAP_SECONDS * 1_000_000
    incident_start = unix_micros("first_at")
    incident_end = unix_micros("last_at")
    start_micros, end_micros = (
        incidents_table.read()
        .filter(
            (incident_end > start_micros - gap_micros)
            & (incident_start < end_micros + gap_micros)
        )
        .agg(
            least(F.min(incident_start), lit(start_micros)),
            greatest(F.max(incident_end), lit(end_micros)),
        )
        .first()
    )
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    days = [
        date(1970, 1, 1) + timedelta(days=day)
        for day in range(
            start_micros // micros_per_day, end_micros // micros_per_day + 1
        )
    ]
    failures_df = failures_table.read(set(map(str, days))).filter(
        unix_micros("fetched_at").between(start_micros, end_micros)
    )

    def replace_incidents(existing_df: DataFrame) -> DataFrame:
        return existing_df.filter(
            ~incident_start.between(start_micros, end_micros)
        ).unionByName(fetch_incidents(failures_df))

    incidents_table.rewrite(set(map(week_partition, days)), replace_incidents)
