"""Queries that run weather ingestion, end to end or stage by stage, on pending runs and their landed responses."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.clock import utc_datetime
from skyledger.jobs import ingest, upkeep
from skyledger.jobs.layouts import hourly_table
from skyledger.operators.shaping import ensure_min_parallelism
from skyledger.operators.weather import hourly, reports, requests, responses, runs
from skyledger.plans.defaults import CITIES, HISTORY_COMPLETE_THROUGH, TODAY
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.scratch import new_scratch_path
from skyledger.sources.tables import ParquetTable
from skyledger.sources.weather_service import WeatherService


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run's city list into fetch requests, applying defaults and joining coordinates."""
    return _load_requests(spark, data_dir).select(
        "run_id",
        "list_pos",
        "city",
        "known",
        "latitude",
        "longitude",
        "start_date",
        "end_date",
    )


def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested city names that are not in the registry, each with its closest match."""
    registry = ensure_min_parallelism(read_table(spark, data_dir, "city_registry"))
    return requests.find_unknown_cities(_load_requests(spark, data_dir), registry)


def consolidate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping pending requests so that each city-day is fetched once."""
    return requests.consolidate_requests(_load_requests(spark, data_dir))


def plan_backfill(
    spark: SparkSession, data_dir: str, through: date = HISTORY_COMPLETE_THROUGH
) -> DataFrame:
    """Return the date ranges needed to backfill all gaps in the history."""
    return requests.plan_backfill(
        *read_tables(spark, data_dir, "hourly_readings", "city_registry"), through
    )


def fetch_live_weather(
    spark: SparkSession, data_dir: str, service: WeatherService = WeatherService()
) -> DataFrame:
    """Call the weather service over the network for each known-city request and write to the landing table."""
    landing = ingest.landing_table(spark, new_scratch_path(spark, "responses"))
    ingest.fetch_to_landing(_load_requests(spark, data_dir), service, landing)
    return landing.read()


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landed response and quarantine the rejected ones."""
    quarantine = ingest.response_quarantine_table(
        spark, new_scratch_path(spark, "quarantine")
    )
    return ingest.validate_and_quarantine(_load_responses(spark, data_dir), quarantine)


def flatten_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted responses into typed hourly readings."""
    return responses.flatten_hourly(
        responses.validate_responses(_load_responses(spark, data_dir))
    )


def transform_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform accepted responses to the hourly table schema without loading them."""
    return hourly.to_hourly_table(flatten_hourly(spark, data_dir))


def extract_variable_subset(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = ("temperature_2m", "relative_humidity_2m"),
) -> DataFrame:
    """Extract ``variables`` from every response that has them, including responses that a full load rejects."""
    return responses.extract_variables(_load_responses(spark, data_dir), variables)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly variables received each day to detect added, removed or malformed fields."""
    return responses.payload_schema_drift(_load_responses(spark, data_dir))


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending runs into the hourly table and return its contents."""
    table = hourly_table(spark, new_scratch_path(spark, "hourly"))
    _ingest(_load_requests(spark, data_dir), data_dir, table)
    return table.read()


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows that each dry run would load, without writing anything."""
    table = hourly_table(spark, new_scratch_path(spark, "hourly"))
    return _ingest(
        _load_requests(spark, data_dir).filter("dry_run"), data_dir, table
    ).preview()


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: unknown and failed cities, and rows received, kept and loaded."""
    return runs.summarize_runs(_load_matched_responses(spark, data_dir))


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine skipped and failed requests with their failure reasons, and return the quarantine table."""
    quarantine = ingest.request_quarantine_table(
        spark, new_scratch_path(spark, "quarantine")
    )
    quarantine.append(runs.failed_requests(_load_matched_responses(spark, data_dir)))
    return quarantine.read()


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted response covers the requested hours."""
    return runs.compute_request_coverage(_load_matched_responses(spark, data_dir))


def ingest_then_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Append the pending runs to the stored history and return the daily summary of the resulting table."""
    table = hourly_table(spark, new_scratch_path(spark, "hourly"))
    upkeep.append_history(table, read_table(spark, data_dir, "hourly_readings"))
    _ingest(_load_requests(spark, data_dir), data_dir, table)
    return reports.daily_summary(table.read(), today).drop("place")


def ingest_rerun_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after loading the pending runs twice, idempotently overwriting each loaded city-day."""
    table = hourly_table(spark, new_scratch_path(spark, "hourly"))
    upkeep.append_history(table, read_table(spark, data_dir, "hourly_readings"))
    for _ in range(2):
        _ingest(_load_requests(spark, data_dir), data_dir, table, replace=True)
    return table.read()


def resume_ingest(
    spark: SparkSession, data_dir: str, stop_at: date = TODAY - timedelta(days=1)
) -> DataFrame:
    """Load the runs started before ``stop_at``, resume the load twice and return the status of each request."""
    job = ingest.ResumableIngest(spark, new_scratch_path(spark, "resumable"))
    planned_requests = _load_requests(spark, data_dir)
    raw_responses = read_table(spark, data_dir, "weather_responses")
    job.load(
        planned_requests.filter(col("started_at") < utc_datetime(stop_at)),
        raw_responses,
    )
    job.load(planned_requests, raw_responses)
    job.load(planned_requests, raw_responses)
    return job.progress(planned_requests)


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.plan_requests(
        *read_tables(spark, data_dir, "ingest_runs", "city_registry"), CITIES
    )


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "weather_responses"))


def _load_matched_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.match_responses_to_requests(
        _load_requests(spark, data_dir),
        read_table(spark, data_dir, "weather_responses"),
    )


def _ingest(
    planned_requests: DataFrame,
    data_dir: str,
    table: ParquetTable,
    replace: bool = False,
) -> ingest.IngestResult:
    spark = planned_requests.sparkSession
    quarantine = ingest.request_quarantine_table(
        spark, new_scratch_path(spark, "quarantine")
    )
    return ingest.ingest_requests(
        planned_requests,
        read_table(spark, data_dir, "weather_responses"),
        table,
        quarantine,
        replace,
    )
