"""Weather ingestion job: fetch responses, quarantine failures, transform the rest and append to the hourly table."""

import secrets
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from skyledger.jobs.layouts import hourly_table, day_partitioned_table
from skyledger.jobs.upkeep import replace_days
from skyledger.operators.weather import runs as outcomes
from skyledger.operators.weather.requests import plan_requests
from skyledger.operators.weather.responses import validate_responses
from skyledger.operators.weather.runs import REQUEST_KEY_COLUMNS
from skyledger.schemas import (
    BIGINT,
    HOURLY_TABLE,
    INGEST_RUNS,
    INT,
    REQUEST_KEY,
    STRING,
    TIMESTAMP,
    WEATHER_RESPONSES,
    build_schema,
)
from skyledger.sources.cities import build_default_registry
from skyledger.sources.scratch import cached, checkpointed
from skyledger.sources.tables import CatalogTable, ParquetTable
from skyledger.sources.weather_service import WeatherService

REJECTED_RESPONSES = build_schema(WEATHER_RESPONSES, reason=STRING)
FAILED_REQUESTS = build_schema(
    REQUEST_KEY,
    started_at=TIMESTAMP,
    city=STRING,
    reason=STRING,
    response_id=BIGINT,
    body=STRING,
)

_MAX_LISTED_RUNS = 10_000


def landing_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the landing table, which stores raw API responses."""
    return day_partitioned_table(
        spark, path, WEATHER_RESPONSES, "fetched_at", *REQUEST_KEY_COLUMNS
    )


def response_quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for rejected responses, with their bodies and rejection reasons."""
    return day_partitioned_table(spark, path, REJECTED_RESPONSES, "fetched_at")


def request_quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quarantine table for unknown cities and failed requests, with their failure reasons."""
    return day_partitioned_table(spark, path, FAILED_REQUESTS, "started_at")


def fetch_to_landing(
    requests: DataFrame, service: WeatherService, landing: ParquetTable
) -> None:
    """Fetch requests for known cities that are not yet in the landing table, appending responses batch by batch."""
    pending_requests = requests.filter("known").join(
        landing.read(), list(REQUEST_KEY_COLUMNS), "left_anti"
    )
    for request_batch in service.client.waves(pending_requests, REQUEST_KEY_COLUMNS):
        # Checkpoint so that losing an executor during the write does not resend its requests.
        landing.append(checkpointed(service.fetch(request_batch)))


def drop_valid_response_bodies(answers: DataFrame) -> DataFrame:
    """Set ``body`` to null for accepted responses. After parsing, only rejected responses need their raw text."""
    return answers.withColumn("body", when(~col("accepted"), col("body")))


def validate_and_quarantine(
    responses: DataFrame, quarantine: ParquetTable
) -> DataFrame:
    """Return the validation result for each response and idempotently quarantine the rejected ones."""
    validated = checkpointed(
        drop_valid_response_bodies(validate_responses(responses)).drop("payload")
    )
    rejected = validated.filter(~col("accepted")).select(*REJECTED_RESPONSES.names)
    quarantine.append_missing(rejected, ["response_id"])
    return validated.select(
        "response_id", "city", "accepted", "reason", "hours_received"
    )


@dataclass(frozen=True)
class IngestResult:
    """The outcome of a set of ingestion runs. Each view is computed lazily."""

    answers: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per run, with its counts and ``exit_code``."""
        return outcomes.summarize_runs(self.answers)

    def failures(self) -> DataFrame:
        """Return the unknown cities and failed requests, with their failure reasons."""
        return outcomes.failed_requests(self.answers)

    def preview(self) -> DataFrame:
        """Return the first ten rows that each dry run would have loaded."""
        return outcomes.preview(self.answers.filter("dry_run"))


def ingest_requests(
    requests: DataFrame,
    responses: DataFrame,
    table: ParquetTable | CatalogTable,
    quarantine: ParquetTable,
    replace: bool = False,
) -> IngestResult:
    """Load any number of planned runs together from their landed responses.

    A failed request does not affect other requests. Dry runs write nothing, and a run with no
    successful request leaves the table unchanged. A failed write raises. Rows are appended without
    deduplication, so loading a run twice stores it twice. With ``replace``, the latest response for
    each city and day overwrites that city-day's stored rows instead, making the load idempotent.
    """
    if replace and isinstance(table, CatalogTable):
        raise ValueError(
            "replacing days needs a table in a folder; a catalog table can only be appended to"
        )
    requests_to_load = requests.filter(~col("dry_run"))
    if (
        run_ids := requests_to_load.select("run_id")
        .distinct()
        .take(_MAX_LISTED_RUNS + 1)
    ):
        # Push an IN filter down to the scan to skip other runs' bodies. If the list is too long, rely on the join.
        run_filter = f"run_id IN ({', '.join(str(run_id) for (run_id,) in run_ids)})"
        run_responses = (
            responses.filter(run_filter)
            if len(run_ids) <= _MAX_LISTED_RUNS
            else responses
        )
        with cached(
            drop_valid_response_bodies(
                outcomes.match_responses_to_requests(requests_to_load, run_responses)
            )
        ) as matched:
            quarantine.append_missing(
                outcomes.failed_requests(matched), (*REQUEST_KEY_COLUMNS, "reason")
            )
            if not matched.filter("accepted").isEmpty():
                (replace_days if replace else _append_hourly_rows)(table, matched)
    return IngestResult(outcomes.match_responses_to_requests(requests, responses))


def ingest(
    spark: SparkSession,
    table: str,
    state_dir: str,
    cities: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    dry_run: bool = False,
    registry: DataFrame | None = None,
    service: WeatherService = WeatherService(),
    replace: bool = False,
    run_id: int | None = None,
) -> IngestResult:
    """Run one ingestion end to end: fetch weather for ``cities`` (comma-separated) and append it to ``table``.

    ``table`` is a directory path or a catalog table name. Raw responses and failures are stored under
    ``state_dir``. A dry run still fetches and transforms, but writes nothing. With ``replace``, the
    fetched city-days overwrite their stored rows. To resume an interrupted run, pass its ``run_id``
    and original arguments; only requests missing from the landing table are fetched.
    """
    run_id = new_run_id() if run_id is None else run_id
    run_df = spark.createDataFrame(
        [(run_id, datetime.now(UTC), cities, start_date, end_date, dry_run)],
        INGEST_RUNS,
    )
    requests = checkpointed(
        plan_requests(
            run_df, build_default_registry(spark) if registry is None else registry
        )
    )
    if dry_run:
        responses = checkpointed(service.fetch(requests.filter("known")))
    else:
        landing = landing_table(spark, f"{state_dir}/responses")
        fetch_to_landing(requests, service, landing)
        responses = landing.read().filter(col("run_id") == run_id)
    quarantine = request_quarantine_table(spark, f"{state_dir}/quarantine")
    return ingest_requests(
        requests, responses, hourly_table(spark, table), quarantine, replace
    )


def new_run_id() -> int:
    """Generate a random run id. Timestamp-based ids would collide for runs that start at the same time."""
    return secrets.randbits(63)


class ResumableIngest:
    """A load that can be interrupted at any point and resumed without losing or duplicating rows.

    A request is recorded in the ledger only after its rows are written, and a restart skips the
    requests in the ledger. Rows are keyed by request and array position, so after a partial write
    only the missing rows are appended.
    """

    def __init__(self, spark: SparkSession, root: str):
        hourly_schema = build_schema(build_schema(REQUEST_KEY, pos=INT), HOURLY_TABLE)
        ledger_schema = build_schema(REQUEST_KEY, started_at=TIMESTAMP, state=STRING)
        self.hourly = day_partitioned_table(
            spark, f"{root}/hourly", hourly_schema, "hour_ts", "city", "hour_ts"
        )
        self.quarantine = request_quarantine_table(spark, f"{root}/quarantine")
        self.ledger = day_partitioned_table(
            spark, f"{root}/ledger", ledger_schema, "started_at"
        )

    def load(self, requests: DataFrame, responses: DataFrame) -> None:
        """Process requests that have a response but no ledger entry. Requests without a response stay pending."""
        processed = self.ledger.read(self.ledger.partitions_of(requests))
        fetched = _filter_loadable_requests(requests).join(
            responses, list(REQUEST_KEY_COLUMNS), "left_semi"
        )
        unprocessed = fetched.join(processed, list(REQUEST_KEY_COLUMNS), "left_anti")
        if unprocessed.isEmpty():
            return
        with cached(
            drop_valid_response_bodies(
                outcomes.match_responses_to_requests(unprocessed, responses)
            )
        ) as matched:
            self.hourly.append_missing(
                outcomes.build_hourly_rows(matched), (*REQUEST_KEY_COLUMNS, "pos")
            )
            self.quarantine.append_missing(
                outcomes.failed_requests(matched), REQUEST_KEY_COLUMNS
            )
            state = when(col("accepted"), "loaded").otherwise("failed")
            self.ledger.append(
                matched.select(*REQUEST_KEY_COLUMNS, "started_at", state.alias("state"))
            )

    def progress(self, requests: DataFrame) -> DataFrame:
        """Return each request's state ('loaded', 'failed' or 'pending') and its stored row count."""
        row_counts = (
            self.hourly.read()
            .groupBy(*REQUEST_KEY_COLUMNS)
            .agg(count("*").alias("stored_rows"))
        )
        return (
            _filter_loadable_requests(requests)
            .select(*REQUEST_KEY_COLUMNS, "city")
            .join(
                self.ledger.read().drop("started_at"), list(REQUEST_KEY_COLUMNS), "left"
            )
            .join(row_counts, list(REQUEST_KEY_COLUMNS), "left")
            .fillna({"state": "pending", "stored_rows": 0})
        )


def _append_hourly_rows(table: ParquetTable | CatalogTable, answers: DataFrame) -> None:
    table.append(outcomes.build_hourly_rows(answers).select(*HOURLY_TABLE.names))


def _filter_loadable_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("known") & ~col("dry_run"))
