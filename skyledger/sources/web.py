"""Distributed HTTP GET source: Spark partitions a DataFrame of URLs and the executors fetch them."""

import math
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from threading import Lock
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import HTTP_OUTCOME, build_schema
from skyledger.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds, and returns the HTTP status and the body.
Transport = Callable[[str, float], tuple[int, str]]

_MAX_BUFFERED_RESPONSES = 256


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body, even for an error status. This is the default transport."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def classify_fetch_failure() -> Column:
    """Classify a failed fetch as 'timeout', 'network' or 'http'. The result is null for a successful fetch."""
    error = col("transport_error")
    return (
        when(error == "timeout", "timeout")
        .when(error.isNotNull(), "network")
        .when(col("http_status") >= 400, "http")
    )


@dataclass(frozen=True)
class WebClient:
    """A distributed HTTP client with concurrency and rate limits.

    Regardless of cluster size, at most ``tasks * connections`` requests are in flight at once, and the
    combined rate of all tasks does not exceed ``requests_per_second``.
    """

    transport: Transport = http_get
    timeout_seconds: float = 15
    tasks: int = 8
    connections: int = 4
    requests_per_task: int = 500
    requests_per_second: float = math.inf

    def waves(self, requests: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
        """Split the requests into batches (waves) that give each task about ``requests_per_task``.

        Write each wave's responses before fetching the next, so a task failure or restart repeats few requests.
        """
        num_waves = math.ceil(requests.count() / (self.tasks * self.requests_per_task))
        if num_waves > 1:
            with_wave_df = requests.withColumn(
                "wave", pmod(xxhash64(*keys), lit(num_waves))
            )
            pending_df = materialize(with_wave_df.orderBy("wave"), "requests")
            yield from (
                pending_df.where(col("wave") == wave).drop("wave")
                for wave in range(num_waves)
            )
        elif num_waves:
            yield requests

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's ``url`` and add ``fetched_at``, ``http_status``, ``transport_error`` and ``body``.

        Failed requests are recorded, not retried or raised. Every action on the result sends the requests
        again, so write it to a table before any further processing.
        """
        fetch_batches = partial(
            _fetch_batches,
            attempt=partial(_fetch_once, self.transport, self.timeout_seconds),
            connections=self.connections,
            interval=self.tasks / self.requests_per_second,
        )
        repartitioned_df = requests.repartition(self.tasks)
        return repartitioned_df.mapInArrow(
            fetch_batches, build_schema(requests.schema, HTTP_OUTCOME).toNullable()
        )


def _fetch_batches(
    batches: Iterator[pa.RecordBatch],
    attempt: Callable[[str], dict],
    connections: int,
    interval: float,
) -> Iterator[pa.RecordBatch]:
    outcome_schema = to_arrow_schema(HTTP_OUTCOME)
    rate_limit_lock = Lock()

    def fetch_with_rate_limit(url: str) -> dict:
        with rate_limit_lock:
            time.sleep(interval)
        return attempt(url)

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                request_batch = batch.slice(offset, _MAX_BUFFERED_RESPONSES)
                outcomes = list(
                    pool.map(fetch_with_rate_limit, request_batch["url"].to_pylist())
                )
                response_batch = pa.RecordBatch.from_pylist(outcomes, outcome_schema)
                column_names = request_batch.schema.names + response_batch.schema.names
                yield pa.record_batch(
                    request_batch.columns + response_batch.columns, column_names
                )


def _fetch_once(transport: Transport, timeout: float, url: str) -> dict:
    try:
        status, body = transport(url, timeout)
        outcome = {"http_status": status, "body": body}
    except (OSError, HTTPException) as exc:
        cause = exc.reason if isinstance(exc, URLError) else exc
        message = (
            "timeout"
            if isinstance(cause, TimeoutError)
            else f"{type(cause).__name__}: {cause}"
        )
        outcome = {"transport_error": message}
    return {"fetched_at": datetime.now(UTC), **outcome}
