"""Fetch health monitoring: error rates over time and outage detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    unix_micros,
    window,
)

from skyledger.functions.clock import time_bucket
from skyledger.sources.web import classify_fetch_failure

# Failures less than this far apart belong to the same incident.
INCIDENT_GAP_SECONDS = 60


def count_fetch_errors_by_window(
    responses: DataFrame, duration: str = "10 minutes"
) -> DataFrame:
    """Count responses and errors by type per tumbling window of fetch time. Supports batch and streaming input."""
    failure_type = classify_fetch_failure()
    return (
        responses.groupBy(window("fetched_at", duration))
        .agg(
            count("*").alias("responses"),
            count_if(failure_type == "timeout").alias("timeouts"),
            count_if(failure_type == "network").alias("network_errors"),
            count_if(failure_type == "http").alias("http_errors"),
            (count(failure_type) * 100.0 / count("*")).alias("error_pct"),
            (count(failure_type) > 0).alias("alert"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def filter_failed_fetches(responses: DataFrame) -> DataFrame:
    """Return responses with a timeout, network error or HTTP error, without their bodies."""
    return responses.filter(classify_fetch_failure().isNotNull()).select(
        "response_id", "run_id", "city", "fetched_at"
    )


def fetch_incidents(failures: DataFrame) -> DataFrame:
    """Sessionize failures across all runs and cities, returning one row per incident.

    Time buckets are as long as the incident gap, so all failures in a bucket belong to the same incident. Only the
    buckets, at most 1,440 per day, are sorted globally, so a large outage's failures never all land in one task.
    """
    bucketed = failures.withColumn(
        "slot", time_bucket("fetched_at", INCIDENT_GAP_SECONDS)
    )
    bucket_window = Window.orderBy("slot")
    gap_micros = unix_micros("opens") - unix_micros(lag("closes").over(bucket_window))
    incidents = (
        bucketed.groupBy("slot")
        .agg(F.min("fetched_at").alias("opens"), F.max("fetched_at").alias("closes"))
        .withColumn("after_a_gap", gap_micros >= INCIDENT_GAP_SECONDS * 1_000_000)
        .select("slot", count_if("after_a_gap").over(bucket_window).alias("incident"))
    )
    return (
        bucketed.join(incidents, "slot")
        .groupBy("incident")
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("failures"),
            count_distinct("city").alias("cities"),
            count_distinct("run_id").alias("runs"),
        )
        .drop("incident")
    )
