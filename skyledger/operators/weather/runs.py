"""Join each run's requests to their responses and derive the rows to load, the failures and per-run summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lag,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from skyledger.functions.clock import (
    SECONDS_PER_HOUR,
    utc_timestamp_at_hour,
    time_bucket,
)
from skyledger.functions.parsing import parse_day, parse_instant
from skyledger.operators.ranking import greatest_row
from skyledger.operators.weather.hourly import to_hourly_table
from skyledger.operators.weather.responses import (
    truncate_hours,
    flatten_hourly,
    usable_hours,
    validate_responses,
)
from skyledger.schemas import HOURLY_TABLE, REQUEST_KEY

REQUEST_KEY_COLUMNS = tuple(REQUEST_KEY.names)


def match_responses_to_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join requests to their responses and validate the result.

    If a request has multiple responses, the latest is used. Unregistered cities get the ``reason``
    'unknown_city', and other requests without a response get 'no_response'.
    """
    latest = greatest_row(
        responses.drop("city"), REQUEST_KEY_COLUMNS, ["fetched_at", "response_id"]
    )
    # Force a sort-merge join: bodies are many times larger than their file size suggests and must not be broadcast.
    joined = requests.join(latest.hint("merge"), list(REQUEST_KEY_COLUMNS), "left")
    is_known = col("known")
    reason = (
        when(~is_known, "unknown_city")
        .when(col("response_id").isNull(), "no_response")
        .otherwise(col("reason"))
    )
    return validate_responses(joined).withColumns(
        {"reason": reason, "accepted": is_known & col("accepted")}
    )


def build_hourly_rows(matched_responses: DataFrame) -> DataFrame:
    """Convert accepted responses to the hourly table schema, keeping each row's request key and array position."""
    return to_hourly_table(
        flatten_hourly(matched_responses, keep=REQUEST_KEY_COLUMNS),
        keep=(*REQUEST_KEY_COLUMNS, "pos"),
    )


def failed_requests(matched_responses: DataFrame) -> DataFrame:
    """Return the skipped and failed requests, each with its failure reason and response body, if any."""
    return matched_responses.filter(~col("accepted")).select(
        *REQUEST_KEY_COLUMNS, "started_at", "city", "reason", "response_id", "body"
    )


def summarize_runs(matched_responses: DataFrame) -> DataFrame:
    """Count unknown cities, successful and failed requests, and rows received, kept and loaded per run.

    A run fails, with ``exit_code`` 1, only if none of its requests succeeded. The size of
    ``failed_cities`` is bounded by the run's city list.
    """
    is_accepted = col("accepted")
    is_failed = col("known") & ~col("accepted")
    rows_kept = zeroifnull(F.sum("usable_hours"))
    return (
        matched_responses.withColumn("usable_hours", usable_hours())
        .groupBy("run_id")
        .agg(
            count("*").alias("names_listed"),
            count_if(~col("known")).alias("unknown_names"),
            count_if(is_accepted).alias("good_requests"),
            count_if(is_failed).alias("failed_requests"),
            sort_array(collect_list(when(is_failed, struct("list_pos", "city"))))[
                "city"
            ].alias("failed_cities"),
            F.sum(when(is_accepted, col("hours_received")).otherwise(0)).alias(
                "rows_received"
            ),
            rows_kept.alias("rows_kept"),
            when(bool_or("dry_run"), 0).otherwise(rows_kept).alias("rows_loaded"),
            (count_if(is_accepted) == 0).cast("int").alias("exit_code"),
        )
    )


def compute_request_coverage(matched_responses: DataFrame) -> DataFrame:
    """Count requested hours, missing hours and surplus rows for each accepted response with a valid date range.

    A response can pass validation and still be incomplete, be shifted by an offset or contain duplicate hours.
    """
    start = parse_day(col("start_date"))
    end = parse_day(col("end_date"))
    start_ts = utc_timestamp_at_hour(start, 0)
    end_ts = utc_timestamp_at_hour(end, 24)
    timestamps_in_range = F.filter(
        "instants", lambda ts: (ts >= start_ts) & (ts < end_ts)
    )
    hour_buckets = transform(
        timestamps_in_range, lambda ts: time_bucket(ts, SECONDS_PER_HOUR)
    )
    hours_requested = (datediff(end, start) + 1) * 24
    hours_covered = col("covered")
    return (
        matched_responses.filter(col("accepted") & (start <= end))
        .withColumn(
            "instants", array_compact(transform("payload.hourly.time", parse_instant))
        )
        .withColumn("covered", array_size(array_distinct(hour_buckets)))
        .select(
            *REQUEST_KEY_COLUMNS,
            "city",
            hours_requested.alias("hours_asked"),
            (hours_requested - hours_covered).alias("hours_missing"),
            (array_size("instants") - hours_covered).alias("surplus_rows"),
        )
    )


def preview(matched_responses: DataFrame, limit: int = 10) -> DataFrame:
    """Return each run's first ``limit`` rows by city list position, then array position, with its ``total_rows``.

    Responses are truncated first, so a run's window partition holds at most ``limit`` rows per city list entry.
    """
    keep = (*REQUEST_KEY_COLUMNS, "usable_hours")
    hourly_rows = to_hourly_table(
        flatten_hourly(truncate_hours(matched_responses, limit), keep),
        keep=(*keep, "pos"),
    )
    run_window = Window.partitionBy("run_id")
    ordered_window = run_window.orderBy("list_pos", "pos")
    is_request_start = ~lag("list_pos").over(ordered_window).eqNullSafe(col("list_pos"))
    return (
        hourly_rows.withColumns(
            {
                "place": row_number().over(ordered_window),
                "opens_request": is_request_start,
            }
        )
        .withColumn(
            "total_rows",
            F.sum(when(col("opens_request"), col("usable_hours"))).over(run_window),
        )
        .filter(col("place") <= limit)
        .select(*REQUEST_KEY_COLUMNS, "pos", "total_rows", *HOURLY_TABLE.names)
    )
