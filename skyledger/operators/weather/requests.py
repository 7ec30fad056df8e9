"""Build fetch requests from ingest run arguments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    floor,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    split,
    when,
    zeroifnull,
)

from skyledger.functions.clock import slot_bitmask, utc_day, utc_hour
from skyledger.functions.parsing import parse_day, strip_whitespace
from skyledger.operators.spelling import suggest_closest_names
from skyledger.sources.cities import DEFAULT_CITIES

DAYS_PER_REQUEST = 7


def plan_requests(
    runs: DataFrame, registry: DataFrame, default_cities: str = DEFAULT_CITIES
) -> DataFrame:
    """Explode each run's comma-separated city list into one request per entry and join the registry coordinates.

    Names are trimmed and matched exactly; unmatched names have ``known`` set to false and are never
    fetched. Duplicate names are fetched once per occurrence. Missing dates default to the week ending
    on the run's start date. Explicit dates are passed through unchanged for the service to validate.
    """
    city_names = split(coalesce("cities", lit(default_cities)), ",")
    run_day = utc_day("started_at")
    exploded = runs.select(
        "run_id",
        "started_at",
        "dry_run",
        coalesce(
            "start_date", date_sub(run_day, DAYS_PER_REQUEST - 1).cast("string")
        ).alias("start_date"),
        coalesce("end_date", run_day.cast("string")).alias("end_date"),
        posexplode(city_names).alias("list_pos", "city"),
    )
    return (
        exploded.withColumn("city", strip_whitespace(col("city")))
        .join(registry.withColumn("known", lit(True)), "city", "left")
        .withColumn("known", col("known").isNotNull())
    )


def find_unknown_cities(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the unregistered city names with their occurrence counts and the closest match in the registry."""
    unmatched = (
        requests.filter(~col("known"))
        .groupBy(col("city").alias("name"))
        .agg(
            count("*").alias("times_listed"),
            count_distinct("run_id").alias("runs"),
            F.max("started_at").alias("last_listed_at"),
        )
    )
    return unmatched.join(
        suggest_closest_names(unmatched, registry.select(col("city").alias("name"))),
        "name",
        "left",
    )


def consolidate_requests(requests: DataFrame) -> DataFrame:
    """Merge each city's overlapping or adjacent request date ranges and report the resulting ``days_saved``.

    Overlapping runs are the source of duplicate hours in the history. Dry runs, unknown cities and
    invalid ranges are excluded. Requests are pre-aggregated to one row per city and start date.
    """
    start = parse_day(col("start_date"))
    end = parse_day(col("end_date"))
    intervals = (
        requests.filter(col("known") & ~col("dry_run") & (start <= end))
        .groupBy("city", start.alias("first"))
        .agg(
            F.max(end).alias("last"),
            count("*").alias("requests"),
            F.sum(datediff(end, start) + 1).alias("days"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("first")
    prev_max_end = F.max("last").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_a_gap", datediff("first", prev_max_end) > 1)
        .withColumn("range", count_if("after_a_gap").over(city_window))
        .groupBy("city", "range")
        .agg(
            F.min("first").alias("start_date"),
            F.max("last").alias("end_date"),
            F.sum("requests").alias("requests"),
            (F.sum("days") - datediff(F.max("last"), F.min("first")) - 1).alias(
                "days_saved"
            ),
        )
        .drop("range")
    )


def plan_backfill(readings: DataFrame, registry: DataFrame, through: date) -> DataFrame:
    """Return date ranges of at most one week that cover exactly the incomplete days of each registered city.

    A city is expected to have all 24 hours of every day from its first date to ``through``, inclusive.
    Cities with no history are backfilled for the week ending on ``through``.
    """
    hours_by_day = readings.groupBy("city", utc_day("hour_ts").alias("day")).agg(
        bit_count(slot_bitmask(utc_hour("hour_ts"))).alias("hours")
    )
    city_window = Window.partitionBy("city").orderBy("day")
    date_spine = sequence(
        "day", coalesce(date_sub(lead("day").over(city_window), 1), lit(through))
    )
    hours_present = when(col("days_since") == 0, col("hours"))
    incomplete_days = (
        registry.join(hours_by_day, "city", "left")
        .withColumn(
            "day", coalesce("day", lit(through - timedelta(days=DAYS_PER_REQUEST - 1)))
        )
        .filter(col("day") <= through)
        .withColumn("until_next", date_spine)
        .select("city", "hours", posexplode("until_next").alias("days_since", "day"))
        .withColumn("missing_hours", 24 - zeroifnull(hours_present))
        .filter(col("missing_hours") > 0)
    )
    # Gaps and islands: date minus row number is constant across consecutive days, given one row per city and day.
    island_key = date_sub("day", row_number().over(city_window))
    day_offset = (
        row_number().over(Window.partitionBy("city", "stretch").orderBy("day")) - 1
    )
    return (
        incomplete_days.withColumn("stretch", island_key)
        .withColumn("request", floor(day_offset / DAYS_PER_REQUEST))
        .groupBy("city", "stretch", "request")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.sum("missing_hours").alias("missing_hours"),
        )
        .drop("stretch", "request")
    )
