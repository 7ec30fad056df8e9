"""Parse, validate and flatten weather service responses. None of these steps requires a shuffle.

Errors are handled at three levels. An invalid measurement becomes null, an invalid timestamp drops its
row, and any error that could misalign the arrays rejects the whole response.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    is_variant_null,
    json_object_keys,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from skyledger.functions.clock import utc_day, utc_day_text
from skyledger.functions.parsing import (
    finite_or_null,
    is_json_object,
    parse_instant,
    parse_json_object,
    parse_number,
    evaluate_once,
)
from skyledger.functions.weather import MISSING_CODE
from skyledger.operators.shaping import with_column_no_pushdown
from skyledger.schemas import DOUBLE, STRING, build_schema
from skyledger.sources.weather_service import (
    CODE_VARIABLE,
    HOURLY_VARIABLES,
    MEASUREMENT_VARIABLES,
)
from skyledger.sources.web import classify_fetch_failure

_COORDINATES = ("latitude", "longitude")


def with_payload(responses: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Add the parsed body as ``payload``, which is null unless the body is exactly one JSON object.

    Values are doubles, with NaN for anything that is neither numeric nor null. Most bodies parse
    directly as doubles. With that schema, one quoted or malformed element nulls its whole array, so
    such bodies fall back to being parsed as strings, which is several times slower.
    """

    def build_payload_schema(value_type: DataType) -> StructType:
        hourly = build_schema(
            time=ArrayType(STRING), **dict.fromkeys(variables, ArrayType(value_type))
        )
        return build_schema(**dict.fromkeys(_COORDINATES, value_type), hourly=hourly)

    def parse_double(text: Column) -> Column:
        return when(text.isNotNull(), coalesce(parse_number(text), lit(math.nan)))

    def cast_payload(raw_payload: Column) -> Column:
        hourly = raw_payload["hourly"]
        arrays = [
            transform(hourly[name], parse_double).alias(name) for name in variables
        ]
        coordinates = [
            parse_double(raw_payload[name]).alias(name) for name in _COORDINATES
        ]
        typed_hourly = when(
            hourly.isNotNull(), struct(hourly["time"].alias("time"), *arrays)
        )
        return when(
            raw_payload.isNotNull(), struct(*coordinates, typed_hourly.alias("hourly"))
        )

    body = col("body")
    string_payload = parse_json_object(
        body,
        build_payload_schema(STRING),
        lambda parsed: when(is_json_object(body), parsed),
    )
    payload = parse_json_object(
        body,
        build_payload_schema(DOUBLE),
        lambda _: evaluate_once(string_payload, cast_payload),
    )
    return with_column_no_pushdown(responses, "payload", payload)


def validate_responses(
    responses: DataFrame, optional_variables: Sequence[str] = ()
) -> DataFrame:
    """Validate each response, adding ``payload``, the rejection ``reason``, ``accepted`` and ``hours_received``.

    ``optional_variables`` are also parsed but never cause a rejection.
    """
    hourly = col("payload.hourly")

    def is_invalid_code(code: Column, pos: Column) -> Column:
        return (
            code.isNotNull()
            & finite_or_null(code).isNull()
            & parse_instant(get(hourly["time"], pos)).isNotNull()
        )

    missing_latitude, missing_longitude = (
        col("payload")[name].isNull() & ~array_contains(json_object_keys("body"), name)
        for name in _COORDINATES
    )
    reason = (
        classify_fetch_failure()
        .when(col("payload").isNull(), "bad_json")
        .when(hourly.isNull(), "no_hourly")
        .when(~_has_arrays(HOURLY_VARIABLES), "missing_array")
        .when(~_array_lengths_match(HOURLY_VARIABLES), "unequal_lengths")
        .when(
            array_size(F.filter(hourly[CODE_VARIABLE], is_invalid_code)) > 0, "bad_code"
        )
        .when(missing_latitude | missing_longitude, "no_coordinate")
    )
    accepted = col("reason").isNull()
    hours_received = when(accepted, array_size(hourly["time"]).cast("long"))
    return (
        with_payload(responses, (*HOURLY_VARIABLES, *optional_variables))
        .withColumn("reason", reason)
        .withColumns({"accepted": accepted, "hours_received": hours_received})
    )


def usable_hours() -> Column:
    """Return the number of rows ``flatten_hourly`` produces for a validated response, or null if it was rejected."""
    valid_times = F.filter(
        "payload.hourly.time", lambda time: parse_instant(time).isNotNull()
    )
    return when(col("accepted"), array_size(valid_times))


def truncate_hours(validated: DataFrame, limit: int) -> DataFrame:
    """Truncate accepted responses to ``limit`` valid timestamps, recording the original count in ``usable_hours``."""
    hourly = col("payload.hourly")
    valid_positions = col("usable")
    positions = transform(
        hourly["time"], lambda time, pos: when(parse_instant(time).isNotNull(), pos + 1)
    )
    slice_length = zeroifnull(array_max(F.slice(valid_positions, 1, limit)))
    arrays = struct(
        *(
            F.slice(hourly[name], 1, slice_length).alias(name)
            for name in ("time", *HOURLY_VARIABLES)
        )
    )
    return (
        with_column_no_pushdown(
            validated.filter("accepted"), "usable", array_compact(positions)
        )
        .withColumns(
            {
                "payload": col("payload").withField("hourly", arrays),
                "usable_hours": array_size(valid_positions),
            }
        )
        .drop("usable")
    )


def flatten_hourly(
    validated: DataFrame,
    keep: Sequence[str] = ("response_id",),
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode accepted responses into one typed reading per array position ``pos`` with a valid timestamp.

    ``keep`` lists the response columns to pass through, and ``extra`` maps additional output columns
    to optional variables. The coordinates are those of the grid point reported by the service.
    """
    variables = {**MEASUREMENT_VARIABLES, **(extra or {})}
    coordinates = [
        finite_or_null(col("payload")[name]).alias(name) for name in _COORDINATES
    ]
    accepted_responses = validated.filter("accepted").select(
        *keep,
        "city",
        *coordinates,
        utc_day_text("fetched_at").alias("run_date"),
        "payload",
    )
    code = col("cells")[CODE_VARIABLE]
    return _explode_hours(
        accepted_responses, (*variables.values(), CODE_VARIABLE)
    ).select(
        *keep,
        "pos",
        "hour_ts",
        "city",
        "latitude",
        "longitude",
        *(
            finite_or_null(col("cells")[variable]).alias(name)
            for name, variable in variables.items()
        ),
        coalesce(code.try_cast("long"), lit(MISSING_CODE)).alias("weather_code"),
        "run_date",
    )


def extract_variables(responses: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Extract ``variables`` in long format from every response that has them, even if other fields are missing."""
    parsed = with_payload(
        responses.filter(classify_fetch_failure().isNull()), variables
    ).filter(_array_lengths_match(variables))
    values = [
        struct(
            lit(name).alias("variable"),
            finite_or_null(col("cells")[name]).alias("value"),
        )
        for name in variables
    ]
    return (
        _explode_hours(parsed, variables)
        .select("response_id", "pos", "city", "hour_ts", inline(F.array(*values)))
        .select("response_id", "pos", "variable", "city", "hour_ts", "value")
    )


def payload_schema_drift(responses: DataFrame) -> DataFrame:
    """Profile each ``hourly`` field per fetch date: how many responses contain it and how many are malformed."""
    payload = parse_json_object(
        col("body"), build_schema(hourly=MapType(STRING, VariantType()))
    )
    hourly = col("payload.hourly")
    elements = col("elements")
    field_stats = (
        with_column_no_pushdown(responses, "payload", payload)
        .filter(hourly.isNotNull())
        .select(
            utc_day("fetched_at").alias("fetch_date"),
            posexplode_outer(hourly).alias("pos", "variable", "value"),
        )
        .withColumn("elements", try_variant_get("value", "$", "array<variant>"))
        .groupBy("fetch_date", "variable")
        .agg(
            count("*").alias("responses"),
            # Each body has exactly one row with a zero or null pos, so these counts sum to the day's body count.
            count_if(zeroifnull("pos") == 0).alias("bodies"),
            count_if(elements.isNull()).alias("not_array"),
            F.sum(array_size(elements)).alias("elements"),
            F.sum(
                array_size(F.filter(elements, lambda element: is_variant_null(element)))
            ).alias("nulls"),
        )
    )
    return field_stats.select(
        "fetch_date",
        "variable",
        "responses",
        (
            col("responses")
            * 100.0
            / F.sum("bodies").over(Window.partitionBy("fetch_date"))
        ).alias("share_pct"),
        "not_array",
        zeroifnull(elements).alias("elements"),
        zeroifnull("nulls").alias("null_elements"),
        col("variable").isin("time", *HOURLY_VARIABLES).alias("expected"),
        F.min("fetch_date").over(Window.partitionBy("variable")).alias("first_seen"),
    ).filter(col("variable").isNotNull())


def _has_arrays(variables: Sequence[str]) -> Column:
    return reduce(
        and_, (col("payload.hourly")[name].isNotNull() for name in ("time", *variables))
    )


def _array_lengths_match(variables: Sequence[str]) -> Column:
    hourly = col("payload.hourly")
    expected_length = array_size(hourly["time"])
    return reduce(
        and_, (array_size(hourly[name]) == expected_length for name in variables)
    )


def _explode_hours(responses: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Explode the hourly arrays into one row per valid timestamp, with ``pos``, ``hour_ts`` and a ``cells`` struct."""
    hourly = col("payload.hourly")
    arrays = {name: coalesce(hourly[name], F.array()) for name in variables}
    zipped = arrays_zip(
        transform(hourly["time"], parse_instant).alias("hour_ts"),
        *(array.alias(name) for name, array in arrays.items()),
    )
    return (
        responses.select("*", posexplode(zipped).alias("pos", "cells"))
        .withColumn("hour_ts", col("cells.hour_ts"))
        .filter(col("hour_ts").isNotNull())
    )
