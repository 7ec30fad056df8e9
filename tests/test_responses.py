"""Tests for weather response validation and parsing. The malformed bodies are synthetic test data."""

import json

from skyledger.operators.weather.hourly import to_hourly_table
from skyledger.operators.weather.responses import (
    extract_variables,
    flatten_hourly,
    payload_schema_drift,
    validate_responses,
)
from tests.builders import at, payload, collect_dicts, make_response, table, values

VALID_BODY = json.dumps(payload())
JSON_INJECTION_SUFFIXES = (
    '],"x":[1',
    '],"complete":true} <html>',
    ',{"_seal":""}]} <html>',
    '],"documents":[{},' + VALID_BODY,
)


def landed(spark, *bodies):
    return table(
        spark,
        "weather_responses",
        [make_response(i, body) for i, body in enumerate(bodies, 1)],
    )


def test_validation_assigns_expected_rejection_reasons(spark):
    cases = [
        (payload(), None),
        (payload(0), None),
        (json.dumps(payload(), indent=2) + "\n", None),
        ({**payload(cloudcover="n/a"), "latitude": None, "elevation": 4}, None),
        (payload(time=["2026-05-26T00:00", "end"], weathercode=[1, "end"]), None),
        *(
            (body, "bad_json")
            for body in (
                None,
                "",
                "null",
                "<html>",
                VALID_BODY[:-1],
                f"[{VALID_BODY}]",
                VALID_BODY.replace('"', "'"),
            )
        ),
        *(
            (VALID_BODY + suffix, "bad_json")
            for suffix in (" x", "}", "]}", VALID_BODY, "," + VALID_BODY)
        ),
        *((VALID_BODY + suffix, "bad_json") for suffix in JSON_INJECTION_SUFFIXES),
        (json.dumps(payload(time="x")) + JSON_INJECTION_SUFFIXES[0], "bad_json"),
        (json.dumps(payload(time="x"))[:-1] + ', "latitude": 1}', "missing_array"),
        (VALID_BODY.replace("[55, 55]", "[55, NaN]"), None),
        (VALID_BODY.replace("[55, 55]", "[55,, 55]"), "bad_json"),
        *(
            ({**payload(), "hourly": non_object}, "no_hourly")
            for non_object in (None, [], "", 3)
        ),
        (VALID_BODY.replace("hourly", "Hourly"), "no_hourly"),
        *(
            (payload(time=non_array), "missing_array")
            for non_array in (None, "x", {"a": [1]})
        ),
        ({**payload(), "hourly": {}}, "missing_array"),
        (payload(precipitation=[0.0]), "unequal_lengths"),
        *(
            (payload(weathercode=[1, code]), "bad_code")
            for code in ("rain", "", True, "7f")
        ),
        ({"latitude": 1, "hourly": payload()["hourly"]}, "no_coordinate"),
    ]
    results = values(
        validate_responses(landed(spark, *(body for body, _ in cases))),
        "response_id",
        "reason",
    )
    assert results == [(i, reason) for i, (_, reason) in enumerate(cases, 1)]


def test_parsers_reject_trailing_content_after_json_object(spark):
    responses = landed(
        spark, *(VALID_BODY + suffix for suffix in JSON_INJECTION_SUFFIXES)
    )
    assert (
        extract_variables(responses, ["precipitation"]).count()
        == payload_schema_drift(responses).count()
        == 0
    )


def test_fetch_errors_take_precedence_over_body_validation(spark):
    rows = [
        make_response(1, transport_error="timeout", http_status=500),
        make_response(2, transport_error="Timeout"),
        make_response(3, http_status=400),
        make_response(4, http_status=None),
    ]
    results = values(
        validate_responses(table(spark, "weather_responses", rows)),
        "response_id",
        "reason",
        "hours_received",
    )
    assert results == [
        (1, "timeout", None),
        (2, "network", None),
        (3, "http", None),
        (4, None, 2),
    ]


def test_valid_response_flattens_to_one_complete_row_per_hour(spark):
    rows = collect_dicts(
        to_hourly_table(flatten_hourly(validate_responses(landed(spark, payload(48)))))
    )
    assert [row["hour_of_day"] for row in rows] == list(range(24)) * 2
    assert rows[25] == {
        "hour_ts": at("2026-05-27T01:00"),
        "city": "Aldmoor",
        "latitude": 48.25,
        "longitude": -3.5,
        "temperature_c": 21.5,
        "feels_like_c": 19.0,
        "humidity_pct": 55.0,
        "precipitation_mm": 0.4,
        "windspeed_kmh": 22.0,
        "weather_code": 61,
        "weather_description": "Slight rain",
        "thermal_discomfort_delta": -2.5,
        "hour_of_day": 1,
        "date": "2026-05-27",
        "is_raining": True,
        "wind_category": "Moderate breeze",
        "run_date": "2026-05-27",
    }


def test_invalid_value_becomes_null_and_invalid_timestamp_drops_row(spark):
    timestamp = "2026-05-26T00:00"
    body = payload(
        5,
        time=[timestamp, "soon", timestamp, timestamp, timestamp],
        temperature_2m=[None, 1, "warm", "-2.5", 3e1],
        weathercode=[None, 0, 61.9, "63", -0.9],
    )
    hourly_df = flatten_hourly(validate_responses(landed(spark, body)))
    assert values(
        hourly_df, "pos", "temperature_c", "weather_code", "humidity_pct"
    ) == [
        (0, None, -1, 55.0),
        (2, None, 61, 55.0),
        (3, -2.5, 63, 55.0),
        (4, 30.0, 0, 55.0),
    ]


def test_optional_variable_does_not_add_or_drop_rows(spark):
    responses = landed(
        spark, payload(cloudcover=[10]), payload(cloudcover=[1, 2, 3]), payload()
    )
    hourly_df = flatten_hourly(
        validate_responses(responses, ["cloudcover"]), extra={"cloud": "cloudcover"}
    )
    assert [
        cloud for *_, cloud in values(hourly_df, "response_id", "pos", "cloud")
    ] == [10.0, None, 1.0, 2.0, None, None]


def test_extracts_selected_variables_from_otherwise_invalid_response(spark):
    partial_body = {
        "hourly": {
            "time": ["2026-05-26T00:00"],
            "snow_depth": ["0.3"],
            "weathercode": "broken",
        }
    }
    extracted_df = extract_variables(
        landed(spark, partial_body, payload()), ["snow_depth"]
    )
    assert values(extracted_df, "response_id", "variable", "value") == [
        (1, "snow_depth", 0.3)
    ]


def test_schema_drift_share_includes_empty_hourly_objects_in_denominator(spark):
    drift_df = payload_schema_drift(
        landed(
            spark,
            {"hourly": {"uv": [1, None]}},
            {"hourly": {"uv": None}},
            {"hourly": {}},
            {"hourly": {}},
            "{",
        )
    )
    columns = (
        "variable",
        "responses",
        "share_pct",
        "not_array",
        "elements",
        "null_elements",
        "expected",
    )
    assert values(drift_df, *columns) == [("uv", 2, 50.0, 1, 2, 1, False)]
