"""Test data builders with sensible defaults, so each test specifies only the fields it cares about."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import INPUT_TABLES

TODAY = date(2026, 5, 28)
REFRESH_DATE = date(2026, 5, 26)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(INPUT_TABLES[name], rows))


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows])
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if one column is given."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_reading(
    hour: str | datetime = "2026-05-22T00:00", city: str = "Aldmoor", **columns
) -> dict:
    return {
        "hour_ts": at(hour) if isinstance(hour, str) else hour,
        "city": city,
        "latitude": 10.0,
        "longitude": 20.0,
        "temperature_c": 15.0,
        "feels_like_c": 14.0,
        "humidity_pct": 70.0,
        "precipitation_mm": 0.0,
        "windspeed_kmh": 12.0,
        "weather_code": 3,
        "run_date": "2026-05-25",
        **columns,
    }


def make_hourly_series(
    start_hour: str, column: str, hourly_values: list, **columns
) -> list[dict]:
    """Build readings for consecutive hours. An ellipsis in `hourly_values` skips that hour."""
    return [
        make_reading(at(start_hour) + timedelta(hours=i), **{column: value}, **columns)
        for i, value in enumerate(hourly_values)
        if value is not ...
    ]


def payload(
    hours: int = 2, start_hour: str = "2026-05-26T00:00", **hourly_overrides
) -> dict:
    hourly = {
        "time": [
            f"{at(start_hour) + timedelta(hours=i):%Y-%m-%dT%H:%M}"
            for i in range(hours)
        ],
        "temperature_2m": [21.5] * hours,
        "apparent_temperature": [19.0] * hours,
        "relative_humidity_2m": [55] * hours,
        "precipitation": [0.4] * hours,
        "windspeed_10m": [22.0] * hours,
        "weathercode": [61] * hours,
    }
    return {
        "latitude": 48.25,
        "longitude": -3.5,
        "hourly": {**hourly, **hourly_overrides},
    }


def make_response(
    response_id: int = 1, body: dict | str | None = ..., **columns
) -> dict:
    body = payload() if body is ... else body
    return {
        "response_id": response_id,
        "run_id": 1,
        "list_pos": response_id - 1,
        "city": "Aldmoor",
        "fetched_at": at("2026-05-27T06:00"),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **columns,
    }


def make_run(cities: str | None, run_id: int = 1, **columns) -> dict:
    return {
        "run_id": run_id,
        "started_at": at("2026-05-27T05:59"),
        "cities": cities,
        "dry_run": False,
        **columns,
    }


def place(
    city: str, latitude: float | None = 10.0, longitude: float | None = 20.0
) -> dict:
    return {"city": city, "latitude": latitude, "longitude": longitude}


def pull(
    campaign_id: int = 1,
    week: int = -1,
    day: int = 0,
    spend: str | None = None,
    **columns,
) -> dict:
    """Build a channel feed row for one day of a reporting week, with `pulled_at` set to the next morning."""
    report_date = REFRESH_DATE + timedelta(weeks=week, days=day)
    return {
        "campaign_id": campaign_id,
        "report_date": report_date,
        "pulled_at": at(f"{report_date + timedelta(days=1)}T05:00"),
        "brand": "acorn",
        "channel": "email",
        "spend": None if spend is None else Decimal(spend),
        **columns,
    }


def expected(
    channel: str = "email", metric: str = "clicks", brand: str = "acorn", **columns
) -> dict:
    return {"brand": brand, "channel": channel, "metric": metric, **columns}


def make_upload(
    csv_text: str | None,
    file_id: int = 1,
    file_path: str = "data/acorn/email.csv",
    **columns,
) -> dict:
    return {
        "file_id": file_id,
        "file_path": file_path,
        "uploaded_at": at("2026-05-26T06:00"),
        "csv_text": csv_text,
        **columns,
    }
