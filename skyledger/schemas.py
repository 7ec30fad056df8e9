"""Explicit schemas for the input tables and the hourly table. Schema inference is never used."""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(
    *bases: StructType, required: Collection[str] = (), **columns: DataType
) -> StructType:
    """Build a schema from the fields of ``bases`` plus ``columns``, which are nullable unless in ``required``."""
    base_fields = [field for base in bases for field in base]
    new_fields = [
        StructField(name, data_type, name not in required)
        for name, data_type in columns.items()
    ]
    return StructType(base_fields + new_fields)


CITY_REGISTRY = build_schema(
    city=STRING, latitude=DOUBLE, longitude=DOUBLE, required=["city"]
)

INGEST_RUNS = build_schema(
    run_id=BIGINT,
    started_at=TIMESTAMP,
    cities=STRING,
    start_date=STRING,
    end_date=STRING,
    dry_run=BOOLEAN,
    required=["run_id", "started_at", "dry_run"],
)

HTTP_OUTCOME = build_schema(
    fetched_at=TIMESTAMP,
    http_status=INT,
    transport_error=STRING,
    body=STRING,
    required=["fetched_at"],
)

REQUEST_KEY = build_schema(run_id=BIGINT, list_pos=INT, required=["run_id", "list_pos"])

WEATHER_RESPONSES = build_schema(
    build_schema(response_id=BIGINT, required=["response_id"]),
    build_schema(REQUEST_KEY, city=STRING, required=["city"]),
    HTTP_OUTCOME,
)

MEASUREMENTS = (
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "precipitation_mm",
    "windspeed_kmh",
)

_OBSERVATION = build_schema(
    hour_ts=TIMESTAMP,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    **dict.fromkeys(MEASUREMENTS, DOUBLE),
    weather_code=BIGINT,
    required=["hour_ts", "city"],
)

HOURLY_READINGS = build_schema(_OBSERVATION, run_date=STRING)

HOURLY_TABLE = build_schema(
    _OBSERVATION,
    weather_description=STRING,
    thermal_discomfort_delta=DOUBLE,
    hour_of_day=BIGINT,
    date=STRING,
    is_raining=BOOLEAN,
    wind_category=STRING,
    run_date=STRING,
)

BRANDS = build_schema(
    brand=STRING,
    brand_name=STRING,
    sector=STRING,
    upper_pct=DOUBLE,
    lower_pct=DOUBLE,
    alert_drop_pct=DOUBLE,
    required=["brand"],
)

BRAND_AND_CHANNEL = build_schema(
    brand=STRING, channel=STRING, required=["brand", "channel"]
)

BRAND_CHANNELS = build_schema(
    BRAND_AND_CHANNEL, metric=STRING, lower_is_better=BOOLEAN, required=["metric"]
)

MEASURE_FIELDS = build_schema(
    impressions=BIGINT,
    clicks=BIGINT,
    spend=MONEY,
    conversions=BIGINT,
    sends=BIGINT,
    opens=BIGINT,
    sessions=BIGINT,
)

MEASURES = tuple(MEASURE_FIELDS.names)

CHANNEL_FEED = build_schema(
    build_schema(
        campaign_id=BIGINT,
        report_date=DATE,
        pulled_at=TIMESTAMP,
        required=["campaign_id", "report_date", "pulled_at"],
    ),
    build_schema(BRAND_AND_CHANNEL, city=STRING),
    MEASURE_FIELDS,
)

EXPORT_FILES = build_schema(
    file_id=BIGINT,
    file_path=STRING,
    uploaded_at=TIMESTAMP,
    csv_text=STRING,
    required=["file_id", "file_path", "uploaded_at"],
)

INPUT_TABLES = {
    "city_registry": CITY_REGISTRY,
    "ingest_runs": INGEST_RUNS,
    "weather_responses": WEATHER_RESPONSES,
    "hourly_readings": HOURLY_READINGS,
    "brands": BRANDS,
    "brand_channels": BRAND_CHANNELS,
    "channel_feed": CHANNEL_FEED,
    "export_files": EXPORT_FILES,
}
