"""Fetch responses from the public hourly forecast API."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, url_encode, xxhash64

from skyledger.schemas import WEATHER_RESPONSES
from skyledger.sources.web import WebClient

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# API variable names for each measurement column and for the weather code.
MEASUREMENT_VARIABLES = {
    "temperature_c": "temperature_2m",
    "feels_like_c": "apparent_temperature",
    "humidity_pct": "relative_humidity_2m",
    "precipitation_mm": "precipitation",
    "windspeed_kmh": "windspeed_10m",
}
CODE_VARIABLE = "weathercode"
HOURLY_VARIABLES = (*MEASUREMENT_VARIABLES.values(), CODE_VARIABLE)


@dataclass(frozen=True)
class WeatherService:
    """A forecast API source, configured with an endpoint URL, hourly variables and an HTTP client."""

    url: str = FORECAST_URL
    variables: Sequence[str] = HOURLY_VARIABLES
    client: WebClient = WebClient()

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one response row per request, with its body or its timeout, HTTP or network error."""
        response_id = xxhash64("run_id", "list_pos")
        urls_df = requests.select(
            response_id.alias("response_id"),
            "run_id",
            "list_pos",
            "city",
            self.request_url().alias("url"),
        )
        return self.client.fetch(urls_df).select(*WEATHER_RESPONSES.names)

    def request_url(self) -> Column:
        """Build the URL for each request's coordinates and date range, in UTC."""
        query_params = [
            concat_ws("", lit(f"{name}="), url_encode(col(name).cast("string")))
            for name in ("latitude", "longitude", "start_date", "end_date")
        ]
        return concat_ws(
            "&",
            lit(f"{self.url}?hourly={','.join(self.variables)}&timezone=UTC"),
            *query_params,
        )
