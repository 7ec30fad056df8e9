"""Fetch daily campaign reports from advertising platforms, as an alternative to CSV uploads.

Authentication and field mapping are platform-specific and are delegated to the endpoint or transport.
Each endpoint is called with ``?brand=...&date=yyyy-MM-dd`` and returns that day's campaigns::

    {"campaigns": [{"campaign_id": 7, "city": "Paris", "clicks": 31, "spend": 12.5}]}
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    format_string,
    inline,
    lit,
    sequence,
    url_encode,
)
from pyspark.sql.types import ArrayType

from skyledger.functions.lookup import map_lookup
from skyledger.functions.parsing import parse_json_object
from skyledger.schemas import BIGINT, CHANNEL_FEED, MEASURE_FIELDS, STRING, build_schema
from skyledger.sources.web import WebClient, classify_fetch_failure

_REPORT_SCHEMA = build_schema(
    campaigns=ArrayType(build_schema(MEASURE_FIELDS, campaign_id=BIGINT, city=STRING))
)


def build_report_requests(
    channels: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build one request per expected channel and day. Daily requests keep responses small for large brands."""
    report_dates = sequence(lit(start_date), lit(end_date))
    return channels.select(
        "brand", "channel", explode(report_dates).alias("report_date")
    )


@dataclass(frozen=True)
class PlatformClient:
    """Fetches campaign reports from per-channel endpoints through an HTTP client."""

    endpoints: Mapping[str, str]
    client: WebClient = WebClient()

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return each request with its response, parsed ``campaigns`` and failure ``reason``, if any.

        Requests for channels with no configured endpoint are not sent and get the reason 'no_endpoint'.
        """
        requests = requests.select("brand", "channel", "report_date")
        has_endpoint = col("channel").isin(*self.endpoints)
        supported_requests = requests.filter(has_endpoint).withColumn(
            "url", self.request_url()
        )
        report = parse_json_object(col("body"), _REPORT_SCHEMA)
        campaigns = col("report.campaigns")
        has_campaign_ids = forall(
            campaigns, lambda campaign: campaign["campaign_id"].isNotNull()
        )
        reason = classify_fetch_failure().when(
            ~has_campaign_ids.eqNullSafe(True), "bad_report"
        )
        responses = self.client.fetch(supported_requests).withColumn("report", report)
        responses = responses.withColumns(
            {"campaigns": campaigns, "reason": reason}
        ).drop("url", "report")
        unsupported_requests = requests.filter(~has_endpoint).withColumn(
            "reason", lit("no_endpoint")
        )
        return responses.unionByName(unsupported_requests, allowMissingColumns=True)

    def request_url(self) -> Column:
        """Build the request URL from the channel's endpoint, the brand and the report date."""
        endpoint = map_lookup(col("channel"), self.endpoints)
        return format_string(
            "%s?brand=%s&date=%s",
            endpoint,
            url_encode("brand"),
            col("report_date").cast("string"),
        )


def parse_feed_rows(reports: DataFrame) -> DataFrame:
    """Flatten valid reports into channel feed rows."""
    return (
        reports.filter(col("reason").isNull())
        .select(
            "brand",
            "channel",
            "report_date",
            col("fetched_at").alias("pulled_at"),
            inline("campaigns"),
        )
        .select(*CHANNEL_FEED.names)
    )
