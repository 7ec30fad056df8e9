"""Tests for ingesting CSV exports and platform reports. The malformed CSV text in this file is synthetic."""

from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest

from skyledger.jobs.figures import FeedStore, UploadStore, fetch_platform_reports
from skyledger.jobs.publishing import (
    PublicationStore,
    read_refresh,
    refresh_from_folder,
)
from skyledger.operators.marketing.exports import (
    audit_headers,
    read_exports,
    validate_exports,
)
from skyledger.sources.platforms import PlatformClient, build_report_requests
from skyledger.sources.upload_folder import read_upload_folder
from skyledger.sources.web import WebClient
from tests.builders import REFRESH_DATE, at, expected, pull, table, make_upload, values


def parse_and_validate(spark, *uploads):
    return validate_exports(read_exports(table(spark, "export_files", list(uploads))))


def test_resolves_columns_by_name_in_any_order(spark):
    fields = [
        (" Date", "2026-05-19"),
        ('"campaign"', '" sale, ""big"" "'),
        ("note", "x"),
        ("CLICKS ", " 7 "),
    ]
    csv_texts = [
        "\N{BYTE ORDER MARK}" + "\r\n\r\n".join(map(",".join, zip(*order)))
        for order in permutations(fields)
    ]
    lines_df = read_exports(
        table(
            spark,
            "export_files",
            [make_upload(text, i) for i, text in enumerate(csv_texts)],
        )
    )
    assert (
        values(lines_df, "line_no", "date", "campaign", "clicks", "spend")
        == [(3, "2026-05-19", 'sale, "big"', "7", None)] * 24
    )


def test_invalid_lines_get_error_codes_without_affecting_other_lines(spark):
    errors_by_line = {
        '2026-05-19,"cut,1,2': "malformed",
        "2026-05-19,a,1": "malformed",
        "2026-05-19,a,1,2,3": "malformed",
        "2026-05-19, ,1,2": "missing_key",
        "19/05/2026,a,x,2": "bad_date",
        "2026-05-19,a,1.0,-2": "bad_number",
        "2026-05-19,a,1,2.345": "bad_number",
        "2026-05-19,a,1234567890123,2": "bad_number",
        "2026-05-19,a,,-0.01": "negative",
        "2026-05-19,a,,2.5": None,
    }
    result_df = parse_and_validate(
        spark, make_upload("\n".join(["date,campaign,clicks,spend", *errors_by_line]))
    )
    assert dict(values(result_df, "line", "error")) == errors_by_line
    valid_df = result_df.filter("campaign IS NOT NULL")
    assert values(valid_df, "report_date", "clicks", "spend") == [
        (date(2026, 5, 19), None, Decimal("2.5"))
    ]


def test_header_audit_reports_first_format_violation(spark):
    files = [
        make_upload("date,campaign", 1, "data/acorn/deep/email.csv"),
        make_upload(None, 2),
        make_upload("\r\ndate,campaign", 3),
        make_upload("date;campaign", 4),
        make_upload("date,campaign,z,Z", 5),
        make_upload("campaign,z,date,b\r\nc", 6),
        make_upload("Campaign, date", 7),
    ]
    audit_rows = values(
        audit_headers(table(spark, "export_files", files)),
        "file_id",
        "verdict",
        "unknown_columns",
    )
    assert [row[1:] for row in audit_rows] == [
        ("stray", None),
        ("empty", None),
        ("empty", None),
        ("no_key", ["date;campaign"]),
        ("repeated_column", ["z"]),
        ("unknown_column", ["b", "z"]),
        ("standard", []),
    ]


def test_reads_csv_folder_as_uploads_table(spark, tmp_path):
    root = tmp_path / "shared drive"
    for path in (
        "acorn 100%/email (1).csv",
        "acorn 100%/notes.txt",
        "birch/old/email.csv",
        "top.csv",
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(b"date,campaign\n2026-05-19,caf\xe9\n")
    uploads_df = read_upload_folder(spark, f"{root}/")
    assert values(read_exports(uploads_df), "brand", "channel", "campaign") == [
        ("acorn 100%", "email (1)", "caf\N{REPLACEMENT CHARACTER}")
    ]
    assert values(audit_headers(uploads_df), "verdict") == [
        "standard",
        "stray",
        "stray",
        "stray",
    ]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upload_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    uploads = [
        make_upload(
            "date,campaign,clicks\n2026-05-19,a,1\n2026-05-19,a,2\n2026-05-19,b,3", 9
        ),
        make_upload(
            "date,campaign,clicks\n2026-05-19,a,\n2026-05-19,b,-4",
            2,
            uploaded_at=at("2026-05-27T00:00"),
        ),
    ]
    store = UploadStore(spark, str(tmp_path))
    for i in order:
        store.merge(parse_and_validate(spark, uploads[i]))
    valid_df = store.campaign_days.read()
    rejected_df = store.quarantine.read()
    assert values(valid_df, "campaign", "clicks", "file_id", "versions") == [
        ("a", None, 2, 3),
        ("b", 3, 9, 1),
    ]
    assert values(rejected_df, "file_id", "line_no", "line", "error") == [
        (2, 3, "2026-05-19,b,-4", "negative")
    ]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_feed_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [pull(clicks=5, city="Aldmoor")] * 2 + [pull(2, clicks=1)],
        [pull(pulled_at=at("2026-05-27T00:00"))],
    ]
    store = FeedStore(spark, str(tmp_path))
    for i in order:
        store.merge(table(spark, "channel_feed", batches[i]))
    assert values(
        store.latest.read(), "campaign_id", "clicks", "city", "pulls", "first_pulled_at"
    ) == [
        (1, None, None, 2, at("2026-05-20T05:00")),
        (2, 1, None, 1, at("2026-05-20T05:00")),
    ]


def test_folder_refresh_retains_overwritten_uploads_and_parses_each_once(
    spark, tmp_path, monkeypatch
):
    csv_path = tmp_path / "uploads" / "acorn" / "email.csv"
    output_dir = f"{tmp_path}/published"
    csv_path.parent.mkdir(parents=True)

    def refresh(refresh_date):
        refresh_from_folder(
            f"{tmp_path}/uploads",
            output_dir,
            refresh_date,
            table(spark, "brand_channels", [expected()]),
        )

    csv_path.write_text("date,campaign,clicks\n2026-05-18,a,100\nTotal")
    refresh(date(2026, 5, 19))
    csv_path.write_text("date,campaign,clicks\n2026-05-25,a,50")
    refresh(REFRESH_DATE)
    monkeypatch.setattr("skyledger.operators.marketing.exports.read_exports", None)
    refresh(REFRESH_DATE)

    store = PublicationStore(spark, output_dir)
    assert values(store.read_scorecards(REFRESH_DATE), "wow_pct", "status") == [
        (-50.0, "Underperforming")
    ]
    assert values(store.read_scorecards(date(2026, 5, 19)), "value") == [100.0]
    assert values(read_refresh(store.alerts, REFRESH_DATE), "channel") == ["email"]
    assert values(store.quarantine.read(), "line") == ["Total"]


def test_platform_failures_are_quarantined_without_affecting_other_platforms(
    spark, tmp_path
):
    responses = {
        "https://mail.example?brand=a%26b&date=2026-05-25": (
            200,
            '{"campaigns": [{"campaign_id": 7, "spend": 1.25}]}',
        ),
        "https://ads.example?brand=a%26b&date=2026-05-25": (503, ""),
        "https://search.example?brand=a%26b&date=2026-05-25": (
            200,
            '{"campaigns": [{"campaign_id": 8, "clicks": "many"}]}',
        ),
    }
    endpoints = {
        "email": "https://mail.example",
        "display": "https://ads.example",
        "paid_search": "https://search.example",
    }
    channels_df = table(
        spark,
        "brand_channels",
        [expected(channel, brand="a&b") for channel in (*endpoints, "seo_organic")],
    )
    client = PlatformClient(
        endpoints, WebClient(lambda url, timeout: responses[url], tasks=2)
    )
    feed_df = fetch_platform_reports(
        build_report_requests(channels_df, date(2026, 5, 25), date(2026, 5, 25)),
        client,
        str(tmp_path),
    )
    assert values(feed_df, "campaign_id", "report_date", "channel", "spend") == [
        (7, date(2026, 5, 25), "email", Decimal("1.25"))
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "channel", "reason"
    ) == [
        ("display", "http"),
        ("paid_search", "bad_report"),
        ("seo_organic", "no_endpoint"),
    ]
