"""End-to-end tests for the weather ingest job, using a stub service that needs no network access."""

import json
from datetime import UTC, date, datetime, timedelta
from io import BytesIO
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.functions import col

from skyledger.jobs import ingest
from skyledger.jobs.layouts import hourly_table
from skyledger.operators.weather.places import validate_registry
from skyledger.operators.weather.requests import consolidate_requests, plan_requests
from skyledger.operators.weather.runs import (
    match_responses_to_requests,
    compute_request_coverage,
)
from skyledger.schemas import HOURLY_TABLE
from skyledger.sources.cities import build_default_registry
from skyledger.sources.tables import ParquetTable
from skyledger.sources.weather_service import WeatherService
from skyledger.sources.web import WebClient, http_get
from tests.builders import (
    at,
    payload,
    place,
    collect_dicts,
    make_response,
    make_run,
    table,
    values,
)


def make_flaky_service() -> WeatherService:
    """Build a stub service that returns six hours of data for all but three cities.

    Tokyo times out, Paris fails with a connection reset, and Dubai returns HTTP 429.
    """
    body = json.dumps(payload(6))

    def transport(url, timeout):
        if "latitude=35.6895" in url:
            raise URLError(TimeoutError())
        if "latitude=48.8566" in url:
            raise ConnectionResetError("reset")
        return (429, "slow down") if "latitude=25.2048" in url else (200, body)

    return WeatherService(client=WebClient(transport, tasks=2))


def make_echo_service(**options) -> WeatherService:
    return WeatherService(
        client=WebClient(
            lambda url, timeout: (200, f"{url}&timeout={timeout}"), tasks=2
        ),
        **options,
    )


def load(spark, base_dir, cities, **options):
    return ingest.ingest(
        spark,
        f"{base_dir}/hourly",
        f"{base_dir}/state",
        cities,
        service=make_flaky_service(),
        **options,
    )


@pytest.mark.parametrize("listed_runs", [1, 10])
def test_loads_all_non_dry_runs_regardless_of_listed_runs_limit(
    spark, tmp_path, monkeypatch, listed_runs
):
    monkeypatch.setattr(ingest, "_MAX_LISTED_RUNS", listed_runs)
    run_ids = [-5, 1, 2, 2**62]
    runs = table(
        spark, "ingest_runs", [make_run("London", i, dry_run=i == 1) for i in run_ids]
    )
    requests = plan_requests(runs, build_default_registry(spark))
    hourly = hourly_table(spark, f"{tmp_path}/hourly")
    quarantine = ingest.request_quarantine_table(spark, f"{tmp_path}/bad")
    ingest.ingest_requests(
        requests, make_flaky_service().fetch(requests), hourly, quarantine
    )
    assert (hourly.read().count(), quarantine.read().count()) == (3 * 6, 0)


def test_all_built_in_cities_have_valid_coordinates(spark):
    assert (
        values(validate_registry(build_default_registry(spark)), "valid") == [True] * 11
    )


def test_city_names_are_trimmed_then_matched_exactly(spark):
    runs = table(
        spark,
        "ingest_runs",
        [make_run(" London\t,london,, London", end_date="whenever")],
    )
    requests = plan_requests(runs, build_default_registry(spark))
    assert values(requests, "list_pos", "city", "known") == [
        (0, "London", True),
        (1, "london", False),
        (2, "", False),
        (3, "London", True),
    ]
    assert set(values(requests, "start_date", "end_date")) == {
        ("2026-05-21", "whenever")
    }


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, BytesIO(b"slow down"))

    monkeypatch.setattr("skyledger.sources.web.urlopen", raise_http_error)
    assert http_get("https://weather.example", 15) == (429, "slow down")


def test_overlapping_and_adjacent_date_ranges_are_merged(spark):
    day_ranges = [("01", "10"), ("03", "04"), ("11", "12"), ("14", "14"), ("20", "19")]
    runs = [
        make_run(
            "London",
            i,
            start_date=f"2026-05-{start_day}",
            end_date=f"2026-05-{end_day}",
        )
        for i, (start_day, end_day) in enumerate(day_ranges)
    ]
    assert values(
        consolidate_requests(
            plan_requests(
                table(spark, "ingest_runs", runs), build_default_registry(spark)
            )
        )
    ) == [
        ("London", date(2026, 5, 1), date(2026, 5, 12), 3, 2),
        ("London", date(2026, 5, 14), date(2026, 5, 14), 1, 0),
    ]


def test_request_coverage_uses_latest_response(spark):
    runs = table(
        spark,
        "ingest_runs",
        [make_run("London", start_date="2026-05-26", end_date="2026-05-26")],
    )
    responses = [
        make_response(1, payload(24)),
        make_response(2, payload(24, "2026-05-26T02:00"), list_pos=0),
    ]
    matched_df = match_responses_to_requests(
        plan_requests(runs, build_default_registry(spark)),
        table(spark, "weather_responses", responses),
    )
    assert values(
        compute_request_coverage(matched_df),
        "hours_asked",
        "hours_missing",
        "surplus_rows",
    ) == [(24, 2, 2)]


def test_default_run_requests_one_week_for_three_cities(spark, tmp_path):
    ingest.ingest(
        spark,
        f"{tmp_path}/hourly",
        str(tmp_path),
        service=make_echo_service(variables=["precipitation", "weathercode"]),
    )
    responses_by_city = {
        row["city"]: row
        for row in collect_dicts(
            ingest.landing_table(spark, f"{tmp_path}/responses").read()
        )
    }
    params = {
        name: value
        for name, (value,) in parse_qs(
            urlsplit(responses_by_city["London"]["body"]).query
        ).items()
    }
    start, end = (
        datetime.fromisoformat(params.pop(name)).replace(tzinfo=UTC)
        for name in ("start_date", "end_date")
    )
    assert set(responses_by_city) == {"London", "New York", "Tokyo"}
    assert params == {
        "hourly": "precipitation,weathercode",
        "timezone": "UTC",
        "latitude": "51.5074",
        "longitude": "-0.1278",
        "timeout": "15",
    }
    assert end - start == timedelta(days=6)
    assert timedelta(0) <= datetime.now(UTC) - end < timedelta(hours=25)


def test_quarantines_failed_cities_and_loads_the_rest(spark, tmp_path):
    result = load(spark, tmp_path, "London,Tokyo,Atlantis,Paris,Dubai,London")
    hourly_df = hourly_table(spark, f"{tmp_path}/hourly").read()
    assert hourly_df.columns == HOURLY_TABLE.names
    assert values(hourly_df, "city") == ["London"] * 12
    quarantined_df = ingest.request_quarantine_table(
        spark, f"{tmp_path}/state/quarantine"
    ).read()
    expected_reasons = [
        ("Atlantis", "unknown_city"),
        ("Dubai", "http"),
        ("Paris", "network"),
        ("Tokyo", "timeout"),
    ]
    assert (
        values(quarantined_df, "city", "reason")
        == values(result.failures(), "city", "reason")
        == expected_reasons
    )
    assert values(result.summary().drop("run_id")) == [
        (6, 1, 2, 3, ["Tokyo", "Paris", "Dubai"], 12, 12, 12, 0)
    ]


def test_run_without_successful_requests_fails_and_creates_no_table(spark, tmp_path):
    assert values(load(spark, tmp_path, "Tokyo,Atlantis").summary(), "exit_code") == [1]
    assert not (tmp_path / "hourly").exists()


def test_dry_run_previews_ten_rows_and_writes_nothing(spark, tmp_path):
    result = load(spark, tmp_path, "Tokyo,Sydney,Delhi", dry_run=True)
    expected_rows = [(1, pos, "Sydney", 12) for pos in range(6)] + [
        (2, pos, "Delhi", 12) for pos in range(4)
    ]
    assert (
        values(result.preview(), "list_pos", "pos", "city", "total_rows")
        == expected_rows
    )
    assert values(result.summary(), "rows_kept", "rows_loaded") == [(12, 0)]
    assert not list(tmp_path.iterdir())


def test_write_failure_fails_the_run(spark, tmp_path):
    (tmp_path / "hourly").write_text("a file where the table should be")
    with pytest.raises(Exception, match="hourly"):
        load(spark, tmp_path, "London")


def test_fetch_skips_requests_already_in_landing_table(spark, tmp_path):
    call_log = tmp_path / "calls"

    def transport(url, timeout):
        with call_log.open("a") as log:
            log.write(url + "\n")
        return 200, "{}"

    landing = ingest.landing_table(spark, f"{tmp_path}/landing")
    for cities in ("London,Atlantis", "London,Atlantis,Paris"):
        requests = plan_requests(
            table(spark, "ingest_runs", [make_run(cities)]),
            build_default_registry(spark),
        )
        ingest.fetch_to_landing(
            requests, WeatherService(client=WebClient(transport, tasks=2)), landing
        )
    assert values(landing.read(), "city") == ["London", "Paris"]
    assert len(call_log.read_text().splitlines()) == 2


def test_interrupted_fetch_resumes_after_last_written_batch(
    spark, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"
    original_append = ParquetTable.append

    def transport(url, timeout):
        with call_log.open("a") as log:
            log.write(url + "\n")
        return 200, "{}"

    def append_then_fail(self, df):
        original_append(self, df)
        raise InterruptedError

    runs = table(spark, "ingest_runs", [make_run(",".join(["London"] * 12), 2**62 + 1)])
    requests = plan_requests(runs, build_default_registry(spark))
    landing = ingest.landing_table(spark, f"{tmp_path}/landing")
    service = WeatherService(client=WebClient(transport, tasks=2, requests_per_task=2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "append", append_then_fail)
        ingest.fetch_to_landing(requests, service, landing)
    assert 0 < landing.read().count() < 12
    ingest.fetch_to_landing(requests, service, landing)
    assert (
        len(set(values(landing.read(), "response_id")))
        == len(call_log.read_text().splitlines())
        == 12
    )


def test_client_respects_rate_limit(spark):
    client = WebClient(lambda url, timeout: (200, ""), tasks=2, requests_per_second=20)
    fetch_times = values(
        client.fetch(spark.range(20).selectExpr("'https://weather.example' AS url")),
        "fetched_at",
    )
    assert fetch_times[-1] - fetch_times[0] >= timedelta(seconds=0.8)


def test_runs_with_same_timestamp_quarantine_failures_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ingest, "datetime", SimpleNamespace(now=lambda tz: at("2026-05-27T06:00"))
    )
    for city in ("Tokyo", "Tokyo"):
        load(spark, tmp_path, city)
    assert (
        len(
            set(
                values(
                    ingest.request_quarantine_table(
                        spark, f"{tmp_path}/state/quarantine"
                    ).read(),
                    "response_id",
                )
            )
        )
        == 2
    )


def test_replace_mode_is_idempotent_and_preserves_other_cities(spark, tmp_path):
    load(spark, tmp_path, "Sydney,London,London")
    for cities in ("London,London,Tokyo", "London,London,Tokyo", "Tokyo"):
        load(spark, tmp_path, cities, replace=True)
        assert (
            values(hourly_table(spark, f"{tmp_path}/hourly").read(), "city")
            == ["London"] * 6 + ["Sydney"] * 6
        )


def test_rejected_response_is_quarantined_once_with_its_body(spark, tmp_path):
    # The malformed body is synthetic test data.
    responses = table(
        spark, "weather_responses", [make_response(1), make_response(2, "<html>")]
    )
    quarantine = ingest.response_quarantine_table(spark, str(tmp_path))
    for _ in range(2):
        validated_df = ingest.validate_and_quarantine(responses, quarantine)
        assert values(validated_df, "response_id", "accepted") == [
            (1, True),
            (2, False),
        ]
    assert values(quarantine.read(), "response_id", "reason", "body") == [
        (2, "bad_json", "<html>")
    ]


class TestResumableIngest:
    FINISHED = [
        (0, "loaded", 30),
        (1, "loaded", 30),
        (2, "failed", 0),
        (3, "pending", 0),
    ]

    @pytest.fixture
    def requests(self, spark):
        runs = table(
            spark,
            "ingest_runs",
            [
                make_run("Aldmoor,Aldmoor,Aldmoor,Aldmoor,Atlantis"),
                make_run("Aldmoor", 2, dry_run=True),
            ],
        )
        return plan_requests(runs, table(spark, "city_registry", [place("Aldmoor")]))

    @pytest.fixture
    def responses(self, spark):
        return table(
            spark,
            "weather_responses",
            [
                make_response(1, payload(30)),
                make_response(2, payload(30)),
                make_response(3, ""),
            ],
        )

    def test_restart_completes_partial_load(
        self, spark, tmp_path, monkeypatch, requests, responses
    ):
        job = ingest.ResumableIngest(spark, str(tmp_path))
        original_append = ParquetTable.append

        def append_subset_then_fail(self, df):
            original_append(self, df.filter(col("pos") % 3 == 0))
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(ParquetTable, "append", append_subset_then_fail)
            job.load(requests, responses)
        assert job.hourly.read().count() == 20
        job.load(requests, responses)
        assert (
            values(job.progress(requests), "list_pos", "state", "stored_rows")
            == self.FINISHED
        )
        assert values(job.quarantine.read(), "list_pos", "reason") == [(2, "bad_json")]

    def test_restart_loads_only_new_responses(
        self, spark, tmp_path, requests, responses
    ):
        job = ingest.ResumableIngest(spark, str(tmp_path))
        job.load(requests, responses)
        files_before = set(tmp_path.rglob("*.parquet"))
        job.load(requests, responses)
        assert set(tmp_path.rglob("*.parquet")) == files_before
        late_responses = table(
            spark,
            "weather_responses",
            [make_response(4, fetched_at=at("2026-05-29T00:00"))],
        )
        job.load(requests, responses.union(late_responses))
        assert values(job.progress(requests), "list_pos", "state", "stored_rows") == [
            *self.FINISHED[:3],
            (3, "loaded", 2),
        ]
