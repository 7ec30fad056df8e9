"""Streaming output must match the batch result regardless of micro-batch boundaries, row order or restarts."""

import random
from datetime import timedelta
from functools import partial
from inspect import signature

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.jobs.figures import UploadStore
from skyledger.plans.sql import load_sql
from skyledger.schemas import INPUT_TABLES
from skyledger.sources.inputs import read_tables, stream_table
from skyledger.sources.tables import ParquetTable
from skyledger.streaming import fetches, marketing, weather
from tests.awkward_tables import build_edge_case_tables
from tests.builders import (
    REFRESH_DATE,
    make_arrow_table,
    at,
    expected,
    pull,
    make_reading,
    make_response,
    table,
    make_upload,
    values,
)
from tests.comparing import assert_tables_equal, run_sql

JOBS = {
    "stream_ingest_weather": (weather.ingest_responses, ["weather_responses"], []),
    "stream_dedupe_hourly": (weather.dedupe_readings, ["hourly_readings"], []),
    "stream_latest_conditions": (
        weather.track_latest_conditions,
        ["hourly_readings"],
        [],
    ),
    "stream_daily_weather": (weather.summarise_days, ["hourly_readings"], []),
    "stream_fetch_alerts": (fetches.watch_error_rates, ["weather_responses"], []),
    "stream_fetch_incidents": (fetches.track_incidents, ["weather_responses"], []),
    "stream_export_refresh": (
        marketing.refresh_from_uploads,
        ["export_files"],
        ["brand_channels"],
    ),
    "stream_drop_alerts": (
        marketing.track_drop_alerts,
        ["channel_feed"],
        ["brand_channels", "brands"],
    ),
    "stream_campaign_weather": (
        marketing.join_campaigns_with_weather,
        ["channel_feed", "hourly_readings"],
        [],
    ),
}


class LandingZone:
    """A source directory that receives files one at a time, plus a root directory for job output and checkpoints."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.root = str(base_dir / "job")

    def add(self, table_name, rows):
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_TABLES[table_name], rows), self.folder / "arriving"
        )
        (self.folder / "arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
        return self.stream(table_name)

    def stream(self, table_name):
        return stream_table(self.spark, str(self.folder), table_name)

    def forget_last_commit(self):
        """Delete each checkpoint's latest commit to simulate a crash just before the last micro-batch commits."""
        for commits_dir in self.folder.rglob("commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            for entry in commits_dir.iterdir():
                if entry.name.strip(".").split(".")[0] == str(last_batch_id):
                    entry.unlink()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_replay_match_batch_result(
    spark, landing, awkward_dir, name
):
    job, stream_sources, static_sources = JOBS[name]
    static_args = (
        [*read_tables(spark, awkward_dir, *static_sources), REFRESH_DATE]
        if static_sources
        else []
    )
    tables = build_edge_case_tables()

    def run_job():
        return job(
            *map(landing.stream, stream_sources), *static_args, landing.root
        ).wait()

    for batch_index in range(3):
        for source in stream_sources:
            landing.add(
                source,
                random.Random(7).sample(tables[source], len(tables[source]))[
                    batch_index::3
                ],
            )
        run_job()
    landing.forget_last_commit()
    expected_table = run_sql(awkward_dir, load_sql(name))
    assert_tables_equal(run_job().select(*expected_table.column_names), expected_table)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, (job, *_) in JOBS.items()
        if "buckets" in signature(job).parameters
    ],
)
def test_single_row_batch_rewrites_only_one_bucket(spark, landing, name):
    job, stream_sources, static_sources = JOBS[name]
    keys = [f"key{i}" for i in range(12)]
    static_rows = {
        "brand_channels": [expected(brand=key) for key in keys],
        "brands": [],
    }
    static_args = (
        [
            *(table(spark, source, static_rows[source]) for source in static_sources),
            REFRESH_DATE,
        ]
        if static_sources
        else []
    )

    def make_source_rows(source, index, key):
        csv_content = f"date,campaign,clicks\n2026-05-22,{index},5"
        return {
            "hourly_readings": [make_reading(city=key, temperature_c=float(index))],
            "export_files": [make_upload(csv_content, index, f"data/{key}/email.csv")],
            "channel_feed": [
                pull(index, week, 3, brand=key, city=key, clicks=-50 * week)
                for week in (-1, -2)
            ],
        }[source]

    def run_and_list_files(batches):
        job(
            *(landing.add(*batch) for batch in zip(stream_sources, batches)),
            *static_args,
            landing.root,
        ).wait()
        return set(landing.folder.glob("job/**/*.parquet"))

    files_before = run_and_list_files(
        [
            [
                row
                for indexed_key in enumerate(keys)
                for row in make_source_rows(source, *indexed_key)
            ]
            for source in stream_sources
        ]
    )
    files_after = run_and_list_files(
        [make_source_rows(source, 20, keys[0])[:1] for source in stream_sources]
    )
    assert len({file.parent.name for file in files_before}) > 4
    assert len({file.parent.name for file in files_before ^ files_after}) == 1


def test_restart_rejects_changed_refresh_date_or_bucket_count(spark, landing):
    channels_df = table(spark, "brand_channels", [expected()])
    brands_df = table(spark, "brands", [])
    pulls_stream = landing.add("channel_feed", [])
    uploads_stream = landing.add("export_files", [])
    for name, start_job in {
        "alerts": partial(
            marketing.track_drop_alerts, pulls_stream, channels_df, brands_df
        ),
        "uploads": partial(marketing.refresh_from_uploads, uploads_stream, channels_df),
    }.items():
        start_job(REFRESH_DATE, f"{landing.root}/{name}").wait()
        with pytest.raises(ValueError, match="made with refresh_date 2026-05-26"):
            start_job(REFRESH_DATE + timedelta(weeks=1), f"{landing.root}/{name}")

    weather.dedupe_readings(
        landing.add("hourly_readings", [make_reading()]), landing.root, buckets=2
    ).wait()
    with pytest.raises(StreamingQueryException, match="made with buckets 2"):
        weather.dedupe_readings(
            landing.add("hourly_readings", [make_reading()]), landing.root, buckets=3
        ).wait()


def test_restart_recovers_from_failure_between_table_writes(landing, monkeypatch):
    weather.summarise_days(
        landing.add("hourly_readings", [make_reading(temperature_c=40.0)]), landing.root
    ).wait()
    revised_stream = landing.add(
        "hourly_readings", [make_reading(temperature_c=20.0, run_date="2026-05-26")]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, "upsert", None)
        weather.summarise_days(revised_stream, landing.root).wait()
    assert values(
        weather.summarise_days(revised_stream, landing.root).wait(),
        "hours",
        "max_temp_c",
    ) == [(1, 20.0)]


def test_processing_time_trigger_picks_up_new_files(landing):
    job = weather.track_latest_conditions(
        landing.add("hourly_readings", [make_reading()]), landing.root, every="1 second"
    )
    try:
        job.query.processAllAvailable()
        landing.add(
            "hourly_readings",
            [
                make_reading("2026-05-25T23:00"),
                make_reading("2026-05-26T00:00"),
                make_reading("2026-03-01T00:00"),
            ],
        )
        job.query.processAllAvailable()
    finally:
        job.stop()
    assert values(job.read(), "hour_ts") == [at("2026-05-25T23:00")]


def test_late_failure_merges_incidents_across_week_boundary(landing):
    def process_failures(*offsets_seconds):
        rows = [
            make_response(
                s,
                http_status=503,
                fetched_at=at("2026-05-24T23:59") + timedelta(seconds=s),
            )
            for s in offsets_seconds
        ]
        return values(
            fetches.track_incidents(
                landing.add("weather_responses", rows), landing.root
            ).wait(),
            "failures",
        )

    assert process_failures(30, 90, 149) == [1, 2]
    assert process_failures(31) == [4]


def test_alert_is_retracted_when_prior_week_is_restated(spark, landing):
    job_args = (
        table(spark, "brand_channels", [expected()]),
        table(spark, "brands", []),
        REFRESH_DATE,
        landing.root,
    )

    def process_batch(*pulls):
        return values(
            marketing.track_drop_alerts(
                landing.add("channel_feed", list(pulls)), *job_args
            ).wait(),
            "week",
            "wow_pct",
        )

    assert process_batch(pull(week=-2, clicks=100), pull(clicks=50)) == [(-1, -50.0)]
    assert process_batch(pull(week=0, clicks=1)) == [(-1, -50.0)]
    assert (
        process_batch(pull(week=-2, clicks=50, pulled_at=at("2026-05-27T00:00"))) == []
    )


def test_campaign_joins_late_weather_and_is_removed_when_city_becomes_null(
    landing, monkeypatch
):
    def process_batch(pulls, readings):
        streams = landing.add("channel_feed", pulls), landing.add(
            "hourly_readings", readings
        )
        return values(
            marketing.join_campaigns_with_weather(*streams, landing.root).wait(),
            "conversions",
            "weather_hours",
        )

    assert process_batch([pull(day=3, city="Aldmoor", conversions=4)], []) == []
    assert process_batch([], [make_reading(), make_reading()]) == [(4, 1)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(marketing, "brand_city_days", None)
        process_batch(
            [pull(day=3, conversions=4, pulled_at=at("2026-05-27T00:00"))], []
        )
    assert process_batch([], []) == []


class TestCampaignsWithWeather:
    @pytest.fixture
    def start(self, landing):
        def start_job(pulls, readings, **options):
            streams = landing.add("channel_feed", pulls), landing.add(
                "hourly_readings", readings
            )
            return marketing.join_campaigns_with_weather(
                *streams, landing.root, **options
            )

        return start_job

    def test_scanning_readings_does_not_rescan_pulls(self, start, rows_read):
        pulls = [pull(1, day=3, city="Aldmoor", conversions=4)] * 1000
        pulls += [pull(2, day=3, conversions=9), pull(3, day=3, city="")]
        readings = [make_reading(precipitation_mm=1.0)] * 2 + [
            make_reading(city="", precipitation_mm=None)
        ]
        results = []
        assert (
            len(pulls)
            < rows_read(lambda: results.append(start(pulls, readings).wait()))
            < 1.1 * len(pulls)
        )
        assert values(
            results[0], "city", "conversions", "weather_hours", "rainy_hours"
        ) == [
            ("", None, 1, 0),
            ("Aldmoor", 4, 1, 1),
        ]

    @pytest.mark.parametrize(
        ("pulls", "readings", "column"),
        [([pull(None)], [], "campaign_id"), ([], [make_reading(city=None)], "city")],
    )
    def test_null_key_in_either_stream_fails_entire_job(
        self, spark, start, pulls, readings, column
    ):
        with pytest.raises(StreamingQueryException, match=f"required column {column}"):
            start(pulls, readings, every="1 second").wait()
        assert not spark.streams.active


def test_malformed_records_are_quarantined_without_failing_stream(spark, landing):
    # The malformed response body and CSV line are synthetic test data.
    responses_stream = landing.add("weather_responses", [make_response(1, "<html>")])
    assert weather.ingest_responses(responses_stream, landing.root).wait().count() == 0
    assert values(
        spark.read.parquet(f"{landing.root}/quarantine"), "reason", "body"
    ) == [("bad_json", "<html>")]

    uploads_stream = landing.add("export_files", [make_upload("date,campaign\nTotal")])
    uploads_root = f"{landing.root}-uploads"
    channels_df = table(spark, "brand_channels", [expected()])
    assert (
        marketing.refresh_from_uploads(
            uploads_stream, channels_df, REFRESH_DATE, uploads_root
        )
        .wait()
        .count()
        == 0
    )
    assert values(
        UploadStore(spark, uploads_root).quarantine.read(), "error", "line"
    ) == [("malformed", "Total")]
