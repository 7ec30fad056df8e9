import json
from dataclasses import replace

import pytest

from skyledger import cli
from skyledger.sources.weather_service import WeatherService
from tests.builders import payload


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command using the test Spark session and a stubbed weather service."""
    body = json.dumps(payload(3))

    def fake_transport(url, timeout):
        return 200, body

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(
        cli,
        "WeatherService",
        lambda client: WeatherService(client=replace(client, transport=fake_transport)),
    )
    return lambda command_line: (
        cli.main(command_line.split()),
        capsys.readouterr().out,
    )


def test_ingest_then_report(command, tmp_path):
    (tmp_path / "cities.csv").write_text("city,latitude,longitude\nAldmoor,1.5,2.5\n")
    ingest_cmd = f"ingest --table {tmp_path}/hourly --state-dir {tmp_path}/state --registry {tmp_path}/cities.csv"
    exit_code, stdout = command(f"{ingest_cmd} --cities London")
    assert exit_code == 1 and "unknown_city" in stdout
    exit_code, stdout = command(f"{ingest_cmd} --cities Aldmoor")
    assert exit_code == 0 and "rows_loaded=3" in stdout
    command(f"{ingest_cmd} --cities Aldmoor")
    assert command(f"compact --table {tmp_path}/hourly") == (0, "compacted 1 days\n")
    assert (
        command(
            f"{ingest_cmd} --cities Aldmoor --replace --requests-per-second 100 --fetch-tasks 2"
        )[0]
        == 0
    )
    exit_code, stdout = command(
        f"report daily_summary --table {tmp_path}/hourly --today 2026-05-28"
    )
    assert exit_code == 0 and "|Aldmoor|2026-05-26|21.5" in stdout and "|1.2 " in stdout


def test_scorecard_then_brand(command, tmp_path):
    (tmp_path / "uploads" / "acorn").mkdir(parents=True)
    (tmp_path / "uploads" / "acorn" / "email.csv").write_text(
        "date,campaign,clicks\n2026-05-18,a,10\n2026-05-19,a,15\n"
    )
    (tmp_path / "channels.csv").write_text(
        "brand,channel,metric,lower_is_better\nacorn,email,clicks,\n"
    )
    output_args = f"--output {tmp_path}/out --refresh-date 2026-05-26"
    assert (
        command(
            f"scorecard --uploads {tmp_path}/uploads --channels {tmp_path}/channels.csv {output_args}"
        )[0]
        == 0
    )
    assert "|50.0   |On track|true" in command(f"brand acorn {output_args}")[1]
    page = command(f"brand acorn --page {output_args}")[1]
    assert (
        "email is your standout this week (+50% clicks)" in page
        and "2026-06-02" in page
    )


def test_query_and_stream(command, spark, awkward_dir, tmp_path):
    assert (
        command(f"query wettest_days --data-dir {awkward_dir} --save {tmp_path}/saved")[
            0
        ]
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 10
    dir_args = f"--data-dir {awkward_dir} --state-dir {tmp_path}/job"
    assert command(f"stream drop-alerts {dir_args} --refresh-date 2026-05-26")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/job/alerts").count() > 0
