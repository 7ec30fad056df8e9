"""The command line: load weather, report on it, refresh scorecards, and run any query or stream."""

import argparse
import inspect
import math
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.ingest import ingest, new_run_id
from skyledger.jobs.layouts import hourly_table
from skyledger.jobs.publishing import PublicationStore, refresh_from_folder
from skyledger.operators.weather import reports
from skyledger.plans.catalogue import discover_queries
from skyledger.schemas import BRAND_CHANNELS, BRANDS, CITY_REGISTRY
from skyledger.session import build_session
from skyledger.sources.cities import DEFAULT_CITIES
from skyledger.sources.inputs import read_file, read_tables, stream_table
from skyledger.sources.tables import ParquetTable
from skyledger.sources.weather_service import WeatherService
from skyledger.sources.web import WebClient
from skyledger.streaming import fetches, marketing, weather
from skyledger.streaming.runner import DEFAULT_BUCKETS

_REPORTS = (
    "daily_summary",
    "diurnal_profile",
    "wind_distribution",
    "wettest_days",
    "condition_frequency",
)

# Each streaming job with the tables that it follows and those that it reads once.
_STREAMS = {
    "ingest": (weather.ingest_responses, ["weather_responses"], []),
    "dedupe": (weather.dedupe_readings, ["hourly_readings"], []),
    "daily": (weather.summarise_days, ["hourly_readings"], []),
    "latest": (weather.track_latest_conditions, ["hourly_readings"], []),
    "fetch-alerts": (fetches.watch_error_rates, ["weather_responses"], []),
    "fetch-incidents": (fetches.track_incidents, ["weather_responses"], []),
    "uploads": (marketing.refresh_from_uploads, ["export_files"], ["brand_channels"]),
    "drop-alerts": (
        marketing.track_drop_alerts,
        ["channel_feed"],
        ["brand_channels", "brands"],
    ),
    "campaign-weather": (
        marketing.join_campaigns_with_weather,
        ["channel_feed", "hourly_readings"],
        [],
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    return options.command(build_session(options.master), options) or 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch hourly weather and append it to the hourly table. Exits with 1 if no city succeeded."""
    registry = (
        read_file(spark, options.registry, CITY_REGISTRY) if options.registry else None
    )
    client = WebClient(
        tasks=options.fetch_tasks, requests_per_second=options.requests_per_second
    )
    print(f"starting run {options.run_id}", flush=True)
    result = ingest(
        spark,
        options.table,
        options.state_dir,
        options.cities,
        options.start_date,
        options.end_date,
        options.dry_run,
        registry,
        WeatherService(client=client),
        options.replace,
        options.run_id,
    )
    if options.dry_run:
        result.preview().show(truncate=False)
    result.failures().select("city", "reason").show(options.rows, truncate=False)
    summary = result.summary().drop("failed_cities").first()
    print(", ".join(f"{name}={value}" for name, value in summary.asDict().items()))
    return summary["exit_code"]


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the five standard reports on the hourly table."""
    arguments = [options.today] if options.name == "daily_summary" else []
    _save_or_show(
        getattr(reports, options.name)(
            hourly_table(spark, options.table).read(), *arguments
        ),
        options,
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the days of the hourly table that many appends have left in small files."""
    table = hourly_table(spark, options.table)
    if not isinstance(table, ParquetTable):
        raise SystemExit("only a table in a folder can be compacted")
    print(f"compacted {len(table.compact(options.target_mb << 20))} days")


def _scorecard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish every brand's scorecard, page and alerts from the folder of CSV uploads."""
    channels = read_file(spark, options.channels, BRAND_CHANNELS)
    brands = read_file(spark, options.brands, BRANDS) if options.brands else None
    refresh_from_folder(
        options.uploads,
        options.output,
        options.refresh_date,
        channels,
        brands,
        options.folder_per_brand,
    )


def _brand(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one brand's published scorecard, or its whole page."""
    published = PublicationStore(spark, options.output)
    read = published.read_cards if options.page else published.read_scorecards
    _save_or_show(read(options.refresh_date, options.name), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _save_or_show(discover_queries()[options.name](spark, options.data_dir), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job on a folder of input tables."""
    job, followed, fixed = _STREAMS[options.name]
    arguments = [stream_table(spark, options.data_dir, name) for name in followed]
    if fixed:
        arguments += [
            *read_tables(spark, options.data_dir, *fixed),
            options.refresh_date,
        ]
    layout = (
        {"buckets": options.buckets}
        if "buckets" in inspect.signature(job).parameters
        else {}
    )
    job(*arguments, options.state_dir, options.every, **layout).wait()


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; default: that of spark-submit"
    )
    commands = parser.add_subparsers(required=True)
    day = {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "yyyy-MM-dd; default: today in UTC",
    }
    shared = {
        "--table": {
            "required": True,
            "help": "the hourly table: a folder (with a slash) or a catalog name",
        },
        "--state-dir": {
            "required": True,
            "help": "folder for the job's own tables and checkpoints",
        },
        "--data-dir": {
            "required": True,
            "help": "folder with one NAME.parquet per input table",
        },
        "--output": {"required": True, "help": "folder of published results"},
        "--refresh-date": day,
        "--today": day,
        "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
        "--save": {
            "help": "write the whole result to this new folder instead of printing it"
        },
    }

    def add(command, *flags: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for flag in flags:
            sub.add_argument(flag, **shared[flag])
        return sub

    load = add(_ingest, "--table", "--state-dir", "--rows")
    load.add_argument(
        "--cities", help=f"comma-separated names; default: {DEFAULT_CITIES}"
    )
    load.add_argument(
        "--start-date", help="first day, yyyy-MM-dd; default: six days ago"
    )
    load.add_argument("--end-date", help="last day, yyyy-MM-dd; default: today")
    load.add_argument(
        "--registry",
        help="CSV or Parquet file of city, latitude, longitude; default: the built-in cities",
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="fetch and transform, show the first rows, store nothing",
    )
    load.add_argument(
        "--replace",
        action="store_true",
        help="replace the fetched city-days instead of appending",
    )
    load.add_argument(
        "--run-id",
        type=int,
        default=new_run_id(),
        help="resume this stopped run; default: a new one",
    )
    load.add_argument(
        "--fetch-tasks",
        type=int,
        default=WebClient.tasks,
        help="how many tasks fetch at once",
    )
    load.add_argument(
        "--requests-per-second",
        type=float,
        default=math.inf,
        help="over all tasks; default: no limit",
    )

    add(_report, "--table", "--today", "--rows", "--save").add_argument(
        "name", choices=_REPORTS
    )
    add(_compact, "--table").add_argument(
        "--target-mb", type=int, default=128, help="the file size to aim at"
    )

    refresh = add(_scorecard, "--output", "--refresh-date")
    refresh.add_argument(
        "--uploads",
        required=True,
        help="folder with a BRAND/CHANNEL.csv for every channel",
    )
    refresh.add_argument(
        "--channels",
        required=True,
        help="CSV or Parquet file of brand, channel, metric, lower_is_better",
    )
    refresh.add_argument(
        "--brands", help=f"CSV or Parquet file of {', '.join(BRANDS.names)}"
    )
    refresh.add_argument(
        "--folder-per-brand",
        action="store_true",
        help="give each brand's scorecard its own folder",
    )

    show = add(_brand, "--output", "--refresh-date", "--rows", "--save")
    show.add_argument("name")
    show.add_argument(
        "--page",
        action="store_true",
        help="show cards, focus sentence, alerts and refresh times",
    )

    add(_query, "--data-dir", "--rows", "--save").add_argument(
        "name", choices=list(discover_queries()), metavar="name"
    )
    follow = add(_stream, "--data-dir", "--state-dir", "--refresh-date")
    follow.add_argument("name", choices=list(_STREAMS))
    follow.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; default: catch up and end',
    )
    follow.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="per day or week of the tables it merges",
    )
    return parser
