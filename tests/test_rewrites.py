"""Tests that table rewrites read retained rows once and lose no data when interrupted at any point."""

import shutil

import pytest
from pyspark.errors import PySparkException

from skyledger.jobs import upkeep
from skyledger.jobs.layouts import with_bucketing, hourly_table
from skyledger.sources.files import Location
from tests.builders import payload, make_reading, make_response, table, values

DAYS = ("2026-05-26", "2026-05-27")
EXISTING_READINGS = [
    make_reading(f"{day}T09:00", f"city{n}", temperature_c=n / 7)
    for day in DAYS
    for n in range(1000)
]
# Duplicate rows with an empty city name and null values must be preserved like any other row.
EXISTING_READINGS += [
    make_reading(f"{DAYS[0]}T09:00", "", temperature_c=None, run_date=None)
] * 2


def collect_sorted_rows(df):
    return sorted(values(df, "city", "date", "temperature_c"), key=str)


def wanted(*days):
    existing_rows = [
        (row["city"], f"{row['hour_ts']:%Y-%m-%d}", row["temperature_c"])
        for row in EXISTING_READINGS
    ]
    fetched_rows = [("Aldmoor", DAYS[0], None), *[("Aldmoor", DAYS[1], 2.0)] * 2]
    return sorted(
        (row for row in existing_rows + fetched_rows if row[1] in days), key=str
    )


@pytest.fixture
def buckets():
    return None


@pytest.fixture
def stored(spark, tmp_path, buckets):
    target_table = with_bucketing(hourly_table(spark, str(tmp_path)), "city", buckets)
    upkeep.append_history(
        target_table,
        table(
            spark,
            "hourly_readings",
            [*EXISTING_READINGS, make_reading(f"{DAYS[0]}T09:00")],
        ),
    )
    return target_table


@pytest.fixture
def refetch(spark):
    timestamps = [f"{DAYS[0]}T23:00", f"{DAYS[1]}T00:00", f"{DAYS[1]}T00:00"]
    return table(
        spark,
        "weather_responses",
        [make_response(1, payload(3, time=timestamps, temperature_2m=[None, 2, 2]))],
    )


@pytest.mark.parametrize("buckets", [None, 2])
def test_overwrite_days_reads_retained_rows_once(spark, stored, refetch, rows_read):
    fetched_df = table(
        spark, "hourly_readings", [make_reading(f"{day}T00:00") for day in DAYS]
    )
    partition_row_count = stored.read(stored.partitions_of(fetched_df)).count()
    assert (
        partition_row_count
        <= rows_read(lambda: upkeep.overwrite_days(stored, refetch))
        < 1.1 * partition_row_count
    )
    assert collect_sorted_rows(stored.read()) == wanted(*DAYS)
    assert spark.read.parquet(stored.path).count() == len(wanted(*DAYS))


def test_upsert_does_not_read_back_retained_rows(spark, tmp_path, refetch, rows_read):
    store = upkeep.LatestReadingsStore(spark, str(tmp_path))
    store.seed(
        table(
            spark,
            "hourly_readings",
            [*EXISTING_READINGS, make_reading(f"{DAYS[0]}T23:00")],
        )
    )
    # Expect two scans: one to find the cities in the batch, and one to copy the other cities.
    assert rows_read(lambda: store.upsert(refetch, "wednesday")) < 2.1 * len(
        EXISTING_READINGS
    )
    merged_df = store.after("wednesday")
    assert merged_df.count() == len(EXISTING_READINGS) + 1
    assert values(
        merged_df.filter("city IN ('', 'Aldmoor')"), "city", "action", "temperature_c"
    ) == [
        ("", "untouched", None),
        ("Aldmoor", "inserted", 2.0),
        ("Aldmoor", "updated", None),
    ]


def test_empty_batch_or_null_city_leaves_files_unchanged(spark, stored, tmp_path):
    files_before = set(tmp_path.glob("date=*/**/*.parquet"))
    upkeep.overwrite_days(stored, table(spark, "weather_responses", []))
    with pytest.raises(PySparkException, match="required column city"):
        upkeep.overwrite_days(
            stored, table(spark, "weather_responses", [make_response(city=None)])
        )
    assert (
        set(tmp_path.glob("date=*/**/*.parquet")) == files_before
        and stored.read().count() == len(EXISTING_READINGS) + 1
    )


@pytest.mark.parametrize(
    ("ending", "done", "copied"),
    [
        ("replaced.json", 0, False),
        (".parquet", 1, False),
        (".parquet", 0, True),
        ("published.json", 0, False),
    ],
    ids=[
        "after the overwrite",
        "between two moves",
        "within a move",
        "after the moves",
    ],
)
def test_interrupted_publish_does_not_lose_or_duplicate_rows(
    stored, refetch, monkeypatch, ending, done, copied
):
    matched_targets = []
    original_rename = Location.rename

    def failing_rename(source, target):
        if target.path.endswith(ending):
            matched_targets.append(target)
        if len(matched_targets) <= done:
            return original_rename(source, target)
        if copied:
            shutil.copy(source.path, target.path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", failing_rename)
        upkeep.overwrite_days(stored, refetch)
    assert collect_sorted_rows(stored.read()) == wanted(*DAYS)
    assert collect_sorted_rows(stored.read({DAYS[1]})) == wanted(DAYS[1])
    stored.recover()
    assert collect_sorted_rows(stored.read()) == wanted(*DAYS)
    assert not any("_staging" in file for file in stored.read().inputFiles())
