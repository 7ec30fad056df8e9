import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, lit

from skyledger.jobs import upkeep
from skyledger.jobs.layouts import hourly_table, readings_table
from skyledger.operators.weather.hourly import to_hourly_table
from skyledger.plans.upkeep.queries import compact_hourly
from skyledger.schemas import HOURLY_TABLE, STRING
from skyledger.sources import scratch
from skyledger.sources.conform import SchemaError
from skyledger.sources.inputs import read_table
from skyledger.sources.tables import ParquetTable
from tests.builders import at, payload, make_reading, make_response, table, values


def readings(spark, *rows):
    return table(spark, "hourly_readings", list(rows))


def data_files(directory):
    return set(directory.rglob("*.parquet"))


@pytest.fixture(params=["folder", "catalog"])
def hourly(request, spark, tmp_path):
    if request.param == "folder":
        yield hourly_table(spark, str(tmp_path))
        return
    spark.sql(f"CREATE DATABASE weather LOCATION '{tmp_path}/weather'")
    yield hourly_table(spark, "spark_catalog.weather.hourly")
    spark.sql("DROP DATABASE weather CASCADE")


class TestAppend:
    def test_creates_table_and_keeps_duplicates(self, spark, hourly):
        batch_df = to_hourly_table(readings(spark, make_reading()))
        assert hourly.read().count() == 0
        hourly.append(batch_df)
        hourly.append(batch_df.select(*reversed(batch_df.columns)))
        assert hourly.read().dtypes == batch_df.dtypes
        assert values(hourly.read()) == values(batch_df) * 2

    def test_adds_column_without_rewriting_files(self, spark, hourly, tmp_path):
        batch_df = to_hourly_table(readings(spark, make_reading()))
        hourly.append(batch_df)
        files_before = data_files(tmp_path)
        hourly.append(batch_df.withColumn("cloud", lit(40.0)))
        hourly.append(batch_df.drop("humidity_pct"))
        assert files_before < data_files(tmp_path)
        assert hourly.read().columns == [*HOURLY_TABLE.names, "cloud"]
        assert values(hourly.read(), "cloud", "humidity_pct") == [
            (None, None),
            (None, 70.0),
            (40.0, 70.0),
        ]

    @pytest.mark.parametrize("column", ["city", "hour_ts"])
    def test_rejects_entire_batch_on_null_key(self, spark, hourly, column):
        batch_df = readings(spark, make_reading(), {**make_reading(), column: None})
        with pytest.raises(PySparkException, match=f"required column {column}"):
            hourly.append(to_hourly_table(batch_df))
        assert hourly.read().count() == 0

    def test_rejects_column_type_change(self, spark, hourly):
        batch_df = to_hourly_table(readings(spark, make_reading()))
        hourly.append(batch_df.withColumn("cloud", lit(40.0)))
        for column in ("weather_code", "cloud"):
            with pytest.raises(SchemaError, match=column):
                hourly.append(batch_df.withColumn(column, lit("40")))


class TestOverwriteDays:
    WANTED = [
        ("Aldmoor", "2026-05-25", 15.0),
        *[("Aldmoor", "2026-05-26", 21.5)] * 2,
        ("Brine", "2026-05-26", 15.0),
    ]

    @pytest.fixture
    def stored(self, spark, tmp_path):
        target_table = readings_table(spark, str(tmp_path), date=STRING)
        target_table.append(
            readings(
                spark,
                make_reading("2026-05-25T09:00"),
                make_reading("2026-05-26T09:00"),
                make_reading("2026-05-26T09:00", "Brine"),
            )
        )
        return target_table

    @pytest.fixture
    def refetch(self, spark):
        return table(
            spark,
            "weather_responses",
            [
                make_response(1, payload(5)),
                make_response(2),
                make_response(3, "", city="Brine"),
            ],
        )

    def test_overwrites_only_refetched_city_days_and_is_idempotent(
        self, stored, refetch, tmp_path
    ):
        unaffected_files = data_files(tmp_path / "date=2026-05-25")
        for _ in range(2):
            upkeep.overwrite_days(stored, refetch)
            assert values(stored.read(), "city", "date", "temperature_c") == self.WANTED
        assert data_files(tmp_path / "date=2026-05-25") == unaffected_files
        assert not data_files(tmp_path / "_staging")

    def test_crash_between_partition_delete_and_replace_loses_no_data(
        self, stored, refetch, tmp_path, monkeypatch
    ):
        def delete_partition_and_crash(*_):
            shutil.rmtree(tmp_path / "date=2026-05-26")
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(ParquetTable, "_replace", delete_partition_and_crash)
            upkeep.overwrite_days(stored, refetch)
        assert values(stored.read(), "city", "date", "temperature_c") == self.WANTED
        upkeep.overwrite_days(stored, refetch)
        assert values(stored.read(), "city", "date", "temperature_c") == self.WANTED

    def test_supports_hourly_table(self, spark, refetch, tmp_path):
        target_table = hourly_table(spark, str(tmp_path))
        target_table.append(
            to_hourly_table(readings(spark, make_reading("2026-05-26T09:00")))
        )
        upkeep.overwrite_days(target_table, refetch)
        assert values(target_table.read(), "hour_of_day", "weather_description") == [
            (0, "Slight rain"),
            (1, "Slight rain"),
        ]


@pytest.mark.parametrize("rows_landed", [False, True])
def test_crash_during_schema_evolution_preserves_new_column_type(
    spark, tmp_path, monkeypatch, rows_landed
):
    target_table = readings_table(spark, str(tmp_path))
    batch_df = readings(spark, make_reading())
    original_write = DataFrameWriter.parquet

    def failing_write(*args):
        if rows_landed:
            original_write(*args)
        raise InterruptedError

    target_table.append(batch_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        target_table.append(batch_df.withColumn("cloud", lit(40.0)))
    assert values(target_table.read(), "cloud") == [None, 40.0][: 1 + rows_landed]
    with pytest.raises(SchemaError, match="cloud"):
        target_table.append(batch_df.withColumn("cloud", lit("40")))


class TestCompaction:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        target_table = readings_table(spark, str(tmp_path))
        rows = [make_reading(run_date=f"2026-05-{day}") for day in (20, 21, 22, 23, 23)]
        upkeep.backfill_daily_loads(
            target_table, readings(spark, *rows, make_reading("2026-05-23T00:00"))
        )
        return target_table

    def test_rewrites_only_fragmented_partitions_and_preserves_rows(
        self, stored, tmp_path
    ):
        rows_before = values(stored.read())
        unaffected_files = data_files(tmp_path / "date=2026-05-23")
        file_sizes = stored.file_sizes()["2026-05-22"]
        assert len(file_sizes) == 4 and stored.compact(min(file_sizes)) == set()
        assert stored.compact(sum(file_sizes) // 2 + 1) == {"2026-05-22"}
        assert len(stored.file_sizes()["2026-05-22"]) <= 2
        stored.compact()
        assert len(data_files(tmp_path)) == 2 and unaffected_files < data_files(
            tmp_path
        )
        assert values(stored.read()) == rows_before and stored.compact() == set()

    def test_crash_does_not_lose_or_duplicate_rows(self, stored, tmp_path, monkeypatch):
        def delete_file_and_crash(*_):
            min(data_files(tmp_path / "date=2026-05-22")).unlink()
            raise InterruptedError

        rows_before = values(stored.read())
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(ParquetTable, "_replace", delete_file_and_crash)
            stored.compact()
        stored.compact()
        assert (
            values(stored.read()) == rows_before
            and len(stored.file_sizes()["2026-05-22"]) == 1
        )

    def test_compact_hourly_query_preserves_full_history(self, spark, awkward_dir):
        compacted_df = compact_hourly(spark, awkward_dir)
        history_df = read_table(spark, awkward_dir, "hourly_readings")
        assert values(compacted_df, *history_df.columns) == values(history_df)
        partition_stats_df = compacted_df.groupBy(
            "date", "files_before", "files_after"
        ).agg(count_distinct("run_date"))
        assert all(
            (files_before, files_after) == (load_count, 1)
            for _, files_before, files_after, load_count in values(partition_stats_df)
        )


def test_orphaned_task_output_from_killed_append_is_not_committed(spark, tmp_path):
    batch_df = readings(spark, make_reading())
    readings_table(
        spark, f"{tmp_path}/_temporary/0/task_20260528_0001_m_000000"
    ).append(batch_df)
    target_table = readings_table(spark, str(tmp_path))
    target_table.append_missing(batch_df, ["city", "hour_ts"])
    assert target_table.read().count() == 1


def test_rewrite_can_empty_a_partition(spark, tmp_path):
    target_table = readings_table(spark, str(tmp_path))
    target_table.append(
        readings(
            spark, make_reading("2026-05-25T09:00"), make_reading("2026-05-26T09:00")
        )
    )
    target_table.rewrite({"2026-05-26"}, lambda df: df.filter("city = 'Brine'"))
    assert values(target_table.read(), "hour_ts") == [at("2026-05-25T09:00")]


def test_upsert_inserts_updates_skips_stale_rows_and_is_idempotent(spark, tmp_path):
    store = upkeep.LatestReadingsStore(spark, str(tmp_path))
    history_df = readings(
        spark,
        make_reading("2026-05-25T23:00"),
        make_reading("2026-05-26T00:00", run_date="2026-05-27"),
        make_reading("2026-05-26T01:00", run_date="2026-05-28"),
    )
    batch_df = table(
        spark,
        "weather_responses",
        [make_response(1, payload(3, temperature_2m=[None, 2, 3]))],
    )
    for _ in range(2):
        store.seed(history_df)
        store.upsert(batch_df, "wednesday")
        result = [
            row[1:]
            for row in values(
                store.after("wednesday"), "hour_ts", "action", "temperature_c"
            )
        ]
        assert result == [
            ("untouched", 15.0),
            ("updated", None),
            ("stale", 15.0),
            ("inserted", 3.0),
        ]
    assert set(values(store.after("thursday"), "action")) == {"untouched"}


def test_rollup_recomputes_affected_days_without_rewriting_other_weeks(spark, tmp_path):
    rollup = upkeep.DailyRollup(spark, str(tmp_path))
    rollup.apply(
        readings(
            spark,
            make_reading("2026-05-01T00:00"),
            make_reading(temperature_c=40.0),
            make_reading(city="Brine"),
        )
    )
    unaffected_files = data_files(tmp_path / "days" / "week_of=2026-04-27")
    updates_df = readings(
        spark,
        make_reading(temperature_c=10.0, run_date="2026-05-26"),
        make_reading("2026-05-22T01:00"),
    )
    for _ in range(2):
        rollup.apply(updates_df)
        assert values(rollup.days.read(), "city", "date", "hours", "max_temp_c") == [
            ("Aldmoor", "2026-05-01", 1, 15.0),
            ("Aldmoor", "2026-05-22", 2, 15.0),
            ("Brine", "2026-05-22", 1, 15.0),
        ]
    assert (
        unaffected_files
        and data_files(tmp_path / "days" / "week_of=2026-04-27") == unaffected_files
    )


def test_materialize_step_keeps_result_and_deletes_only_its_own_intermediates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    input_df = scratch.materialize(spark.range(4), "given")

    def build_result():
        even_df = scratch.materialize_step(
            lambda: scratch.materialize(input_df, "inner").filter("id % 2 = 0"), "even"
        )
        return scratch.materialize(even_df, "between").selectExpr("id + 10 AS id")

    assert values(scratch.materialize_step(build_result, "result"), "id") == [10, 12]
    assert sorted(
        directory.name.partition("-")[0] for directory in tmp_path.iterdir()
    ) == ["given", "result"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert scratch.new_scratch_path(
        make_fake_session({"spark.checkpoint.dir": "hdfs://shared/"}), "x"
    ).startswith("hdfs://shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_session({}), "x")
