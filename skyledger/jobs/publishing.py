"""The weekly marketing refresh job and its published outputs.

Outputs are partitioned by refresh date. Rerunning a refresh overwrites only its own partition,
so results from earlier weeks remain available as originally published.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha1, when
from pyspark.sql.types import ArrayType, StructType

from skyledger.jobs.figures import UploadStore
from skyledger.operators.marketing import scorecard
from skyledger.operators.marketing.weekly import compare_weeks, build_snapshot
from skyledger.schemas import (
    BIGINT,
    BOOLEAN,
    BRAND_AND_CHANNEL,
    BRANDS,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources.files import Location
from skyledger.sources.scratch import cached
from skyledger.sources.tables import ParquetTable, create_empty_df
from skyledger.sources.upload_folder import read_upload_folder

_CHANGE_FIELDS = build_schema(value=DOUBLE, prior_value=DOUBLE, wow_pct=DOUBLE)
_METRIC_KEY_FIELDS = build_schema(BRAND_AND_CHANNEL, metric=STRING)
SNAPSHOTS = build_schema(BRAND_AND_CHANNEL, _CHANGE_FIELDS, status=STRING)
ALERTS = build_schema(_METRIC_KEY_FIELDS, _CHANGE_FIELDS, threshold_pct=DOUBLE)
SCORECARDS = build_schema(
    _METRIC_KEY_FIELDS,
    _CHANGE_FIELDS,
    status=STRING,
    is_focus=BOOLEAN,
    data_as_of=DATE,
    note=STRING,
)
BRAND_PAGES = build_schema(
    brand=STRING,
    brand_name=STRING,
    channels=BIGINT,
    on_track=BIGINT,
    watch=BIGINT,
    underperforming=BIGINT,
    no_data_channels=ArrayType(STRING),
    focus_channel=STRING,
    focus_wow_pct=DOUBLE,
    data_as_of=DATE,
)
PAGE_CARDS = build_schema(
    BRAND_AND_CHANNEL,
    brand_name=STRING,
    value=DOUBLE,
    value_text=STRING,
    label=STRING,
    wow_pct=DOUBLE,
    **dict.fromkeys(("direction", "arrow", "colour", "status", "note"), STRING),
    alert=BOOLEAN,
    data_as_of=DATE,
    is_stale=BOOLEAN,
    focus_sentence=STRING,
    last_refreshed_at=TIMESTAMP,
    next_refresh=DATE,
)

_ALL_BRANDS = "~all"


def refresh_from_folder(
    folder: str,
    output: str,
    refresh_date: date,
    channels: DataFrame,
    brands: DataFrame | None = None,
    folder_per_brand: bool = False,
) -> None:
    """Run the weekly refresh on the shared upload folder. If ``brands`` is omitted, default thresholds apply."""
    spark = channels.sparkSession
    uploads = read_upload_folder(spark, folder)
    brands = create_empty_df(spark, BRANDS) if brands is None else brands
    PublicationStore(spark, output, folder_per_brand).refresh(
        uploads, channels, brands, datetime.now(UTC), refresh_date
    )


class PublicationStore:
    """Reads and writes the outputs of the weekly refreshes.

    By default, a refresh writes its scorecards to a few files sorted by brand. With ``folder_per_brand``, they are
    partitioned by brand instead, at the cost of one file per brand and refresh. Reads support both layouts.
    """

    def __init__(self, spark: SparkSession, root: str, folder_per_brand: bool = False):
        self.spark = spark
        self.root = root
        self.folder_per_brand = folder_per_brand
        self.uploads = UploadStore(spark, root)
        self.quarantine = self.uploads.quarantine
        self.snapshots = self._table("snapshots", SNAPSHOTS)
        self.alerts = self._table("alerts", ALERTS)
        self.pages = self._table("pages", BRAND_PAGES)
        self.cards = self._table("cards", PAGE_CARDS)

    def refresh(
        self,
        uploads: DataFrame,
        channels: DataFrame,
        brands: DataFrame,
        refreshed_at: datetime,
        refresh_date: date | None = None,
    ) -> None:
        """Publish scorecards, page cards and alerts from the uploads received by ``refreshed_at``.

        Weeks are counted back from ``refresh_date``, which defaults to the UTC date of ``refreshed_at``.
        """
        refresh_date = refresh_date or refreshed_at.astimezone(UTC).date()
        received_uploads = uploads.filter(col("uploaded_at") <= refreshed_at)
        with cached(
            self._scored(received_uploads, channels, refresh_date)
        ) as scorecards:
            self._write_scorecards(scorecards, refresh_date)
            _overwrite_refresh_partition(
                self.alerts, scorecard.drop_alerts(scorecards, brands), refresh_date
            )
            cards = scorecard.build_page_cards(
                scorecards, channels, brands, refresh_date, refreshed_at
            )
            _overwrite_refresh_partition(self.cards, cards, refresh_date)

    def refresh_scorecards(
        self, uploads: DataFrame, channels: DataFrame, refresh_date: date
    ) -> None:
        """Refresh only the scorecards: ingest uploads, compute week-over-week changes and write them by brand."""
        self._write_scorecards(
            self._scored(uploads, channels, refresh_date), refresh_date
        )

    def read_cards(self, refresh_date: date, brand: str) -> DataFrame:
        """Read one brand's page cards. Files are sorted by brand, so the scan skips other brands."""
        return scorecard.filter_by_brand(read_refresh(self.cards, refresh_date), brand)

    def read_scorecards(
        self, refresh_date: date, brand: str | None = None
    ) -> DataFrame:
        """Read the scorecards of one refresh. If ``brand`` is given, only the partition containing it is read."""
        folder = Location(self.spark, self._scorecard_path(refresh_date))
        if brand is not None and not (folder / f"folder={_ALL_BRANDS}").exists():
            folder /= (
                "folder="
                + self.spark.range(1).select(_safe_folder_name(lit(brand))).first()[0]
            )
        if not folder.exists():
            return create_empty_df(self.spark, SCORECARDS)
        scorecards = (
            self.spark.read.schema(SCORECARDS)
            .option("recursiveFileLookup", "true")
            .parquet(folder.path)
        )
        return (
            scorecards
            if brand is None
            else scorecard.filter_by_brand(scorecards, brand)
        )

    def store_snapshots(
        self, feed: DataFrame, channels: DataFrame, refresh_dates: Sequence[date]
    ) -> None:
        """Write a point-in-time snapshot for each refresh date."""
        snapshots = [
            build_snapshot(feed, channels, refresh_date)
            for refresh_date in sorted(set(refresh_dates))
        ]
        self.snapshots.overwrite(
            reduce(DataFrame.unionByName, snapshots),
            [day.isoformat() for day in refresh_dates],
        )

    def read_snapshots(self, brand: str) -> DataFrame:
        """Read all stored snapshots for one brand."""
        return scorecard.filter_by_brand(self.snapshots.read(), brand)

    def publish_alerts(
        self,
        metrics: DataFrame,
        channels: DataFrame,
        brands: DataFrame,
        refresh_date: date,
    ) -> None:
        """Write this week's metric drop alerts for downstream delivery."""
        alerts = scorecard.drop_alerts(
            compare_weeks(metrics, channels, refresh_date), brands
        )
        _overwrite_refresh_partition(self.alerts, alerts, refresh_date)

    def publish_pages(
        self,
        metrics: DataFrame,
        channels: DataFrame,
        brands: DataFrame,
        refresh_date: date,
    ) -> None:
        """Write the page record for every brand."""
        _overwrite_refresh_partition(
            self.pages,
            scorecard.build_brand_pages(metrics, channels, brands, refresh_date),
            refresh_date,
        )

    def read_page(self, refresh_date: date, brand: str) -> DataFrame:
        """Read one brand's page record. Files are sorted by brand, so the scan skips other brands."""
        return scorecard.filter_by_brand(read_refresh(self.pages, refresh_date), brand)

    def _scored(
        self, uploads: DataFrame, channels: DataFrame, refresh_date: date
    ) -> DataFrame:
        """Ingest new uploads and compute scorecards. Earlier uploads come from the store, even if their files were overwritten."""
        self.uploads.take_in(uploads)
        return scorecard.scorecard(
            self.uploads.scorecard_figures(refresh_date), channels, refresh_date
        )

    def _write_scorecards(self, scorecards: DataFrame, refresh_date: date) -> None:
        if self.folder_per_brand:
            # With only one row per brand and expected channel, file count dominates the cost, so write on all cores.
            partitioned = scorecards.withColumn(
                "folder", _safe_folder_name(col("brand"))
            )
            partitioned = partitioned.repartition(
                self.spark.sparkContext.defaultParallelism, "folder"
            )
        else:
            partitioned = scorecards.hint("rebalance", "brand").withColumn(
                "folder", lit(_ALL_BRANDS)
            )
        writer = partitioned.sortWithinPartitions(
            "folder", "brand", "channel"
        ).write.partitionBy("folder")
        writer.option("partitionOverwriteMode", "static").parquet(
            self._scorecard_path(refresh_date), "overwrite"
        )

    def _table(self, name: str, schema: StructType) -> ParquetTable:
        table_schema = build_schema(build_schema(refresh_date=DATE), schema)
        return ParquetTable(
            self.spark,
            f"{self.root}/{name}",
            table_schema,
            "refresh_date",
            sort_by=["brand"],
        )

    def _scorecard_path(self, refresh_date: date) -> str:
        return f"{self.root}/scorecards/refresh_date={refresh_date.isoformat()}"


def read_refresh(table: ParquetTable, refresh_date: date) -> DataFrame:
    """Read the table's partition for one refresh date."""
    return table.read([refresh_date.isoformat()]).drop("refresh_date")


def _overwrite_refresh_partition(
    table: ParquetTable, df: DataFrame, refresh_date: date
) -> None:
    table.overwrite(
        df.withColumn("refresh_date", lit(refresh_date)), [refresh_date.isoformat()]
    )


def _safe_folder_name(brand: Column) -> Column:
    """Return the brand if it is a safe folder name on any file system, otherwise its SHA-1 hash prefixed with ``~``."""
    return when(brand.rlike(r"\A[a-z0-9_-]{1,100}\z"), brand).otherwise(
        concat(lit("~"), sha1(brand))
    )
