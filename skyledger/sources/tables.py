"""Table abstractions for engine-agnostic partitioned Parquet directories and catalog tables.

Plain Parquet has no transactions, so a table supports only one writer at a time.
"""

import json
import math
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger.operators.ranking import greatest_row
from skyledger.operators.shaping import (
    repartition_by_allocation,
    repartition_by_key_range,
    join_skewed_aggregate,
    limit_scan_partition_size,
    batch_by_size,
)
from skyledger.schemas import STRING, build_schema
from skyledger.sources.conform import conform_to_schema, find_new_fields
from skyledger.sources.files import Location, OwnedDirectory
from skyledger.sources.scratch import cached

_SCHEMAS_DIR = "_schemas"
_STAGING_DIR = "_staging"
_STAGED_MANIFEST = "staged.json"
_REPLACED_MANIFEST = "replaced.json"
_PUBLISHED_MANIFEST = "published.json"
_BUCKET_PATH_SEGMENT = "/bucket="
_MAX_BROADCAST_KEYS = 750_000
# Small row groups let several tasks read a large file in parallel.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``key`` within each day or week, which limits how much data a small batch rewrites."""

    key: str
    count: int

    def number(self) -> Column:
        """Return the expression for each row's bucket number."""
        return pmod(xxhash64(self.key), lit(self.count))


def get_partition_periods(partitions: Collection[str]) -> set[str]:
    """Return the periods (days or weeks) of the given partitions, without their bucket suffixes."""
    return {partition.partition(_BUCKET_PATH_SEGMENT)[0] for partition in partitions}


def get_matching_bucket_partitions(
    partitions: Collection[str], periods: Collection
) -> set[str]:
    """Return the partitions in ``periods`` that have the same bucket numbers as ``partitions``."""
    bucket_numbers = {
        partition.partition(_BUCKET_PATH_SEGMENT)[2] for partition in partitions
    }
    return {
        f"{period}{_BUCKET_PATH_SEGMENT}{bucket}"
        for period in periods
        for bucket in bucket_numbers
    }


@dataclass(frozen=True, eq=False)
class ParquetTable:
    """A Parquet table partitioned by the ``partition`` column and optionally subpartitioned by bucket.

    ``partition_by`` derives the partition column when the input lacks it; readers see that column only if
    the schema declares it. Partition names look like "2026-05-26" or "2026-05-26/bucket=3". They combine
    days or weeks with a fixed bucket count, so partition lists stay small regardless of data volume.
    Files are sorted by ``sort_by``, which enables data skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    declared: StructType
    partition: str
    partition_by: Column | None = None
    sort_by: Sequence[str] = ()
    buckets: BucketSpec | None = None

    def schema(self) -> StructType:
        """Return the current schema: the declared columns, followed by any added through schema evolution."""
        schemas_dir = self._root / _SCHEMAS_DIR
        names = [name for name in schemas_dir.names() if name.endswith(".json")]
        return (
            StructType.fromJson(json.loads((schemas_dir / names[-1]).read_text()))
            if names
            else self.declared
        )

    def is_new(self) -> bool:
        """Return whether the table has never stored any rows."""
        return not self._periods() and not self._pending_stages()

    def stored_partitions(self, candidates: Collection[str] | None = None) -> set[str]:
        """List existing partitions, optionally limited to ``candidates``, where a period matches all its buckets."""
        periods = (
            self._periods()
            if candidates is None
            else self._periods() & get_partition_periods(candidates)
        )
        if self.buckets is None:
            return periods
        return {
            f"{period}/{name}"
            for period in periods
            for name in Location(self.spark, self._folder(period)).names()
            if candidates is None
            or period in candidates
            or f"{period}/{name}" in candidates
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows belong to."""
        return {
            name for (name,) in rows.select(self._partition_name()).distinct().collect()
        }

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each data file, grouped by partition."""
        return {
            name: Location(self.spark, self._folder(name)).data_file_sizes()
            for name in self.stored_partitions()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing the others. A missing table reads as empty.

        A rewrite that was fully staged but interrupted before publishing is treated as committed.
        """
        for stage in self._pending_stages():
            if (stage / _REPLACED_MANIFEST).exists():
                pending_df = self._staged(stage)._scan(
                    self._left_to_move(stage, partitions)
                )
                return pending_df.unionByName(
                    self._scan(self.stored_partitions(partitions))
                )
            unchanged_partitions = self.stored_partitions(partitions).difference(
                json.loads((stage / _STAGED_MANIFEST).read_text())
            )
            return self._scan(unchanged_partitions).unionByName(
                self._staged(stage).read(partitions)
            )
        return self._scan(
            self._periods()
            if partitions is None
            else self.stored_partitions(partitions)
        )

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for a few well-sized files per partition. Unlike a repartition, this splits skewed days."""
        return self._placed(rows).hint("rebalance", *self._folder_columns())

    def greatest_rows(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Apply ``greatest_row`` for keys that determine the partition. Its shuffle makes a rebalance unnecessary."""
        shuffle_keys = (*self._folder_columns(), *keys)
        return greatest_row(
            repartition_by_key_range(self._placed(rows), shuffle_keys),
            shuffle_keys,
            order_by,
        ).select(*rows.columns)

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows, creating the table if needed. New columns evolve the schema without rewriting files.

        Without ``rebalance``, each task writes its own files.
        """
        current_schema = self.schema()
        merged_schema = build_schema(
            current_schema, StructType(find_new_fields(rows, current_schema))
        )
        self.recover()
        writer = self._writer(
            (self.rebalanced if rebalance else self._placed)(
                conform_to_schema(rows, merged_schema)
            )
        )
        if len(merged_schema) > len(current_schema):
            # Save the schema so readers need not merge file footers. Write it first so it covers every file's columns.
            (self._root / _SCHEMAS_DIR / f"{len(merged_schema):05}.json").create_text(
                merged_schema.json()
            )
        writer.mode("append").options(**_isolated_attempt_options()).parquet(self.path)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> set[str]:
        """Append rows whose key is not yet in the table, and return the partitions of all input rows.

        This is idempotent, so a retry completes an interrupted append.
        """
        self.recover()
        if self.is_new():
            self.append(rows)
            return self.stored_partitions()
        with cached(rows):
            affected_partitions = self.partitions_of(rows)
            # Force a sort-merge join: stored keys are far larger than file sizes suggest and must never be broadcast.
            self.append(
                rows.join(
                    self.read(affected_partitions).hint("merge"),
                    list(keys),
                    "left_anti",
                )
            )
        return affected_partitions

    def overwrite(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions that the rows belong to, and truncate any of ``partitions`` that receive no rows.

        The rows must not be derived from this table; use ``rewrite`` for that.
        """
        self.recover()
        existing_partitions = self.stored_partitions(partitions)
        with cached(rows) if existing_partitions else nullcontext():
            partitions_to_truncate = (
                existing_partitions - self.partitions_of(rows)
                if existing_partitions
                else set()
            )
            self._replace(
                self.rebalanced(conform_to_schema(rows, self.schema())),
                partitions_to_truncate,
            )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Replace the given partitions with ``transform(existing rows)``, leaving the others unchanged.

        Spark deletes a partition just before moving its replacement in, so a crash in between would lose
        data. New files are therefore staged first, allowing ``recover`` to finish the write. Only the smallest
        staged file of each partition is read again. Without ``rebalance``, each task writes its own files.
        """
        self.recover()
        existing_partitions = self.stored_partitions(partitions)
        output_df = (self.rebalanced if rebalance else self._placed)(
            conform_to_schema(transform(self._scan(existing_partitions)), self.schema())
        )
        if not existing_partitions:
            self._replace(output_df, set())
            return
        stage = self._stage(output_df, existing_partitions)
        self._publish(stage)
        stage.discard()

    def compact(self, target_bytes: int = 128 << 20) -> set[str]:
        """Compact partitions that have more files than their size requires, and return them. Rows are unchanged."""
        self.recover()
        target_file_counts = {}
        for name, sizes in self.file_sizes().items():
            if len(sizes) > (num_files := math.ceil(sum(sizes) / target_bytes)):
                target_file_counts[name] = num_files
        if target_file_counts:
            stage = self._stage(
                self._placed(self._scan(set(target_file_counts))), target_file_counts
            )
            allocations = [
                ([name], num_files) for name, num_files in target_file_counts.items()
            ]
            self._copy_in(
                stage,
                repartition_by_allocation(
                    self._staged(stage).read(), self._partition_name(), allocations
                ),
            )
            (stage / _STAGED_MANIFEST).rename(stage / _PUBLISHED_MANIFEST)
            stage.discard()
        return set(target_file_counts)

    def merge(
        self,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> set[str]:
        """Rewrite the partitions affected by a batch as ``merge_fn(existing rows)``, and return them."""
        self.recover()
        if self.is_new():
            self.rewrite((), merge_fn, rebalance)
            return self.stored_partitions()
        affected_partitions = self.partitions_of(batch)
        if affected_partitions:
            self.rewrite(affected_partitions, merge_fn, rebalance)
        return affected_partitions

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> set[str]:
        """Upsert the batch, replacing all existing rows with the same key, and return the affected partitions."""

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            unmatched_df = join_skewed_aggregate(
                existing_df, batch.select(*keys).distinct(), keys, "left_anti"
            )
            return unmatched_df.unionByName(batch, allowMissingColumns=True)

        with nullcontext() if self.is_new() else cached(batch):
            return self.merge(batch, merge_batch)

    def amend(
        self,
        batch: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Write ``merge_fn(existing rows, batch rows)`` for each partition and ``key`` value present in the batch.

        Other rows in those partitions are copied without a shuffle. The result of ``merge_fn`` is not shuffled
        either, so it should already be ``rebalanced``. Partitions are rewritten in groups whose keys fit the
        broadcast limit; a single partition that exceeds the limit falls back to a sort-merge join.
        """
        self.recover()
        partition_col = self._partition_name()
        join_condition = (partition_col == col("_partition")) & (
            col(key) == col("_key")
        )

        def merge_partitions(
            partitions: list[str], join_hint: str, existing_df: DataFrame
        ) -> DataFrame:
            partition_keys_df = batch_keys_df.filter(
                col("_partition").isin(partitions)
            ).hint(join_hint)
            merged_df = merge_fn(
                existing_df.join(partition_keys_df, join_condition, "left_semi"),
                batch.filter(partition_col.isin(partitions)),
            )
            return existing_df.join(
                partition_keys_df, join_condition, "left_anti"
            ).unionByName(merged_df, allowMissingColumns=True)

        with cached(batch), cached(
            batch.select(partition_col, key).toDF("_partition", "_key").distinct()
        ) as batch_keys_df:
            for partitions, num_keys in batch_by_size(
                dict(batch_keys_df.groupBy("_partition").count().collect()),
                _MAX_BROADCAST_KEYS,
            ):
                join_hint = "broadcast" if num_keys <= _MAX_BROADCAST_KEYS else "merge"
                self.rewrite(
                    partitions,
                    partial(merge_partitions, partitions, join_hint),
                    rebalance=False,
                )

    def recover(self) -> None:
        """Prepare for a write: reject a changed bucket count and publish any fully staged rewrite."""
        if self.buckets:
            self._root.pin("buckets", self.buckets.count)
        for stage in self._pending_stages():
            self._publish(stage)

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _periods(self) -> set[str]:
        prefix = f"{self.partition}="
        return {
            name.removeprefix(prefix)
            for name in self._root.names()
            if name.startswith(prefix)
        }

    def _folder_columns(self) -> dict[str, Column]:
        period = col(self.partition) if self.partition_by is None else self.partition_by
        return {self.partition: period} | (
            {"bucket": self.buckets.number()} if self.buckets else {}
        )

    def _partition_name(self) -> Column:
        return concat_ws(
            _BUCKET_PATH_SEGMENT,
            *(value.cast("string") for value in self._folder_columns().values()),
        )

    def _files(self, partition: str) -> list[str]:
        """List a partition's data files, smallest first, in the form "2026-05-26/part-0.parquet"."""
        sizes = Location(self.spark, self._folder(partition)).data_files()
        return [
            f"{partition}/{name}"
            for name in sorted(sizes, key=lambda name: (sizes[name], name))
        ]

    def _scan(self, partitions: set[str]) -> DataFrame:
        """Read the given partitions, or individual files as listed by ``_files``."""
        schema = self.schema()
        if not partitions:
            return create_empty_df(self.spark, schema)
        limit_scan_partition_size(self.spark)
        paths = (
            [self.path]
            if partitions == self._periods()
            else map(self._folder, sorted(partitions))
        )
        read_schema = build_schema(
            schema,
            **{
                name: STRING
                for name in self._folder_columns()
                if name not in schema.names
            },
        )
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self._folder_columns())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = list(self._folder_columns())
        return (
            df.sortWithinPartitions(*partition_cols, *self.sort_by)
            .write.options(**_PARQUET_WRITE_OPTIONS)
            .partitionBy(*partition_cols)
        )

    def _replace(self, df: DataFrame, partitions_to_truncate: set[str]) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        for partition in partitions_to_truncate:
            create_empty_df(self.spark, self.schema()).drop(
                self.partition
            ).write.parquet(self._folder(partition), "overwrite")

    def _pending_stages(self) -> list[Location]:
        """List unpublished staging directories. There is at most one, since every write publishes it first."""
        staging_dir = self._root / _STAGING_DIR
        return [
            staging_dir / name
            for name in staging_dir.names()
            if {_STAGED_MANIFEST, _REPLACED_MANIFEST} & {*(staging_dir / name).names()}
        ]

    def _staged(self, stage: Location) -> "ParquetTable":
        return replace(self, path=(stage / "rows").path, declared=self.schema())

    def _stage(
        self, df: DataFrame, replaced_partitions: Collection[str]
    ) -> OwnedDirectory:
        stage = OwnedDirectory(self._root / _STAGING_DIR)
        self._writer(df).parquet(self._staged(stage).path)
        (stage / _STAGED_MANIFEST).create_text(json.dumps(sorted(replaced_partitions)))
        return stage

    def _publish(self, stage: Location) -> None:
        """Overwrite each partition with a copy of its smallest staged file, then move in the remaining files.

        The manifest is renamed between the steps, since repeating the overwrite after a crash would lose moved files.
        """
        staged_table = self._staged(stage)
        if (stage / _STAGED_MANIFEST).exists():
            partition_files = [
                staged_table._files(name) for name in staged_table.stored_partitions()
            ]
            self._copy_in(
                stage,
                staged_table._scan({smallest for smallest, *_ in partition_files}),
            )
            (stage / _STAGED_MANIFEST).rename(stage / _REPLACED_MANIFEST)
            pending_files = {
                file for _, *remaining in partition_files for file in remaining
            }
        else:
            pending_files = self._left_to_move(stage)
        for file in pending_files:
            Location(self.spark, staged_table._folder(file)).rename(
                Location(self.spark, self._folder(file))
            )
        (stage / _REPLACED_MANIFEST).rename(stage / _PUBLISHED_MANIFEST)

    def _copy_in(self, stage: Location, rows: DataFrame) -> None:
        replaced_partitions = set(json.loads((stage / _STAGED_MANIFEST).read_text()))
        self._replace(
            self._placed(rows),
            replaced_partitions - self._staged(stage).stored_partitions(),
        )

    def _left_to_move(
        self, stage: Location, partitions: Collection[str] | None = None
    ) -> set[str]:
        """Return the files an interrupted publish did not move. A copy-based rename can leave a file in both places."""
        staged_table = self._staged(stage)
        pending_files = set()
        for name in staged_table.stored_partitions(partitions):
            pending_files |= set(staged_table._files(name)[1:]).difference(
                self._files(name)
            )
        return pending_files


@dataclass(frozen=True, eq=False)
class CatalogTable:
    """A table in the session's catalog, named ``database.table`` or ``catalog.database.table``."""

    spark: SparkSession
    name: str
    declared: StructType
    partition: str
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the declared columns, followed by any added through schema evolution. A missing table reads as empty."""
        if not self.spark.catalog.tableExists(self.name):
            return create_empty_df(self.spark, self.declared)
        table_df = self.spark.table(self.name)
        return table_df.select(
            *self.declared.names,
            *(field.name for field in find_new_fields(table_df, self.declared)),
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. New columns evolve the schema without rewriting files."""
        current_schema = build_schema(
            self.declared, StructType(find_new_fields(self.read(), self.declared))
        )
        new_fields = StructType(find_new_fields(rows, current_schema))
        conformed_df = conform_to_schema(rows, build_schema(current_schema, new_fields))
        if new_fields and self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_fields.toDDL()})",
                {"name": self.name},
            )
        clustered_df = conformed_df.hint(
            "rebalance", self.partition
        ).sortWithinPartitions(self.partition, *self.sort_by)
        clustered_df.write.partitionBy(self.partition).mode("append").saveAsTable(
            self.name
        )


def _isolated_attempt_options() -> dict[str, int]:
    """Return a random attempt ID option, so an append does not commit temporary files left by a killed job."""
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}
