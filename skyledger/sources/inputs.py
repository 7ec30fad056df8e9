"""Batch and streaming readers for the input tables, using their declared schemas.

The data directory contains one ``NAME.parquet`` per table, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.shaping import limit_scan_partition_size
from skyledger.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with scan partitions small enough to sort in memory."""
    limit_scan_partition_size(spark)
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a manually maintained table, such as the registry, from Parquet or CSV. CSV headers must match the schema."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    limit_scan_partition_size(spark)
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
