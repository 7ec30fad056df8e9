"""Read the shared folder of CSV exports, which has one subfolder per brand, as a table of uploads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, substr, xxhash64

from skyledger.operators.ranking import greatest_row
from skyledger.sources.files import Location


def read_upload_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, with the schema of the ``export_files`` table.

    Paths are normalized to ``data/BRAND/FILE`` regardless of the root's name, so files at any other depth
    show up as misplaced. A file that is re-uploaded under the same name gets a new ``file_id``.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    relative_path = substr(
        "path", lit(len(Location(spark, root).qualified().rstrip("/")) + 1)
    )
    file_path = concat(lit("data"), relative_path)
    return files_df.select(
        xxhash64(file_path, "modificationTime", "length").alias("file_id"),
        file_path.alias("file_path"),
        col("modificationTime").alias("uploaded_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )


def get_uploads_as_of(uploads: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the folder from the upload log: the latest upload per path at ``as_of``."""
    return greatest_row(
        uploads.filter(col("uploaded_at") <= as_of),
        ["file_path"],
        ["uploaded_at", "file_id"],
    )
