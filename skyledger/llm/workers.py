"""Memory management for Python workers, which run outside the executor heap and are reused across tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.shaping import cap_byte_setting

BYTES_PER_BATCH = 4 << 20

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BYTES_PER_BATCH``. A row above the limit is still sent unsplit.

    Sending a batch to a worker holds several copies of it in memory, all off-heap.
    """
    cap_byte_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH
    )


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow, NumPy and Python allocators cannot reuse each other's free memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory before and after each partition."""

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)
