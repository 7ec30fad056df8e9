"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import Location, OwnedDirectory

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

_step_scratch_tables: ContextVar[list[OwnedDirectory]] = ContextVar("tables_of_step")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which is used as shared scratch space.

    It must be configured except in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch directory, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Like ``checkpointed``, but write a Parquet table for compression and downstream column pruning."""
    spark = rows.sparkSession
    table_dir = OwnedDirectory(Location(spark, shared_folder(spark)), f"{label}-")
    rows.write.parquet(table_dir.path)
    _step_scratch_tables.get([]).append(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


def materialize_step(step: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``step``, then delete its intermediate tables. They are kept if the step fails."""
    intermediate_dirs = []
    token = _step_scratch_tables.set(intermediate_dirs)
    try:
        rows = step()
    finally:
        _step_scratch_tables.reset(token)
    result = materialize(rows, label)
    for table_dir in intermediate_dirs:
        table_dir.discard()
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context for reuse across actions. Blocks lost with an executor are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
