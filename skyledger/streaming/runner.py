"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a ``read`` function for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the query terminates and return the output table. Raise if the query fails."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the query. An interrupted micro-batch is replayed on restart."""
        self.query.stop()


@dataclass(frozen=True)
class TwoStreamJob(StreamJob):
    """A job whose output table is maintained by both ``query`` and ``other_query``."""

    other_query: StreamingQuery

    def wait(self) -> DataFrame:
        """Block until both queries terminate and return the output table. If either fails, stop both and raise."""
        try:
            while not (self.other_query.awaitTermination(1) or self.query.exception()):
                pass
            return super().wait()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries."""
        super().stop()
        self.other_query.stop()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Set the state store partition count for queries started in this context. Each commits every batch, even if empty."""
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def start_batch_query(
    stream_df: DataFrame,
    root: str,
    trigger_interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a checkpointed ``foreachBatch`` query, using an ``availableNow`` trigger if no interval is given."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{root}/checkpoint"
    ).outputMode("update")
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()


def start_stream_job(
    stream_df: DataFrame,
    root: str,
    trigger_interval: str | None,
    process_batch: Callable[[DataFrame], None],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Start a job that calls ``process_batch`` on each micro-batch. A batch may be replayed after a restart."""
    return StreamJob(
        start_batch_query(
            stream_df,
            root,
            trigger_interval,
            lambda batch_df, _: process_batch(batch_df),
        ),
        read_output,
    )
