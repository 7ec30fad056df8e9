"""Shared schema conventions and helpers for document tables, used by all corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable and ids are not unique, so
operators identify rows by a content-derived ``row_key``. Unlike a row number, it is stable across task retries.
Operators select only the columns they need, so extra input columns cannot collide with their internal ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    nullif,
    struct,
    xxhash64,
)

from skyledger.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_NULL_ID_SENTINEL = 2**63 - 1
_MAX_BROADCAST_KEYS = 500_000


def row_key(id_column: str = "doc_id", content: tuple[str, ...] = ("text",)) -> Column:
    """Build a non-null (id, hash) key that sorts by id, nulls last. Duplicate rows get the same key."""
    row_id = col(id_column).cast("long")
    return struct(
        coalesce(row_id, lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(row_id, *content).alias("hash"),
    )


def id_from_row_key(key: Column) -> Column:
    """Extract the original, nullable id from a row key."""
    return nullif(key["id"], lit(_NULL_ID_SENTINEL))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def select_rows_by_key(
    docs: DataFrame, key_counts: DataFrame, content: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Return the full ``docs`` row for each key in ``key_counts`` (row_key, copies), repeated ``copies`` times.

    When rows share a key, the one whose non-content columns sort first as a string is used.
    """
    tiebreaker = struct(
        *(col("row")[name] for name in docs.columns if name not in content)
    ).cast("string")
    unique_rows = (
        _with_row_key(docs, content)
        .groupBy("row_key")
        .agg(min_by("row", tiebreaker).alias("row"))
    )
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        unique_rows.join(key_counts, "row_key").select("row", repeats).select("row.*")
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full ``docs`` row for each key marked as kept in ``decisions`` (row_key, kept).

    The corpus text is shuffled only if there are too many dropped or duplicated keys to broadcast.
    """
    key_counts = decisions.groupBy("row_key").agg(
        bool_or("kept").cast("int").alias("copies"), count("*").alias("rows")
    )
    changed_keys = materialize(
        key_counts.filter(col("copies") != col("rows")), "changed-rows"
    )
    num_changed, num_duplicated = changed_keys.agg(count("*"), F.sum("copies")).first()
    if num_changed <= _MAX_BROADCAST_KEYS:
        changed_keys = broadcast(changed_keys)
    unchanged_rows, changed_rows = (
        _with_row_key(docs).join(changed_keys, "row_key", how).select("row.*")
        for how in ("anti", "semi")
    )
    return (
        unchanged_rows.union(select_rows_by_key(changed_rows, changed_keys))
        if num_duplicated
        else unchanged_rows
    )


def _with_row_key(docs: DataFrame, content: tuple[str, ...] = ("text",)) -> DataFrame:
    # Materialized keys have nullable fields. Cast up front, as an implicit cast in the join would add a shuffle.
    key = row_key(content=content).cast("struct<id: long, hash: long>")
    return docs.select(key.alias("row_key"), struct("*").alias("row"))
