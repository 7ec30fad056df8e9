"""Build shingle sets and extract their shared shingles, in ascending frequency order, for the Jaccard join.

A shingle is a 64-bit hash of its words, and a set is identified by ``item``, a 64-bit hash of its shingles. To count
the sets containing each shingle, postings are shuffled as packed arrays to bounded-size buckets, then regrouped by set.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit
from xxhash import xxh3_64_intdigest

from skyledger.llm.arrays import (
    split_to_list_array,
    run_start_mask,
    split_batches_by_size,
    iter_values,
)
from skyledger.llm.documents import row_key, text_or_empty
from skyledger.llm.words import position_multipliers, hash_ngrams, hash_words
from skyledger.llm.workers import map_batches

_PACKED_POSTINGS_SCHEMA = (
    "bucket int, shingle array<long>, item array<long>, size array<int>"
)
_BYTES_PER_PACKED_ROW = 8 << 20

# Shingles that are very common in a sample are not counted exactly, as that would skew one bucket. They are
# ranked by their estimated count. Any shingle ordering gives the same links, as long as all sets use the same one.
_SAMPLE_FRACTION = 0.01
_COMMON_MIN_SAMPLE_COUNT = 20
_MAX_COMMON_SHINGLES = 4_000_000

# Duplicates of a set all hash to the same buckets. A set whose duplicates would fill this fraction of a bucket
# is deduplicated before the shuffle.
_HEAVY_BUCKET_FRACTION = 0.05
_MAX_HEAVY_SETS = 500_000


def compute_shingle_set(text: bytes, multipliers: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct shingles of a UTF-8 text, lowercasing ASCII letters only."""
    shingles = np.sort(hash_ngrams(hash_words(text.lower()), multipliers))
    return shingles[run_start_mask(shingles)]


def fingerprint_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles`` and ``item`` (null for an empty set) for each input row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            sets = _compute_shingle_sets(batch, width)
            sizes = pa.array([len(shingles) for shingles in sets], pa.int64())
            items = pa.array(
                [
                    _hash_shingle_set(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column(
                "n_shingles", sizes
            ).append_column("item", items)

    texts = docs.select(
        col("doc_id").cast("long"), row_key().alias("row_key"), _utf8_text()
    )
    return map_batches(
        texts,
        fingerprint_batches,
        "doc_id long, row_key struct<id: long, hash: long>, n_shingles long, item long",
    )


def joinable_sets(
    docs: DataFrame,
    fingerprints: DataFrame,
    width: int,
    threshold: Fraction,
    shingles_per_bucket: int,
) -> DataFrame:
    """Return the distinct shingle sets that have enough shared shingles to reach the threshold.

    ``fingerprints`` is the output of ``fingerprint_shingle_sets`` for ``docs``.

    The result has ``item``, ``size``, ``shared`` and ``home``. Shingles not in ``shared`` are unique to their set,
    so they contribute to no overlap and precede ``shared`` in frequency order. ``home`` is a locality-sensitive
    key: highly similar sets tend to have the same value.
    """
    total_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        math.ceil(total_shingles / shingles_per_bucket),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    heavy_sets = find_heavy_sets(
        fingerprints,
        max(
            _HEAVY_BUCKET_FRACTION * shingles_per_bucket,
            total_shingles / _MAX_HEAVY_SETS,
        ),
    )
    common = _estimate_common_shingles(docs, width)

    def count_bucket(packed_postings: pa.Table) -> pa.Table:
        return pa.table(
            _count_bucket_shingles(_unpack_postings(packed_postings), common, buckets)
        )

    def assemble_bucket(packed_postings: pa.Table) -> pa.Table:
        return _assemble_sets(_unpack_postings(packed_postings), threshold)

    return (
        build_packed_postings(docs, width, heavy_sets, common, buckets)
        .groupBy("bucket")
        .applyInArrow(count_bucket, f"{_PACKED_POSTINGS_SCHEMA}, sets array<int>")
        .groupBy("bucket")
        .applyInArrow(
            assemble_bucket, "item long, size int, shared array<long>, home long"
        )
    )


def find_heavy_sets(fingerprints: DataFrame, repeated_shingles: float) -> pa.Table:
    """Return ``item`` and ``first_key`` for sets whose extra copies total at least ``repeated_shingles`` shingles."""
    duplicate_shingle_count = F.sum("n_shingles") - F.min("n_shingles")
    set_stats = fingerprints.groupBy("item").agg(
        F.min("row_key").alias("first_key"), duplicate_shingle_count.alias("repeated")
    )
    return (
        set_stats.where(col("repeated") >= repeated_shingles).drop("repeated").toArrow()
    )


def build_packed_postings(
    docs: DataFrame, width: int, heavy_sets: pa.Table, common: pd.Series, buckets: int
) -> DataFrame:
    """Return all shingle postings, packed by bucket. Each of the ``heavy_sets`` is emitted only for its first row."""
    partition_fn = partial(
        _partition_shingles, width=width, common=common, buckets=buckets
    )
    light_postings = map_batches(
        docs.select(_utf8_text()),
        partial(partition_fn, skipped=frozenset(heavy_sets["item"].to_pylist())),
        _PACKED_POSTINGS_SCHEMA,
    )
    if not len(heavy_sets):
        return light_postings
    first_keys = broadcast(
        docs.sparkSession.createDataFrame(heavy_sets.select(["first_key"]))
    )
    first_rows = docs.select(row_key().alias("first_key"), _utf8_text()).join(
        first_keys, "first_key", "semi"
    )
    return light_postings.union(
        map_batches(
            first_rows.select("text").distinct(), partition_fn, _PACKED_POSTINGS_SCHEMA
        )
    )


def _utf8_text() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _compute_shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    multipliers = position_multipliers(width)
    return [
        compute_shingle_set(text, multipliers) for text in iter_values(batch["text"])
    ]


def _hash_shingle_set(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles) - 2**63


def _iter_postings(
    batches: Iterator[pa.RecordBatch], width: int, skipped: frozenset[int] = frozenset()
) -> Iterator[pd.DataFrame]:
    """Yield (shingle, item, size) postings, excluding ``skipped`` items. Sets are deduplicated within each batch."""
    for batch in split_batches_by_size(batches, "text", _BYTES_PER_PACKED_ROW):
        sets = {
            item: shingles
            for shingles in _compute_shingle_sets(batch, width)
            if (item := _hash_shingle_set(shingles)) not in skipped
        }
        if not sets:
            continue
        sizes = np.array([len(shingles) for shingles in sets.values()], np.int32)
        columns = {
            "shingle": np.concatenate(list(sets.values())),
            "item": np.repeat(np.array(list(sets), np.int64), sizes),
            "size": np.repeat(sizes, sizes),
        }
        yield pd.DataFrame(columns, copy=False)


def _estimate_common_shingles(docs: DataFrame, width: int) -> pd.Series:
    """Estimate from a sample how many sets contain each common shingle. The result is indexed by shingle."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"shingle": postings["shingle"].to_numpy()})
            for postings in _iter_postings(batches, width)
        )

    sample = map_batches(
        docs.select(_utf8_text()).sample(_SAMPLE_FRACTION, seed=0),
        extract_shingles,
        "shingle long",
    )
    counts = sample.groupBy("shingle").count()
    # At most _MAX_COMMON_SHINGLES shingles can reach this count, which bounds the data collected to the driver.
    min_count = counts.agg(
        greatest(F.sum("count") / _MAX_COMMON_SHINGLES, lit(_COMMON_MIN_SAMPLE_COUNT))
    ).scalar()
    common_counts = counts.where(col("count") >= min_count).toArrow()
    estimates = np.minimum(
        common_counts["count"].to_numpy() / _SAMPLE_FRACTION, 2**31 - 1
    ).astype(np.int32)
    return pd.Series(estimates, index=common_counts["shingle"].to_numpy())


def _pack_postings(
    postings: pd.DataFrame, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per non-empty bucket, with each column's values stored as an array."""
    bucket_ids = (partition_keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    non_empty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
    columns = {
        name: split_to_list_array(
            values.to_numpy()[order], bucket_sizes[non_empty_buckets]
        )
        for name, values in postings.items()
    }
    return pa.record_batch({"bucket": non_empty_buckets, **columns})


def _unpack_postings(packed_postings: pa.Table) -> pd.DataFrame:
    names = [name for name in packed_postings.column_names if name != "bucket"]
    return pd.DataFrame(
        {
            name: packed_postings[name].combine_chunks().flatten().to_numpy()
            for name in names
        },
        copy=False,
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch],
    width: int,
    common: pd.Series,
    buckets: int,
    skipped: frozenset[int] = frozenset(),
) -> Iterator[pa.RecordBatch]:
    for postings in _iter_postings(batches, width, skipped):
        is_common = common.index.get_indexer(postings["shingle"]) >= 0
        yield _pack_postings(
            postings,
            np.where(is_common, postings["item"], postings["shingle"]),
            buckets,
        )


def _count_bucket_shingles(
    postings: pd.DataFrame, common: pd.Series, buckets: int
) -> pa.RecordBatch:
    """Keep the postings of shingles found in multiple distinct sets, add the set count and repack them by item."""
    sorted_shingles = np.sort(postings["shingle"].to_numpy())
    candidate_shingles = np.concatenate(
        [sorted_shingles[~run_start_mask(sorted_shingles)], common.index]
    )
    postings = postings[postings["shingle"].isin(candidate_shingles)].drop_duplicates(
        ["shingle", "item"]
    )
    set_counts = postings.groupby("shingle", sort=False)["item"].transform("size")
    postings = postings.assign(
        sets=postings["shingle"].map(common).fillna(set_counts).astype(np.int32)
    )
    shared_postings = postings[postings["sets"] > 1]
    return _pack_postings(shared_postings, shared_postings["item"].to_numpy(), buckets)


def _assemble_sets(postings: pd.DataFrame, threshold: Fraction) -> pa.Table:
    shared_counts = postings.groupby("item", sort=False)["size"].transform("size")
    postings = postings[
        shared_counts * threshold.denominator
        >= postings["size"].astype(np.int64) * threshold.numerator
    ]
    postings = postings.iloc[
        np.lexsort((postings["shingle"], postings["sets"], postings["item"]))
    ]

    # ``home`` is a MinHash over mid-frequency shingles, which excludes both set-specific edits and boilerplate.
    median_frequency = postings.groupby("item")["sets"].transform(
        "quantile", 0.5, interpolation="higher"
    )
    mid_frequency_postings = postings[
        postings["sets"].between(median_frequency / 2, median_frequency * 2.0)
    ]
    set_stats = postings.groupby("item")["size"].agg(["first", "size"])
    return pa.table(
        {
            "item": set_stats.index.to_numpy(np.int64),
            "size": set_stats["first"].to_numpy(np.int32),
            "shared": split_to_list_array(
                postings["shingle"].to_numpy(), set_stats["size"].to_numpy()
            ),
            "home": mid_frequency_postings.groupby("item")["shingle"]
            .min()
            .to_numpy(np.int64),
        }
    )
