"""Index-level skipping: posting lists are split into blocks by set size, and each block is sorted by position.

If the first common shingle of two sets is at positions p and q, their overlap is bounded by the number of shingles
from those positions onward. The required overlap is constant within a block, so once an entry fails this positional
filter, the rest of the block is skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.llm.arrays import (
    ranges,
    run_start_mask,
    slices_by_weight,
    rebatch_by_key,
)
from skyledger.llm.workers import map_batches
from skyledger.operators.shaping import join_skewed_aggregate

_PROBE_BATCH_SIZE = 500_000


def find_candidate_pairs(
    families_df: DataFrame, threshold: Fraction, max_list_size: int
) -> DataFrame:
    """Return the distinct family pairs (left, right) whose members might meet the similarity threshold.

    To handle skew, a posting list longer than ``max_list_size`` is salted into parts, and each pair of parts gets
    its own shuffle key.
    """
    postings_df = families_df.select(
        "family", inline(arrays_zip("shingle", "size", "position"))
    )
    list_stats_df = (
        postings_df.groupBy("shingle")
        .agg(
            ceil(count("*") / max_list_size).alias("parts"),
            (F.min("family") < F.max("family")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    salt = pmod(xxhash64("family", "size"), col("parts"))
    salted_df = (
        join_skewed_aggregate(postings_df, list_stats_df, ["shingle"])
        .withColumn("met", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "list", xxhash64("shingle", least(salt, "met"), greatest(salt, "met"))
        )
        .select("list", "size", "position", "family")
    )
    sorted_df = salted_df.repartition("list").sortWithinPartitions(
        "list", "size", "position"
    )
    return map_batches(
        sorted_df,
        partial(_generate_family_pairs, threshold=threshold),
        "left long, right long",
    ).distinct()


def iter_probe_blocks(
    list_ids: np.ndarray, size: np.ndarray, position: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join sorted postings, yielding the indices of probes and of their candidates of equal or smaller size."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    list_key = np.cumsum(run_start_mask(list_ids)) << 32
    is_block_start = run_start_mask(list_ids, size)
    block_start = np.flatnonzero(is_block_start)
    block_keys = (list_key + size)[block_start]
    entry_keys = ((np.cumsum(is_block_start) - 1) << 32) + position

    min_size = -(-size * numerator // denominator)
    max_size = np.minimum(
        size, (size - position) * (numerator + denominator) // numerator - size
    )
    first_block = np.searchsorted(block_keys, list_key + min_size)
    end_block = np.searchsorted(block_keys, list_key + max_size, "right")

    for probe, block in _iter_range_pairs(first_block, end_block):
        start = block_start[block]
        min_overlap = -(
            -(size[probe] + size[start]) * numerator // (numerator + denominator)
        )
        end = np.searchsorted(
            entry_keys, (block << 32) + size[start] - min_overlap, "right"
        )
        for range_idx, entry in _iter_range_pairs(start, end):
            yield probe[range_idx], entry


def _iter_range_pairs(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every (i, j) with ``starts[i] <= j < ends[i]``, in chunks of bounded size."""
    lengths = np.maximum(ends - starts, 0)
    for chunk in slices_by_weight(lengths, _PROBE_BATCH_SIZE):
        yield np.repeat(np.arange(chunk.start, chunk.stop), lengths[chunk]), ranges(
            starts[chunk], lengths[chunk]
        )


def _generate_family_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "list"):
        list_ids, size, position, family = (
            column.to_numpy() for column in batch.columns
        )
        for probe, entry in iter_probe_blocks(list_ids, size, position, threshold):
            left = np.minimum(family[probe], family[entry])
            right = np.maximum(family[probe], family[entry])
            pairs = pa.table({"left": left[left < right], "right": right[left < right]})
            yield from pairs.group_by(["left", "right"], use_threads=False).aggregate(
                []
            ).to_batches()
