"""Near-duplicate detection for embeddings by cosine similarity.

Each distinct vector is assigned to a multi-index cell and probes its nearest cells. The initial probe count is tuned
to reach the target recall on synthetic pairs exactly at the threshold. These pairs are generated from held-out
vectors, since the codebooks fit their training sample better than the rest of the table. Recall is then measured
against a brute-force search of all vectors for a sample of queries, and the probe count doubles until it also meets
the target. Recall is averaged per query, so the many easy pairs in a dense cluster cannot mask misses elsewhere.
Every candidate pair is verified in double precision, so no link is below the threshold.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from skyledger.llm.arrays import split_to_list_array
from skyledger.llm.documents import row_key
from skyledger.llm.embeddings.multi_index import MultiIndex, cosine_similarity_matrix
from skyledger.llm.embeddings.shards import to_matrix, find_verified_links
from skyledger.llm.linking import aggregate_distinct_items, with_duplicate_components
from skyledger.sources.scratch import materialize

_MAX_CODEBOOK_SIZE = 1024
_HOLDOUT_SIZE = 2000
_VECTORS_PER_QUERY = 100
_ASSIGN_BATCH_SIZE = 2048
_QUERY_BATCH_SIZE = 4096
_MAX_COSINES_PER_BLOCK = 500_000


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.98,
    *,
    sample_size: int = 20_000,
    recall_queries: int = 256,
    cell_size: int = 16,
    shard_size: int = 16_384,
) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``row_key``, ``n_links`` (number of directly linked rows),
    ``component_id`` (smallest id in the connected component, nulls last), ``kept`` (whether the row has that id) and
    ``measured_recall`` (mean fraction of a query's neighbours found, or null if no query has any). Recall queries
    are about 1% of the distinct vectors, or about ``recall_queries`` if that is larger.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked. Only vectors
    of the same dimension are compared. Identical vectors and duplicate rows are always linked. Empty input gives an
    empty result. The codebooks are trained on at most ``sample_size`` vectors and sized for about ``cell_size``
    vectors per cell. Each task holds about ``shard_size`` vectors in memory.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "the threshold and the target recall must be above 0 and at most 1"
        )
    rows = vectors.select(
        "vec_id",
        row_key("vec_id", ("embedding",)).alias("row_key"),
        when(_is_finite_nonzero(col("embedding")), xxhash64("embedding")).alias("item"),
        col("embedding").alias("vector"),
    )
    items = materialize(
        aggregate_distinct_items(rows, F.min("vector").alias("vector")), "vectors"
    )

    link_results = [
        vectors.sparkSession.range(0).selectExpr(
            "id AS item", "id AS links", "id AS root"
        )
    ]
    recall_sum = recall_count = 0
    for dim, count in (
        items.groupBy(size("vector")).count().filter(col("count") > 1).collect()
    ):
        same_dim_items = items.filter(size("vector") == dim).select(
            "item", "copies", "vector"
        )
        holdout_size = min(count // 2, _HOLDOUT_SIZE)
        sample = to_matrix(
            _sample_by_hash(same_dim_items, count, sample_size + holdout_size)["vector"]
        )
        index = MultiIndex(
            sample[:-holdout_size],
            min(math.ceil(math.sqrt(count / cell_size)), _MAX_CODEBOOK_SIZE),
        )
        num_probes = index.visits_for(sample[-holdout_size:], threshold, target_recall)
        while True:
            assigned = materialize(
                _placed(same_dim_items, index, num_probes), "placed-vectors"
            )
            query_batches = _iter_query_batches(assigned, count, recall_queries)
            recalls = [
                recall
                for queries in query_batches
                for recall in _compute_recalls(assigned, queries, threshold)
            ]
            if math.fsum(recalls) >= target_recall * len(recalls):
                break
            num_probes *= 2
        recall_sum = recall_sum + math.fsum(recalls)
        recall_count = recall_count + len(recalls)
        link_results.append(
            find_verified_links(assigned, index.cells, threshold, shard_size)
        )

    linked = with_duplicate_components(
        rows.drop("vector"),
        items,
        materialize(reduce(DataFrame.union, link_results), "vector-links"),
    )
    return linked.withColumn(
        "measured_recall",
        lit(recall_sum / recall_count if recall_count else None).cast("double"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _sample_by_hash(
    items: DataFrame, num_items: int, sample_size: int
) -> pa.RecordBatch:
    """Collect the ``sample_size`` items with the lowest hashes, pre-filtering to a few times that many to sort."""
    fraction = min(1.0, (2 * sample_size + 100) / num_items)
    sample = (
        items.filter(col("item") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("item")
        .limit(sample_size)
    )
    return pa.concat_batches(sample.toArrow().to_batches())


def _placed(items: DataFrame, index: MultiIndex, num_probes: int) -> DataFrame:
    """Add columns for each vector's assigned cell (``cell``) and the cells it probes (``visits``)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ASSIGN_BATCH_SIZE):
                chunk = batch[start : start + _ASSIGN_BATCH_SIZE]
                cells = index.nearest_cells(to_matrix(chunk["vector"]), num_probes)
                probes = split_to_list_array(
                    cells.ravel(), np.full(len(cells), cells.shape[1])
                )
                yield chunk.append_column("cell", pa.array(cells[:, 0])).append_column(
                    "visits", probes
                )

    return items.mapInArrow(
        assign_cells, f"{items.schema.toDDL()}, cell int, visits array<int>"
    )


def _iter_query_batches(
    items: DataFrame, num_items: int, min_queries: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of recall queries, sampled by hash modulo because the lowest hashes trained the codebooks."""
    stride = max(1, min(num_items // min_queries, _VECTORS_PER_QUERY))
    num_batches = math.ceil(num_items / stride / _QUERY_BATCH_SIZE)
    for batch_idx in range(num_batches):
        queries = items.filter(
            pmod("item", lit(stride * num_batches)) == stride * batch_idx
        ).toArrow()
        if len(queries):
            yield pa.concat_batches(queries.to_batches())


def _compute_recalls(
    assigned: DataFrame, queries: pa.RecordBatch, threshold: float
) -> list[float]:
    """Return the index's recall against brute-force search for each query that has at least one neighbour."""

    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        probes = batch["visits"].flatten().to_numpy().reshape(len(batch), -1)
        return (
            to_matrix(batch["vector"]),
            batch["item"].to_numpy(),
            batch["cell"].to_numpy(),
            probes,
        )

    query_matrix, query_items, query_cells, query_probes = unpack_batch(queries)

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, pairs = np.zeros((2, len(query_items)), np.int64)
        for matrix, items, cells, probes in map(unpack_batch, filter(len, batches)):
            block_size = _MAX_COSINES_PER_BLOCK // len(items) + 1
            for start in range(0, len(query_items), block_size):
                block = slice(start, start + block_size)
                is_match = (
                    cosine_similarity_matrix(query_matrix[block], matrix) >= threshold
                ) & (query_items[block, None] != items)
                for query in start + np.flatnonzero(is_match.any(axis=1)):
                    is_neighbour = is_match[query - start]
                    is_hit = np.isin(cells[is_neighbour], query_probes[query]) | (
                        probes[is_neighbour] == query_cells[query]
                    ).any(axis=1)
                    hits[query] += is_hit.sum()
                    pairs[query] += len(is_hit)
        yield pa.record_batch(
            {
                "item": query_items[pairs > 0],
                "hits": hits[pairs > 0],
                "pairs": pairs[pairs > 0],
            }
        )

    counts = assigned.mapInArrow(count_hits, "item long, hits long, pairs long")
    return [
        recall
        for _, recall in counts.groupBy("item")
        .agg(F.sum("hits") / F.sum("pairs"))
        .collect()
    ]
