"""Sharded verification of the candidate pairs from a multi-index.

Vectors are ordered by cell and range-partitioned into shards of about equal size, so a large cell spans several.
Each vector is also sent as a query, once to every shard in which it probes a cell. A task holds one shard's indexed
vectors in memory and streams the queries (rows flagged ``is_visitor``) against them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    split_to_list_array,
    ranges,
    run_start_mask,
    slices_by_weight,
)
from skyledger.llm.embeddings.multi_index import (
    cosine_similarity_matrix,
    rescale_vectors,
)
from skyledger.operators.components import merge_roots

_PROBE_BATCH_SIZE = 200_000
_MAX_COSINES_PER_BLOCK = 500_000


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix, rescaled for cosine similarity."""
    return rescale_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def find_verified_links(
    assigned: DataFrame, num_cells: int, threshold: float, shard_size: int
) -> DataFrame:
    """Return (item, links, root) rows for ``assigned`` (item, copies, vector, cell, visits), counting each pair once."""
    counts = assigned.groupBy("cell").count().toArrow()
    population = np.zeros(num_cells, np.int64)
    population[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    num_shards = -(-int(population.sum()) // shard_size)

    schema = f"{assigned.schema.toDDL()}, shard int, is_visitor boolean"
    return (
        assigned.mapInArrow(
            partial(_route_to_shards, population=population, shard_size=shard_size),
            schema,
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "is_visitor", "cell")
        .mapInArrow(
            partial(_verify_shards, threshold=threshold),
            "item long, links long, root long",
        )
    )


def _with_shard_columns(
    batch: pa.RecordBatch, shard: np.ndarray, is_query: bool
) -> pa.RecordBatch:
    batch = batch.append_column("shard", pa.array(shard, pa.int32()))
    return batch.append_column("is_visitor", pa.array(np.full(len(batch), is_query)))


def _explode_probes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Explode the ``visits`` column into parallel arrays of row indices and probed cells."""
    lengths = batch["visits"].value_lengths().to_numpy()
    return (
        np.repeat(np.arange(len(batch)), lengths),
        batch["visits"].flatten().to_numpy(),
    )


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], population: np.ndarray, shard_size: int
) -> Iterator[pa.RecordBatch]:
    cell_offsets = np.cumsum(population) - population
    first_shard = cell_offsets // shard_size
    shards_per_cell = np.where(
        population > 0,
        (cell_offsets + population - 1) // shard_size - first_shard + 1,
        0,
    )
    for batch in filter(len, batches):
        own_cells = batch["cell"].to_numpy()
        yield _with_shard_columns(
            batch,
            (cell_offsets[own_cells] + batch["item"].to_numpy() % population[own_cells])
            // shard_size,
            False,
        )

        probe_rows, probe_cells = _explode_probes(batch)
        for chunk in slices_by_weight(shards_per_cell[probe_cells], _PROBE_BATCH_SIZE):
            fanout = shards_per_cell[probe_cells[chunk]]
            row = np.repeat(probe_rows[chunk], fanout)
            cell = np.repeat(probe_cells[chunk], fanout)
            shard = ranges(first_shard[probe_cells[chunk]], fanout)
            order = np.lexsort((shard, row))
            group_starts = np.flatnonzero(run_start_mask(row[order], shard[order]))
            probes = split_to_list_array(
                cell[order], np.diff(group_starts, append=len(order))
            )
            queries = (
                batch.drop_columns("visits")
                .take(row[order[group_starts]])
                .append_column("visits", probes)
            )
            yield _with_shard_columns(
                queries.cast(batch.schema), shard[order[group_starts]], True
            )


class _VectorBatch:
    """A batch of cell-assigned vectors, unpacked into NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.items, self.copies, self.cells = (
            batch[name].to_numpy() for name in ("item", "copies", "cell")
        )
        self.matrix = to_matrix(batch["vector"])
        self.visit_rows, self.visit_cells = _explode_probes(batch)


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split the batches into runs with the same (shard, is_visitor) key, and yield each run with its key."""
    for batch in batches:
        shard = batch["shard"].to_numpy()
        is_query = batch["is_visitor"].to_numpy(zero_copy_only=False)
        run_starts = np.flatnonzero(run_start_mask(shard, is_query)).tolist()
        for start, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
            yield (shard[start], is_query[start]), batch[start:stop]


def _verify_shards(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    current_shard = indexed = indexed_probes = None
    for (shard, is_query), runs in groupby(
        _split_by_shard_and_role(batches), key=lambda run: run[0]
    ):
        if not is_query:
            current_shard, indexed = shard, _VectorBatch(
                pa.concat_batches([batch for _, batch in runs])
            )
            indexed_probes = np.sort((indexed.visit_rows << 32) + indexed.visit_cells)
        elif shard == current_shard:
            yield from (
                _compute_links(indexed, indexed_probes, _VectorBatch(batch), threshold)
                for _, batch in runs
            )


def _compute_links(
    indexed: _VectorBatch,
    indexed_probes: np.ndarray,
    queries: _VectorBatch,
    threshold: float,
) -> pa.RecordBatch:
    items = np.concatenate([indexed.items, queries.items])
    links = np.zeros(len(items), np.int64)
    root = np.arange(len(items))
    for query_rows, indexed_rows, is_match in _iter_match_blocks(
        indexed, queries, threshold
    ):
        # Vectors that probe each other's cell are compared twice. Count only the pair whose query has the smaller id.
        query_cells, cell_idx = np.unique(
            queries.cells[query_rows], return_inverse=True
        )
        reverse_probes = (indexed_rows << 32) + query_cells[:, None]
        is_mutual = (
            indexed_probes[np.searchsorted(indexed_probes[:-1], reverse_probes)]
            == reverse_probes
        )
        is_link = is_match & (
            ~is_mutual[cell_idx]
            | (queries.items[query_rows, None] < indexed.items[indexed_rows])
        )
        links[indexed_rows] += queries.copies[query_rows] @ is_link
        links[len(indexed.items) + query_rows] += is_link @ indexed.copies[indexed_rows]
        root = _merge_linked_roots(
            root, len(indexed.items) + query_rows, indexed_rows, is_link
        )
    return pa.record_batch(
        {
            "item": items[links > 0],
            "links": links[links > 0],
            "root": items[root[links > 0]],
        }
    )


def _merge_linked_roots(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components joined by ``adjacency``. A dense matrix needs only one edge per row and column."""
    while (unmerged := adjacency & (root[rows, None] != root[columns])).any():
        row = np.flatnonzero(unmerged.any(axis=1))
        column = np.flatnonzero(unmerged.any(axis=0))
        row, column = (
            np.r_[row, unmerged.argmax(axis=0)[column]],
            np.r_[unmerged.argmax(axis=1)[row], column],
        )
        root = merge_roots(root, rows[row], columns[column])
    return root


def _iter_match_blocks(
    indexed: _VectorBatch, queries: _VectorBatch, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query rows, indexed rows, match mask) per block of a cell's queries, skipping blocks with no match."""
    order = np.argsort(queries.visit_cells, kind="stable")
    cells, group_starts = np.unique(queries.visit_cells[order], return_index=True)
    starts = np.searchsorted(indexed.cells, cells)
    stops = np.searchsorted(indexed.cells, cells, "right")
    for query_rows, start, stop in zip(
        np.split(queries.visit_rows[order], group_starts[1:]), starts, stops
    ):
        block_size = _MAX_COSINES_PER_BLOCK // (stop - start + 1) + 1
        for offset in range(0, len(query_rows), block_size):
            block = query_rows[offset : offset + block_size]
            is_match = (
                cosine_similarity_matrix(
                    queries.matrix[block], indexed.matrix[start:stop]
                )
                >= threshold
            )
            if is_match.any():
                yield block, np.arange(start, stop), is_match
