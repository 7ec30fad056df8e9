"""Connected components by randomised contraction.

In each iteration, every node merges into its leader: the candidate node with the lowest random priority. The
graph shrinks by a constant factor in expectation, regardless of its diameter (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). Candidates include not only direct neighbours but all nodes
reachable within one bounded chunk of sorted edges, so only a few iterations are needed.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from skyledger.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_connected_component(
    df: DataFrame, node_col: str, edges_df: DataFrame, edges_per_chunk: int = 500_000
) -> DataFrame:
    """Add a ``component`` ID that two rows share if and only if their nodes are connected in ``edges_df`` (a, b).

    Node IDs are strings or integers. Each task holds ``edges_per_chunk`` edges in memory at a time, rounded up to
    whole Arrow batches.
    """
    leader_mappings = []
    while True:
        edges_df = _normalise_edges(edges_df)
        if edges_df.count() <= edges_per_chunk:
            break
        leaders_df = _elect_leaders(edges_df, len(leader_mappings), edges_per_chunk)
        edges_df = _replace_with_leaders(
            _replace_with_leaders(edges_df, "a", leaders_df), "b", leaders_df
        )
        leader_mappings.append(leaders_df)

    # The remaining edges fit in one chunk, so each node gets exactly one candidate leader.
    components_df = materialize(
        _compute_leader_votes(
            edges_df.coalesce(1), len(leader_mappings), edges_per_chunk
        ).drop("priority"),
        "leaders",
    )
    while leader_mappings:
        components_df = _replace_with_leaders(
            leader_mappings.pop(), "leader", components_df
        )
    return _replace_with_leaders(
        df.withColumn("component", col(node_col)), "component", components_df
    )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find roots (the smallest node in each component) after adding the edges from ``a`` to ``b``."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.where(col("a") != col("b")).distinct(), "edges")


def _replace_with_leaders(
    df: DataFrame, column: str, leaders_df: DataFrame
) -> DataFrame:
    """Replace each node in a column with its leader, if it has one."""
    lookup_df = leaders_df.select(
        col("node").alias(column), col("leader").alias("merged_into")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("merged_into", column))
        .drop("merged_into")
    )


def _elect_leaders(edges_df: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    votes_df = _compute_leader_votes(
        edges_df.repartitionByRange("a", "b").sortWithinPartitions("a", "b"),
        seed,
        edges_per_chunk,
    )
    leader = F.min(struct("priority", "leader"))["leader"]
    return materialize(votes_df.groupBy("node").agg(leader.alias("leader")), "leaders")


def _compute_leader_votes(
    edges_df: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    node_type = edges_df.schema["a"].dataType.simpleString()
    vote_func = partial(_vote_by_chunk, seed=seed, edges_per_chunk=edges_per_chunk)
    return edges_df.mapInPandas(
        vote_func, f"node {node_type}, priority bigint, leader {node_type}"
    )


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= chunk_size:
            yield pd.concat(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pd.concat(buffer)


def _vote_by_chunk(
    batches: Iterator[pd.DataFrame], seed: int, edges_per_chunk: int
) -> Iterator[pd.DataFrame]:
    """Yield a candidate leader for each node in each chunk: the lowest-priority node reachable within that chunk."""
    for chunk in _iter_chunks(batches, edges_per_chunk):
        endpoints, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
        roots = merge_roots(np.arange(len(nodes)), *np.split(endpoints, 2))
        priorities = pd.util.hash_array(
            pd.util.hash_array(nodes) + np.uint64(seed)
        ).view(np.int64)
        leader_indices = pd.Series(priorities).groupby(roots).idxmin()[roots].to_numpy()
        yield pd.DataFrame(
            {
                "node": nodes,
                "priority": priorities[leader_indices],
                "leader": nodes[leader_indices],
            }
        )
