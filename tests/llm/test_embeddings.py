import math
from collections import Counter

import numpy as np

from skyledger.llm.embeddings import dedup
from skyledger.llm.embeddings.dedup import find_near_duplicate_vectors
from skyledger.llm.embeddings.multi_index import MultiIndex, cosine_similarity_matrix
from tests.builders import collect_dicts
from tests.llm.corpus import collect_multiset, documents

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_against_brute_force_with_skewed_cell_and_near_threshold_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1500, 32))
    dense_cluster = base[0] + 0.05 * rng.normal(size=(700, 32))
    matrix = np.vstack(
        [base, base[1:800] + 0.45 * rng.normal(size=(799, 32)), dense_cluster]
    ).astype(np.float32)
    result_df = find_near_duplicate_vectors(
        documents(spark, list(enumerate(matrix.tolist())), SCHEMA), shard_size=256
    )
    rows = collect_dicts(result_df.orderBy("vec_id"))
    actual_links = np.array([row["n_links"] for row in rows])
    expected_links = (
        cosine_similarity_matrix(matrix.astype(float), matrix.astype(float)) >= 0.9
    ).sum(axis=1) - 1
    assert (actual_links <= expected_links).all()
    assert (
        expected_links[1:1500].sum() > 300
        and actual_links[1:1500].sum() >= 0.95 * expected_links[1:1500].sum()
    )
    assert {(row["n_links"] >= 700, row["component_id"]) for row in rows[-700:]} == {
        (True, 0)
    }
    assert rows[0]["measured_recall"] >= 0.98


def test_finds_near_threshold_pairs_with_dense_cluster_and_overfit_codebooks(spark):
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(3000, 64, 2))).Q.transpose(
        2, 0, 1
    ) * rng.choice([-1, 1], (3000, 1))
    dense_cluster = rng.normal(size=64) + 0.02 * rng.normal(size=(600, 64))
    matrix = np.vstack(
        [base, 0.901 * base + math.sqrt(1 - 0.901**2) * orthogonal, dense_cluster]
    )
    vectors_df = documents(spark, list(enumerate(matrix.tolist())), SCHEMA)
    rows = collect_dicts(
        find_near_duplicate_vectors(vectors_df, sample_size=500, cell_size=1).orderBy(
            "vec_id"
        )
    )
    recall = np.mean([row["n_links"] for row in rows[:6000]])
    assert recall >= 0.98
    assert abs(rows[0]["measured_recall"] - recall) <= 0.02


def test_query_sample_scales_with_table_size_and_is_batched(spark):
    items_df = spark.range(1_000_000).selectExpr("id - 500000 AS item")
    batches = [
        batch["item"].to_pylist()
        for batch in dedup._iter_query_batches(items_df, 1_000_000, 256)
    ]
    assert len(batches) > 1
    assert sorted(item for batch in batches for item in batch) == list(
        range(-500_000, 500_000, 100)
    )


def test_per_query_recall_is_not_dominated_by_dense_cluster(spark):
    dense_cluster = [(item, [1.0, item / 1e5], 0, [0]) for item in range(2, 1000)]
    rows = [(0, [0.0, 1.0], 1, [1]), (1, [0.1, 1.0], 2, [2]), *dense_cluster]
    indexed_df = spark.createDataFrame(
        rows, "item long, vector array<float>, cell int, visits array<int>"
    )
    (queries,) = (
        indexed_df.filter("item IN (0, 2)").toArrow().combine_chunks().to_batches()
    )
    assert sorted(dedup._compute_recalls(indexed_df, queries, 0.9)) == [0.0, 1.0]


def test_invalid_vectors_have_no_links_and_transitive_matches_form_one_component(spark):
    invalid_vectors = [
        None,
        [],
        *[[0.0, 0.0], [1.0, math.nan]] * 2,
        [1.0, None],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    polar_coords = ((1e30, 0), (1e-30, 0.4), (1, 0.8), (1, 2))
    vectors = [
        [scale * math.cos(angle), scale * math.sin(angle)]
        for scale, angle in polar_coords
    ]
    rows = [
        *enumerate(invalid_vectors),
        *enumerate(vectors, 10),
        (10, vectors[0]),
        (None, vectors[3]),
        (20, [2.0]),
        (21, [3.0]),
        (22, [-3.0]),
    ]
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))]
    expected += [
        (10, 2, 10, True),
        (10, 2, 10, True),
        (11, 3, 10, False),
        (12, 1, 10, False),
    ]
    expected += [
        (13, 1, 13, True),
        (None, 1, 13, False),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    result_df = find_near_duplicate_vectors(documents(spark, rows, SCHEMA))
    assert collect_multiset(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == Counter(expected)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(documents(spark, [], SCHEMA)).count() == 0


def test_nearest_cells_lists_each_cell_once_and_smaller_limit_returns_prefix():
    vectors = np.random.default_rng(0).normal(size=(200, 9))
    index = MultiIndex(vectors, codes=6)
    all_cells = index.nearest_cells(vectors, 1000)
    assert (np.sort(all_cells) == np.arange(index.cells)).all()
    assert (index.nearest_cells(vectors, 4) == all_cells[:, :4]).all()
