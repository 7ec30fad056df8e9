import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from skyledger.llm.jaccard.index import iter_probe_blocks
from skyledger.llm.jaccard.join import drop_near_duplicates, jaccard_join
from skyledger.llm.jaccard.shingles import (
    fingerprint_shingle_sets,
    find_heavy_sets,
    build_packed_postings,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edited,
    brute_force_components,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_jaccard(rows, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return Counter(
        (*result, len(shingle_set))
        for result, shingle_set in zip(
            brute_force_components([row[0] for row in rows], is_similar), shingle_sets
        )
    )


def make_edge_case_rows():
    texts = [
        None,
        "",
        " \n",
        None,
        "one",
        "ONE",
        "one two",
        "two one",
        "É a b c d",
        "é a b c d",
        "x " * 50,
        "x " * 9,
    ]
    texts += [
        edited(generate_text(seed % 4, 90), seed, seed % 5) for seed in range(160)
    ]
    source_words = generate_text(9, 400).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [" ".join(source_words[300 : 300 + length]) for length in (19, 20, 23)]
    texts += [generate_text(seed, 40, vocabulary=2) for seed in range(40)]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[20],
        (20, "another text under the same id"),
        (None, texts[21]),
        (None, "alone"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (4, 85, {}),
        (4, 85, {"family_size": 3, "list_size": 8, "shingles_per_bucket": 300}),
        (2, 60, {"family_size": 1}),
    ],
)
def test_join_matches_brute_force_regardless_of_partitioning(
    spark, width, percent, sizes
):
    result_df = jaccard_join(
        documents(spark, make_edge_case_rows()), width, percent / 100, **sizes
    )
    assert collect_multiset(
        result_df, "doc_id", "n_links", "component_id", "n_shingles"
    ) == brute_force_jaccard(make_edge_case_rows(), width, percent)


def test_deduplicates_large_cluster_and_very_long_texts(spark):
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 200_000)
    rows = [(i, f"{shared_text} own{i}") for i in range(5, 5000)] + [
        (1, long_text),
        (2, edited(long_text, 0, 50)),
        (1, long_text),
    ]
    rows += [(3, f"{shared_text} {generate_text(3, 60)}"), (4, None)]
    assert collect_multiset(drop_near_duplicates(documents(spark, rows)), "doc_id") == {
        (1,): 1,
        (3,): 1,
        (4,): 1,
        (5,): 1,
    }


def test_heavily_duplicated_shingle_set_is_emitted_once_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    duplicate_text = generate_text(1, 104)
    rows = (
        [(i, duplicate_text.upper()) for i in range(2, 100)]
        + [(1, duplicate_text)] * 50
        + [(None, duplicate_text), (0, generate_text(2, 14))]
    )
    docs_df = documents(spark, [*rows, (200, None), (201, None)])
    heavy_sets = find_heavy_sets(
        fingerprint_shingle_sets(docs_df, 5), repeated_shingles=1000
    )
    postings_df = build_packed_postings(
        docs_df, 5, heavy_sets, common=pd.Series(dtype=np.int32), buckets=4
    )
    assert sum(len(row.shingle) for row in postings_df.collect()) == 100 + 10


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_probe_yields_exactly_the_pairs_that_pass_position_filter():
    rng, threshold = random.Random(0), Fraction(4, 5)
    entries = sorted(
        (rng.randrange(3), rng.randrange(20, 40), rng.randrange(8)) for _ in range(200)
    )
    candidate_pairs = {
        pair
        for block in iter_probe_blocks(*np.array(entries).T, threshold)
        for pair in zip(*block)
    }
    assert candidate_pairs == {
        (i, j)
        for i, (list_id, size, pos) in enumerate(entries)
        for j, (other_list_id, other_size, other_pos) in enumerate(entries)
        if list_id == other_list_id and other_size <= size
        if min(size - pos, other_size - other_pos)
        >= threshold / (1 + threshold) * (size + other_size)
    }
