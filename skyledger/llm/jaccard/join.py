"""Exact Jaccard self-join that uses the relations between sets to avoid redundant comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017):

1. Deduplicate documents with identical sets into one item, and order each set's shingles by rarity (``shingles``).
2. Group highly similar sets into families of bounded size (``families``).
3. Probe an inverted index of the prefixes, block by block, to find candidate family pairs (``index``).
4. Derive each member's overlaps from those of its family's core (``families``).

No step introduces false negatives. The only approximation is that shingles and sets are compared by 64-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from skyledger.llm.documents import filter_kept_rows
from skyledger.llm.jaccard.families import compare_families, build_families
from skyledger.llm.jaccard.index import find_candidate_pairs
from skyledger.llm.jaccard.shingles import fingerprint_shingle_sets, joinable_sets
from skyledger.llm.linking import aggregate_distinct_items, with_duplicate_components
from skyledger.sources.scratch import materialize


def jaccard_join(
    docs_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    family_size: int = 4096,
    list_size: int = 20_000,
    shingles_per_bucket: int = 2_000_000,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenised on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words has one shingle. A null or blank text has none and never matches. Long texts are not truncated.

    Returns one row per input row: ``doc_id``, ``row_key``, ``n_shingles``, ``n_links`` (the number of other rows
    matched directly, including duplicates of the row), ``component_id`` (the smallest id in the connected component,
    nulls last) and ``kept`` (whether the row has that id). Empty input yields an empty result.

    If ``count_links`` is false, ``n_links`` is omitted and the comparison of two families stops once they are
    connected. ``family_size``, ``list_size`` and ``shingles_per_bucket`` bound task memory and never affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    fingerprints_df = materialize(
        fingerprint_shingle_sets(docs_df, shingle_words), "shingle-sets"
    )
    items_df = aggregate_distinct_items(fingerprints_df)

    sets_df = joinable_sets(
        docs_df, fingerprints_df, shingle_words, threshold_ratio, shingles_per_bucket
    )
    sets_df = materialize(
        sets_df.join(items_df.select("item", "copies"), "item"), "joinable-sets"
    )
    families_df = materialize(
        build_families(sets_df, threshold_ratio, family_size), "families"
    )
    pairs_df = find_candidate_pairs(families_df, threshold_ratio, list_size)
    matches_df = materialize(
        compare_families(families_df, pairs_df, threshold_ratio, count_links),
        "set-links",
    )
    components_df = with_duplicate_components(fingerprints_df, items_df, matches_df)
    return components_df if count_links else components_df.drop("n_links")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each ``jaccard_join`` component."""
    return filter_kept_rows(
        docs_df, jaccard_join(docs_df, shingle_words, threshold, count_links=False)
    )
