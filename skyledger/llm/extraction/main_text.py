"""Main text extraction from raw HTML.

Gradient-boosted trees score every block of a page as wrapper, article or boilerplate, and a decoder picks the best
role assignment that is consistent with the DOM tree. No manual labels are needed: pages that mark a single article
with semantic tags are labelled automatically, and synthetic pages cover other layouts. Extraction needs no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from skyledger.llm.arrays import split_to_list_array, split_batches_by_size, iter_values
from skyledger.llm.extraction.boosting import BoostedTrees
from skyledger.llm.extraction.dom import Page
from skyledger.llm.extraction.forest import (
    ARTICLE,
    FURNITURE,
    ROLES,
    WRAPPER,
    DomForest,
)
from skyledger.llm.extraction.layouts import composed_page

_EXAMPLE_SCHEMA = "features array<float>, role long"
_HTML_BYTES_PER_BATCH = 1 << 20
_SYNTHETIC_PAGES_PER_BATCH = 250
# Most nodes are nested inside boilerplate and are easy to classify, so downsample them to this fraction for training.
_INNER_BOILERPLATE_FRACTION = 0.3


def train_extractor(
    pages: DataFrame,
    max_sample_pages: int = 300,
    nodes_per_page: int = 100,
    composed_pages: int = 4000,
) -> BoostedTrees:
    """Fit the node classifier on a bounded sample.

    The training set has up to ``nodes_per_page`` nodes from each of up to ``max_sample_pages`` input pages, sampled
    by hash, plus nodes from ``composed_pages`` synthetic pages. If the input is empty or has no semantic markup,
    only the synthetic pages are used.
    """
    fraction = min(1.0, 2 * max_sample_pages / max(pages.count(), 1))
    candidates_df = pages.select("html", xxhash64("html").alias("lot")).filter(
        col("lot") <= (2 * fraction - 1) * 2.0**63
    )
    sample_df = candidates_df.distinct().orderBy("lot").limit(max_sample_pages)
    markup_df = sample_df.mapInArrow(
        partial(_generate_markup_examples, nodes_per_page=nodes_per_page),
        _EXAMPLE_SCHEMA,
    )
    start_seeds_df = pages.sparkSession.range(
        0, composed_pages, _SYNTHETIC_PAGES_PER_BATCH
    )
    synthetic_df = start_seeds_df.mapInArrow(
        partial(_generate_synthetic_examples, pages=composed_pages), _EXAMPLE_SCHEMA
    )

    examples = markup_df.union(synthetic_df).toArrow()
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return BoostedTrees(feature_matrix, examples["role"].to_numpy(), len(ROLES))


def infer_roles_from_markup(forest: DomForest) -> np.ndarray | None:
    """Label the nodes of one page from its semantic markup.

    Returns None unless exactly one article element lies outside boilerplate and holds at least half of the
    non-boilerplate text.
    """
    in_boilerplate = forest.nearest(forest.marked_furniture) >= 0
    is_article = forest.is_a("article") & ~in_boilerplate
    in_article = (forest.nearest(is_article) >= 0) & ~in_boilerplate
    if (
        is_article.sum() != 1
        or 2 * forest.chars[in_article].sum() < forest.chars[~in_boilerplate].sum()
    ):
        return None
    (subtree_article_counts,) = forest.subtree_sums(is_article)
    return np.select(
        [in_article, subtree_article_counts > 0], [ARTICLE, WRAPPER], FURNITURE
    )


def predict_main_texts(htmls: list[str | None], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a non-empty list."""
    pages = [Page(html) for html in htmls]
    forest = DomForest(pages)
    article_mask = forest.decode(model.log_probabilities(forest.features())) == ARTICLE
    return [
        page.text(mask.tolist())
        for page, mask in zip(pages, np.split(article_mask, forest.page_starts[1:]))
    ]


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    passthrough_cols: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols`` and the article ``text`` for every input row, preserving duplicates and nulls.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts, styles and hidden elements are removed.
    Character references are decoded, blocks are concatenated in document order, and whitespace is collapsed to single
    spaces. Pages are never truncated by size or depth, and malformed markup is parsed on a best-effort basis. A null
    page or one without an article yields an empty string, and empty input yields an empty result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", _HTML_BYTES_PER_BATCH):
            texts = pa.array(
                predict_main_texts(batch["html"].to_pylist(), model), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    schema = pages.select(*passthrough_cols, col("html").alias("text")).schema
    return pages.select(*passthrough_cols, "html").mapInArrow(extract_batches, schema)


def _build_example_batch(
    forest: DomForest, roles: np.ndarray, selection: np.ndarray
) -> pa.RecordBatch:
    feature_matrix = forest.features()[selection]
    features = split_to_list_array(
        feature_matrix.ravel(), np.full(len(feature_matrix), feature_matrix.shape[1])
    )
    return pa.record_batch({"features": features, "role": roles[selection]})


def _generate_markup_examples(
    batches: Iterator[pa.RecordBatch], nodes_per_page: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in iter_values(batch["html"]):
            forest = DomForest([Page(html)])
            if (roles := infer_roles_from_markup(forest)) is not None:
                yield _build_example_batch(
                    forest,
                    roles,
                    np.random.default_rng(0).permutation(len(roles))[:nodes_per_page],
                )


def _generate_synthetic_examples(
    batches: Iterator[pa.RecordBatch], pages: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start_seed in iter_values(batch["id"]):
            synthetic_pages, roles = zip(
                *map(
                    composed_page,
                    range(
                        start_seed, min(start_seed + _SYNTHETIC_PAGES_PER_BATCH, pages)
                    ),
                )
            )
            forest = DomForest(synthetic_pages)
            roles = np.concatenate(roles)
            is_sampled = (
                np.random.default_rng(start_seed).random(len(roles))
                < _INNER_BOILERPLATE_FRACTION
            )
            yield _build_example_batch(
                forest, roles, is_sampled | (roles[forest.parent] != FURNITURE)
            )
