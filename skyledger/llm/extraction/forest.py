"""Array representation of the DOM trees of many pages, with node features and tree-constrained role decoding."""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from skyledger.llm.arrays import run_start_mask
from skyledger.llm.extraction.dom import CONTENT_KEYWORDS, BOILERPLATE_KEYWORDS, Page

# A node wraps the article, is part of it, or is boilerplate (FURNITURE) such as a menu or ad. Only article text is kept.
WRAPPER, ARTICLE, FURNITURE = ROLES = range(3)

_TAG_CATEGORIES = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table tbody thead tfoot tr td th caption",
    "quotation": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "section": "section",
    "header": "header",
    "landmark": "nav aside footer form dialog menu search",
}
_TAG_TO_CATEGORY = {
    tag: category_id
    for category_id, tags in enumerate(_TAG_CATEGORIES.values(), 1)
    for tag in tags.split()
}
_MAX_DISTANCE = 99


class DomForest:
    """The DOM nodes of one or more pages, indexed consecutively across pages."""

    def __init__(self, pages: Sequence[Page]):
        def concat_attr(name: str) -> list:
            return list(chain.from_iterable(getattr(page, name) for page in pages))

        node_counts = np.array([len(page.tags) for page in pages])
        self.page_starts = np.cumsum(node_counts) - node_counts
        self.root = np.repeat(self.page_starts, node_counts)
        self.parent = self.root + concat_attr("parents")
        self.depth, self.chars, self.link_chars, self.inline_tags = (
            np.array(concat_attr(name))
            for name in ("depths", "chars", "link_chars", "inline_tags")
        )
        self.kind = np.array(
            [_TAG_TO_CATEGORY.get(tag, 0) for tag in concat_attr("tags")]
        )
        attr_words = concat_attr("words")
        self.content_words = np.array(
            [len(words & CONTENT_KEYWORDS) for words in attr_words]
        )
        self.furniture_words = np.array(
            [len(words & BOILERPLATE_KEYWORDS) for words in attr_words]
        )
        self.is_header = self.is_a("header") | np.array(
            ["header" in words or "head" in words for words in attr_words]
        )
        self.marked_furniture = self.is_a("landmark") | (self.furniture_words > 0)

        depth_order = np.argsort(self.depth, kind="stable")
        self._levels = np.split(
            depth_order, np.flatnonzero(run_start_mask(self.depth[depth_order]))[1:]
        )[1:]

    def is_a(self, category: str) -> np.ndarray:
        """Return a mask of the nodes whose tag belongs to ``category``."""
        return self.kind == list(_TAG_CATEGORIES).index(category) + 1

    def subtree_sums(self, *columns: np.ndarray) -> np.ndarray:
        """Sum each column over every node's subtree, including the node itself."""
        sums = np.column_stack(columns).astype(np.float64)
        for level in reversed(self._levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums.T

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in ``mask``, or -1 if there is none."""
        ancestor = np.where(mask, np.arange(len(mask)), -1)
        for level in self._levels:
            ancestor[level] = np.maximum(ancestor[level], ancestor[self.parent[level]])
        return ancestor

    def features(self) -> np.ndarray:
        """Build one feature row per node: tag, attribute keywords, depth, and subtree, sibling and ancestor stats."""
        ones = np.ones(len(self.kind))
        is_article = (self.is_a("article") | self.is_a("main")) & ~self.marked_furniture
        is_content = is_article | ((self.content_words > 0) & ~self.marked_furniture)
        own_prose = self.chars - self.link_chars
        own_unmarked = own_prose * (self.nearest(self.marked_furniture) < 0)

        n_nodes, n_tags, chars, prose, unmarked = self.subtree_sums(
            ones, self.inline_tags + 1, self.chars, own_prose, own_unmarked
        )
        n_paragraphs, n_headlines, n_articles, n_content, n_boilerplate = (
            self.subtree_sums(
                self.is_a("paragraph"),
                self.is_a("headline"),
                is_article,
                is_content,
                self.marked_furniture,
            )
        )
        prose_ratio = prose / (prose[self.root] + 1)
        unmarked_ratio = unmarked / (unmarked[self.root] + 1)
        link_density = (chars - prose) / (chars + 1)
        direct_prose = (
            self._over_children(own_prose * ~self.marked_furniture) + own_prose
        )
        max_direct_prose = np.zeros(len(ones))
        np.maximum.at(max_direct_prose, self.root, direct_prose)
        text_stats = [
            prose_ratio,
            unmarked_ratio,
            link_density,
            direct_prose / (prose + 1),
            direct_prose / (max_direct_prose[self.root] + 1),
            n_headlines,
            self._over_children(self.is_a("headline")),
        ]

        columns = [self.is_a(category) for category in _TAG_CATEGORIES]
        columns += [
            self.content_words,
            self.furniture_words,
            self.depth,
            self.chars,
            self._over_children(ones),
        ]
        columns += [
            chars,
            chars / n_tags,
            n_nodes,
            n_paragraphs,
            n_articles,
            n_content,
            n_boilerplate,
        ]
        columns += [
            self._before(self.chars) / (chars[self.root] + 1),
            self._before(self.is_a("headline")),
        ]
        columns += [
            col[self.root]
            for col in (
                n_headlines,
                n_articles,
                n_content,
                n_nodes,
                unmarked / (prose + 1),
            )
        ]
        columns += self._sibling_features(chars, link_density)
        columns += text_stats + [
            col[ancestor]
            for ancestor in (self.parent, self.parent[self.parent])
            for col in text_stats
        ]

        distances = []
        for mask in (
            is_content,
            self.marked_furniture,
            self.is_header,
            n_headlines > 0,
        ):
            ancestor = self.nearest(mask)
            distances.append(
                np.where(
                    ancestor < 0,
                    _MAX_DISTANCE,
                    np.minimum(self.depth - self.depth[ancestor], _MAX_DISTANCE // 2),
                )
            )
            columns += [
                np.where(ancestor < 0, -1, col[ancestor])
                for col in (prose_ratio, n_headlines, n_articles)
            ]
        columns += [
            *distances,
            distances[1] - distances[0],
            distances[2] - distances[0],
        ]
        return np.array(columns, np.float32).T

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring role assignment in which no child's role index is lower than its parent's.

        The constraint ensures that nothing inside boilerplate is kept and nothing inside the article is a wrapper.
        This is the Viterbi algorithm on a tree: compute the best subtree scores bottom-up, then backtrack top-down.
        """
        best_scores = scores.astype(np.float64)
        for level in reversed(self._levels):
            np.add.at(
                best_scores,
                self.parent[level],
                np.maximum.accumulate(best_scores[level, ::-1], axis=1)[:, ::-1],
            )
        roles = best_scores.argmax(axis=1)
        for level in self._levels:
            allowed = np.array(ROLES) >= roles[self.parent[level], None]
            roles[level] = np.where(allowed, best_scores[level], -np.inf).argmax(axis=1)
        return roles

    def _before(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def _over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def _sibling_features(
        self, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        group_id = 2 * self.parent + (self.depth > 0)
        order = np.argsort(group_id, kind="stable")
        is_first = run_start_mask(group_id[order])
        rank = np.argsort(order)
        group_size = np.bincount(group_id)[group_id]
        group_chars = np.bincount(group_id, chars)[group_id]
        max_chars = np.zeros(2 * len(group_id))
        np.maximum.at(max_chars, group_id, chars)
        _, inverse, counts = np.unique(
            (group_id << 8) + self.kind, return_inverse=True, return_counts=True
        )

        columns = [
            group_size,
            counts[inverse] / group_size,
            chars / (group_chars + 1),
            chars / (max_chars[group_id] + 1),
        ]
        columns.append((rank - np.searchsorted(group_id[order], group_id)) / group_size)
        for values in (chars[order], link_density[order]):
            columns.append(np.where(is_first, -1, np.roll(values, 1))[rank])
            columns.append(
                np.where(np.roll(is_first, -1), -1, np.roll(values, -1))[rank]
            )
        return columns
