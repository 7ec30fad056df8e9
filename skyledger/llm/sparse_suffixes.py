"""Minimiser-based suffix sampling, and duplicate passage detection by comparing adjacent sorted suffixes.

A *passage* is a window of exactly ``min_words`` words. Its *seed* (minimiser) is the n-gram of ``seed_words`` words
with the smallest hash. Equal passages have their seed at the same offset, so only suffixes that start at a seed are
kept (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Each suffix represents the
passages that selected its seed, and stores only the left and right context that they cover. Longer repeats are
unions of passages.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import run_start_mask
from skyledger.llm.words import position_multipliers, hash_ngrams

_PASSAGE_BATCH_SIZE = 100_000


class SuffixSampler:
    """Samples suffixes by content. A seed has ``offsets`` possible positions, so about 2 in ``offsets`` are kept."""

    def __init__(self, min_words: int):
        if min_words < 3:
            raise ValueError(f"a passage has at least 3 words, not {min_words}")
        self.min_words = min_words
        self.offsets = min(32, 2 * min_words // 3)
        self.seed_words = min_words - self.offsets + 1
        self._seed_factors = position_multipliers(self.seed_words)
        self._context_factors = position_multipliers(self.offsets - 1)

    def sample(self, word_hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each sampled suffix's seed hash, position, and the start positions of its first and last passage."""
        if len(word_hashes) < self.min_words:
            return (word_hashes[:0],) * 4
        seed_hashes = hash_ngrams(word_hashes, self._seed_factors)
        windows = sliding_window_view(seed_hashes, self.offsets)
        offsets = [
            windows[i : i + _PASSAGE_BATCH_SIZE].argmin(1)
            for i in range(0, len(windows), _PASSAGE_BATCH_SIZE)
        ]
        positions = np.concatenate(offsets) + np.arange(len(windows))
        run_starts = np.flatnonzero(run_start_mask(positions))
        return (
            seed_hashes[positions[run_starts]],
            positions[run_starts],
            run_starts,
            np.append(run_starts[1:], len(positions)) - 1,
        )

    def passage_hashes(
        self,
        seed_hashes: np.ndarray,
        left_context: np.ndarray,
        right_context: np.ndarray,
        offset: int,
    ) -> np.ndarray:
        """Hash the passage that starts ``offset`` words before each seed."""
        context = np.hstack(
            [left_context[:, :offset], right_context[:, : self.offsets - 1 - offset]]
        )
        return seed_hashes + offset + context.astype(np.int64) @ self._context_factors


def group_equal_passages(
    group_ids: np.ndarray, left_context: np.ndarray, right_context: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each offset, the suffixes with a passage starting at that offset, and an ID shared by equal passages.

    Suffixes in the same group have the same seed. Rows of ``left_context`` and ``right_context`` are ordered
    outwards from the seed and zero-padded. Sorting by each context gives the longest common prefix (LCP) of
    adjacent suffixes in that direction. Two passages are equal if, in both sort orders, every adjacent pair
    between them has a long enough LCP.
    """
    context_width = left_context.shape[1]
    left_rank, left_lcp = _compute_ranks_and_lcp(group_ids, left_context)
    right_rank, right_lcp = _compute_ranks_and_lcp(group_ids, right_context)
    left_lengths = np.count_nonzero(left_context, axis=1)
    right_lengths = np.count_nonzero(right_context, axis=1)
    for offset in range(context_width + 1):
        suffixes = np.flatnonzero(
            (left_lengths >= offset) & (right_lengths >= context_width - offset)
        )
        left_ids = np.cumsum(left_lcp < offset)[left_rank[suffixes]]
        right_ids = np.cumsum(right_lcp < context_width - offset)[right_rank[suffixes]]
        yield offset, suffixes, pd.factorize((left_ids << 32) + right_ids)[0]


def _compute_ranks_and_lcp(
    group_ids: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array, indexed by rank, with -1 for the first row of each group."""
    keys = np.column_stack([group_ids, words]).astype(">u4")
    order = np.argsort(keys.view(f"V{4 * keys.shape[1]}").ravel())
    key_lcp = np.logical_and.accumulate(
        keys[order[1:]] == keys[order[:-1]], axis=1
    ).sum(axis=1)
    return np.argsort(order), np.r_[0, key_lcp] - 1
