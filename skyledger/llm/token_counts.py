"""Unigram token counting using the Viterbi algorithm over a prefix trie.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of a batch are
therefore inserted into a trie, and the forward score of each node is computed once, however many pre-tokens share
that prefix. A pre-token's terminal node holds its token count, and a document's count is a sum of lookups.
Tokens are never materialised, and no shuffle is needed.

Costs are complex numbers because NumPy adds them component-wise and compares them lexicographically. The real part
is the fixed-point negative log-probability, so sums are exact. The imaginary part is the token count and breaks ties.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import run_start_mask, split_batches_by_size, iter_values
from skyledger.llm.documents import text_or_empty

_UNITS_PER_NAT = 2**16
_SENTINEL_CODE_POINT = 0x110000


def get_piece_log_probabilities(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each non-special piece in a SentencePiece model.

    BPE models store integer merge ranks instead of log-probabilities, so their pieces are given Zipf probabilities.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


class PrefixTrie:
    """A trie of sorted pre-tokens, built level by level. Node 0 is the root, and deeper nodes have higher IDs.

    ``characters`` holds the code points of all pre-tokens with a sentinel before and after each. ``node_at`` maps
    each position in it to a trie node.
    """

    def __init__(self, pre_tokens: Sequence[str]):
        sentinel_positions = np.cumsum(
            [0, *(len(pre_token) + 1 for pre_token in pre_tokens)]
        )
        self.characters = np.frombuffer(
            " ".join(["", *pre_tokens, ""]).encode("utf-32-le"), "<i4"
        ).copy()
        self.characters[sentinel_positions] = _SENTINEL_CODE_POINT
        self.node_at = np.zeros(len(self.characters), np.int32)
        self.level_starts = [1]
        positions = sentinel_positions[:-1]
        while len(
            positions := positions[
                self.characters[positions + 1] != _SENTINEL_CODE_POINT
            ]
            + 1
        ):
            nodes = run_start_mask(
                self.node_at[positions - 1], self.characters[positions]
            ).cumsum() + (self.level_starts[-1] - 1)
            self.node_at[positions] = nodes
            self.level_starts.append(int(nodes[-1]) + 1)
        self.size = self.level_starts[-1]
        self.terminals = self.node_at[sentinel_positions[1:] - 1]


class UnigramScorer:
    """Scores trie nodes. An out-of-vocabulary character costs more than any piece and counts as one token per byte."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        suffixes = sorted(
            {
                piece[start:]
                for piece in log_probabilities
                for start in range(len(piece))
            }
        )
        suffix_to_id = {"": -1} | {suffix: i for i, suffix in enumerate(suffixes)}
        self._endings = pd.Index(
            [(suffix_to_id[suffix[1:]] << 32) + ord(suffix[0]) for suffix in suffixes]
        )
        neg_log_probs = np.array(
            [-log_probabilities.get(suffix, np.nan) for suffix in suffixes]
        )
        self._costs = np.rint(neg_log_probs * _UNITS_PER_NAT) + 1j
        self._unknown_cost = np.nanmax(self._costs.real) + 10 * _UNITS_PER_NAT

    def forward_costs(self, trie: PrefixTrie) -> np.ndarray:
        """Return the cost of the best segmentation of each node's prefix."""
        nodes, ancestors, costs = map(np.concatenate, zip(*self._last_pieces(trie)))
        order = np.argsort(nodes, kind="stable")
        ancestors, costs = ancestors[order], costs[order]
        offsets = np.r_[0, np.cumsum(np.bincount(nodes))]
        best_costs = np.zeros(trie.size, complex)
        for start, stop in pairwise(trie.level_starts):
            level = slice(offsets[start], offsets[stop])
            candidate_costs = best_costs[ancestors[level]] + costs[level]
            best_costs[start:stop] = np.minimum.reduceat(
                candidate_costs, offsets[start:stop] - level.start
            )
        return best_costs

    def _last_pieces(
        self, trie: PrefixTrie
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (end node, ancestor before the piece, cost) arrays for all matching pieces, shortest first."""
        node_positions = np.empty(trie.size, np.intp)
        node_positions[trie.node_at] = np.arange(len(trie.node_at))
        nodes = np.arange(1, trie.size, dtype=np.int32)
        positions = node_positions[1:]
        suffix_ids = self._extended(np.full(len(nodes), -1), trie.characters[positions])

        is_unknown = (suffix_ids < 0) | np.isnan(self._costs[suffix_ids])
        utf8_lengths = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], trie.characters[positions[is_unknown]], "right"
        )
        yield nodes[is_unknown], trie.node_at[
            positions[is_unknown] - 1
        ], self._unknown_cost + 1j * utf8_lengths

        while len(nodes):
            nodes = nodes[suffix_ids >= 0]
            positions = positions[suffix_ids >= 0] - 1
            suffix_ids = suffix_ids[suffix_ids >= 0]
            costs = self._costs[suffix_ids]
            is_piece = ~np.isnan(costs)
            yield nodes[is_piece], trie.node_at[positions[is_piece]], costs[is_piece]
            suffix_ids = self._extended(suffix_ids, trie.characters[positions])

    def _extended(self, suffix_ids: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Prepend a character to each suffix and return the new suffix IDs, or -1 where no piece has that suffix."""
        return self._endings.get_indexer((suffix_ids << 32) + characters)


def count_tokens(
    docs: DataFrame, model_path: str, bytes_per_trie: int = 6 << 20
) -> DataFrame:
    """Count the tokens in each text's most likely segmentation under a SentencePiece model.

    Returns one row per input row: ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability``. Texts are
    normalised by the model and split before each run of spaces. Ties go to the segmentation with fewer tokens.
    Null or empty texts have 0 tokens, long texts are not truncated, null IDs and duplicate rows are preserved,
    and empty input gives an empty result. ``bytes_per_trie`` limits memory use and does not affect the result.
    """
    model = SentencePieceProcessor(model_file=model_path)
    scorer = UnigramScorer(get_piece_log_probabilities(model))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", bytes_per_trie):
            pre_tokens = _pre_tokenize(map(model.normalize, iter_values(batch["text"])))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_compute_token_totals(pre_tokens, scorer)}
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        count_partition,
        "doc_id long, n_pre_tokens long, n_tokens long, log_probability double",
    )


def _pre_tokenize(normalised_texts: Iterator[str]) -> pa.ListArray:
    """Split normalised texts (spaces replaced by U+2581) into pre-tokens. Empty texts become null."""
    delimited_texts = [
        text.replace("▁", " ▁").replace("▁ ", "▁").lstrip(" ") or None
        for text in normalised_texts
    ]
    return pc.split_pattern(pa.array(delimited_texts, pa.string()), " ")


def _compute_token_totals(
    pre_tokens: pa.ListArray, scorer: UnigramScorer
) -> dict[str, np.ndarray]:
    encoded = pre_tokens.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    trie = PrefixTrie(encoded.dictionary.take(order).to_numpy(zero_copy_only=False))
    terminal_costs = np.empty(len(order), complex)
    terminal_costs[order] = scorer.forward_costs(trie)[trie.terminals]

    offsets = pre_tokens.offsets.to_numpy().astype(np.int64)
    totals = np.diff(
        np.r_[0, np.cumsum(terminal_costs[encoded.indices.to_numpy()])][offsets]
    )
    return {
        "n_pre_tokens": np.diff(offsets),
        "n_tokens": totals.imag.astype(np.int64),
        "log_probability": 0.0 - totals.real / _UNITS_PER_NAT,
    }
