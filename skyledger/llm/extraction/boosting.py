"""Histogram-based gradient-boosted trees for a few classes, grown level-wise. Each leaf holds a score per class."""

import numpy as np

from skyledger.llm.arrays import log_softmax

_NUM_BINS = 32
_L2_PENALTY = 4.0
_ROWS_PER_TREE = 8000
_FEATURE_FRACTION = 0.4


class BoostedTrees:
    """An ensemble of complete binary trees trained with softmax loss. Node i has children 2i and 2i + 1; the root is 1."""

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        classes: int,
        num_trees: int = 100,
        depth: int = 6,
        learning_rate: float = 0.25,
    ):
        self._depth = depth
        self._features = np.zeros((num_trees, 2**depth), np.intp)
        self._thresholds = np.zeros((num_trees, 2**depth), np.float32)
        self._leaves = np.zeros((num_trees, 2**depth, classes), np.float32)

        rows = np.ascontiguousarray(rows)
        edges = np.array([_bin_edges(column) for column in rows.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T)]
        ).astype(np.uint8)
        rng = np.random.default_rng(0)
        logits = np.zeros((len(rows), classes))
        for tree in range(num_trees):
            probs = np.exp(log_softmax(logits))
            residuals = np.eye(classes)[labels] - probs
            # Sample rows in proportion to their error. Inverse-probability weights keep the gradient sums unbiased.
            error = np.abs(residuals).sum(axis=1) + 1e-3
            sample_probs = np.minimum(1, error * _ROWS_PER_TREE / error.sum())
            row_idx = np.flatnonzero(rng.random(len(rows)) < sample_probs)
            grad_stats = (
                np.vstack(
                    [residuals[row_idx].T, (probs * (1 - probs))[row_idx].mean(axis=1)]
                )
                / sample_probs[row_idx]
            )
            feature_idx = rng.permutation(rows.shape[1])[
                : max(2, round(_FEATURE_FRACTION * rows.shape[1]))
            ]
            self._grow(
                tree,
                bins[row_idx][:, feature_idx],
                grad_stats,
                feature_idx,
                edges,
                learning_rate,
            )
            logits += self._leaves[tree][self._leaf_of(tree, rows)]

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict log-probabilities for each row, with one column per class."""
        rows = np.ascontiguousarray(rows)
        return log_softmax(
            sum(
                leaves.take(self._leaf_of(tree, rows), 0)
                for tree, leaves in enumerate(self._leaves)
            )
        )

    def _leaf_of(self, tree: int, rows: np.ndarray) -> np.ndarray:
        row_starts = np.arange(len(rows)) * rows.shape[1]
        node = np.ones(len(rows), np.intp)
        for _ in range(self._depth):
            node += node + (
                rows.take(row_starts + self._features[tree].take(node))
                > self._thresholds[tree].take(node)
            )
        return node - 2**self._depth

    def _grow(
        self,
        tree: int,
        bins: np.ndarray,
        grad_stats: np.ndarray,
        feature_idx: np.ndarray,
        edges: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Fit one tree. ``grad_stats`` holds each sample's negative gradient per class, followed by its Hessian."""
        num_features = bins.shape[1]
        flat_bins = bins + np.arange(num_features) * _NUM_BINS
        weights = np.repeat(grad_stats, num_features, axis=1)
        node = np.zeros(len(bins), np.intp)
        for num_nodes in 2 ** np.arange(self._depth):
            histogram_idx = (
                flat_bins + node[:, None] * num_features * _NUM_BINS
            ).ravel()
            histograms = np.array(
                [
                    np.bincount(
                        histogram_idx, weight, num_nodes * num_features * _NUM_BINS
                    )
                    for weight in weights
                ]
            )
            left_sums = histograms.reshape(
                len(grad_stats), num_nodes, num_features, _NUM_BINS
            ).cumsum(axis=-1)
            gain = _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)
            split_column, split_bin = np.divmod(
                gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
            )
            self._features[tree, num_nodes : 2 * num_nodes] = feature_idx[split_column]
            self._thresholds[tree, num_nodes : 2 * num_nodes] = edges[
                feature_idx[split_column], split_bin
            ]
            node = 2 * node + (
                bins[np.arange(len(bins)), split_column[node]] > split_bin[node]
            )
        leaf_sums = np.array(
            [np.bincount(node, weight, 2**self._depth) for weight in grad_stats]
        )
        self._leaves[tree] = (
            learning_rate
            * np.clip(leaf_sums[:-1] / (leaf_sums[-1] + _L2_PENALTY), -3, 3).T
        )


def _gain(grad_sums: np.ndarray) -> np.ndarray:
    return (grad_sums[:-1] ** 2).sum(axis=0) / (grad_sums[-1] + _L2_PENALTY)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, each midway to the next observed value. Unused bins end at infinity."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower"
    )
    bin_maxima = distinct if len(distinct) < _NUM_BINS else np.unique(quantiles)
    next_values = np.append(distinct, np.inf)[np.searchsorted(distinct, bin_maxima) + 1]
    return np.pad(
        (bin_maxima + next_values) / 2,
        (0, _NUM_BINS - len(bin_maxima)),
        constant_values=np.inf,
    ).astype(np.float32)
