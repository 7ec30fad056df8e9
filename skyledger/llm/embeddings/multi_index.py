"""Coarse quantiser for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of codes identifies a cell. The squared
distance to a cell is a sum of two terms, so cells can be enumerated nearest first without scoring the whole grid.
"""

import numpy as np

_KMEANS_ITERATIONS = 10
_TRIAL_PAIRS = 2000


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale rows by a power of two, so squares cannot overflow or underflow. Preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and the rows of ``right``."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


class MultiIndex:
    """Two codebooks of at most ``codes`` centroids each, trained on a sample."""

    def __init__(self, sample: np.ndarray, codes: int):
        self._codebooks = [
            _fit_kmeans(half, codes) for half in _split_subvectors(sample)
        ]
        self.cells = len(self._codebooks[0]) * len(self._codebooks[1])

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest cells in order of distance, starting with its own cell.

        Uses the multi-sequence algorithm. With both codebooks sorted by distance, the visited cells form a prefix of
        each grid row, so the next cell is the nearest one that extends a prefix. Each step is vectorised over inputs.
        """
        distances = [
            _centroid_distances(half, codebook)
            for half, codebook in zip(_split_subvectors(vectors), self._codebooks)
        ]
        row_codes, column_codes = (
            np.argsort(distance, axis=1, kind="stable")[:, :num_probes]
            for distance in distances
        )
        row_dists, column_dists = (
            np.take_along_axis(distance, order, 1)
            for distance, order in zip(distances, (row_codes, column_codes))
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        vector_idx = np.arange(len(vectors))
        row_lengths = np.zeros(row_dists.shape, np.intp)
        frontier = row_dists + column_dists[:, :1]
        cells = np.empty((len(vectors), min(num_probes, self.cells)), np.int32)
        for step in range(cells.shape[1]):
            row = frontier.argmin(axis=1)
            column = row_lengths[vector_idx, row]
            cells[:, step] = (
                row_codes[vector_idx, row] * len(self._codebooks[1])
                + column_codes[vector_idx, column]
            )
            row_lengths[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )
        return cells

    def visits_for(
        self, holdout: np.ndarray, threshold: float, target_recall: float
    ) -> int:
        """Estimate the probe count that reaches ``target_recall`` on the hardest pairs, those exactly at the threshold.

        Pairs are generated by rotating held-out vectors in random directions, and count as found if either vector
        probes the other's cell. Recall must exceed the target by two standard errors, so that sampling noise does not
        stop the search too early.
        """
        required_recall = min(
            1.0,
            target_recall
            + 2 * np.sqrt(target_recall * (1 - target_recall) / _TRIAL_PAIRS),
        )
        rng = np.random.default_rng(0)
        anchors = _l2_normalise(holdout[np.arange(_TRIAL_PAIRS) % len(holdout)])
        noise = rng.normal(size=anchors.shape)
        rotated = threshold * anchors + np.sqrt(1 - threshold**2) * _l2_normalise(
            noise - (noise * anchors).sum(1, keepdims=True) * anchors
        )
        num_probes = 16
        while True:
            anchor_cells = self.nearest_cells(anchors, num_probes)
            rotated_cells = self.nearest_cells(rotated, num_probes)
            recall_curve = np.logical_or.accumulate(
                (anchor_cells == rotated_cells[:, :1])
                | (rotated_cells == anchor_cells[:, :1]),
                axis=1,
            ).mean(axis=0)
            if recall_curve[-1] >= required_recall:
                return int(np.argmax(recall_curve >= required_recall)) + 1
            num_probes *= 2


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    """L2-normalise the vectors and split them into two halves, zero-padding an odd dimension."""
    return np.hsplit(
        np.pad(_l2_normalise(vectors), ((0, 0), (0, vectors.shape[1] % 2))).astype(
            np.float32
        ),
        2,
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, codes: int) -> np.ndarray:
    centroids = np.unique(points[:codes], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _centroid_distances(points, centroids).argmin(axis=1)
        counts = np.bincount(nearest)
        sums = np.column_stack(
            [np.bincount(nearest, coordinate) for coordinate in points.T]
        )
        centroids = (sums[counts > 0] / counts[counts > 0, None]).astype(np.float32)
    return centroids
