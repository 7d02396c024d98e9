"""Dense clusters of vectors, close enough to one axis that all pairs are near duplicates.

Two vectors within half the threshold angle of an axis are within the full angle of each other,
so their matches can be counted without pairwise comparison.
"""

import math

import numpy as np

from harvestry.llm.vectors import l2_normalize_rows

# Maximum number of sample vectors to examine, and the minimum cluster size within that sample.
_VECTORS_EXAMINED, _SMALLEST_CROWD = 4000, 10
_ROUNDING_MARGIN = 1e-12


class ConeIndex:
    """An index of cones around the dense clusters found in a random sample of unit vectors."""

    def __init__(self, sample: np.ndarray, threshold: float):
        sample = sample[:_VECTORS_EXAMINED].astype(np.float32)
        adjacency = np.vstack(
            [chunk @ sample.T >= threshold for chunk in np.array_split(sample, 16)]
        )
        axes, neighbour_counts = [], adjacency.sum(axis=1)
        while neighbour_counts.max() >= _SMALLEST_CROWD:
            cluster = np.flatnonzero(adjacency[neighbour_counts.argmax()])
            axes.append(sample[cluster].mean(axis=0))
            neighbour_counts -= adjacency[:, cluster].sum(axis=1)
            adjacency[:, cluster] = False
        self._axes = l2_normalize_rows(np.reshape(axes, (-1, sample.shape[1])))
        self._rim = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based id of the first cone containing each unit vector, or 0 if none."""
        in_cone = unit_vectors @ self._axes.T >= self._rim
        return np.pad(in_cone, ((0, 0), (1, 0))).argmax(axis=1)
