"""Binary vector codes learned by iterative quantisation (ITQ) and banded into hash table keys."""

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 30
_MIN_CODE_BITS = 128
# Key length scales with the dataset size so that a bucket holds about this many unrelated vectors.
_BUCKET_SIZE = 32
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class BinaryCodeIndex:
    """Hash index whose binary codes are the signs of ``(vector - centre) @ projection``.

    Table t is keyed by the t-th band of ``key_bits`` bits of a code. Two vectors are a candidate
    pair if they share a key and the Hamming distance of their full codes is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector."""
        return (unit_vectors - self.centre) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return the bucket key of each code in each hash table."""
        bands = bits[:, : self.tables * self.key_bits]
        bands = bands.reshape(len(bits), self.tables, self.key_bits)
        return bands @ (1 << np.arange(self.key_bits))


def learn_index(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float, seed: int
) -> BinaryCodeIndex:
    """Learn binary codes from a sample of unit vectors and size the hash tables empirically.

    Recall is measured on trial pairs whose cosine similarity is exactly ``threshold``, the worst
    case for a match. The index uses the fewest tables that reach ``recall``, falling back to
    shorter keys if necessary.
    """
    rng = np.random.default_rng(seed)
    max_key_bits = max(1, round(math.log2(n_vectors / _BUCKET_SIZE)))
    # Allocate twice the bits that random-hyperplane LSH would need, to allow for skewed data.
    p_collision = (1 - math.acos(threshold) / math.pi) ** max_key_bits
    n_bits = max(
        _MIN_CODE_BITS,
        2 * max_key_bits * math.ceil(-math.log(1 - recall) / p_collision),
    )

    centre = sample.mean(axis=0)
    centred = sample - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_BITS_PER_ROTATION:]
    n_rotations = math.ceil(n_bits / axes.shape[1])
    projection = np.hstack(
        [axes @ learn_rotation(centred @ axes, rng) for _ in range(n_rotations)]
    )

    anchors, neighbours = _sample_pairs_at_cosine(threshold, sample, rng)
    bit_diffs = ((anchors - centre) @ projection > 0) != (
        (neighbours - centre) @ projection > 0
    )
    for key_bits in range(max_key_bits, 0, -1):
        matched = np.zeros(len(bit_diffs), bool)
        for n_tables in range(1, n_bits // key_bits + 1):
            matched |= ~bit_diffs[
                :, (n_tables - 1) * key_bits : n_tables * key_bits
            ].any(axis=1)
            if matched.mean() >= recall:
                code_bits = max(_MIN_CODE_BITS, n_tables * key_bits)
                radius = int(bit_diffs[:, :code_bits].sum(axis=1).max())
                return BinaryCodeIndex(
                    centre, projection[:, :code_bits], key_bits, n_tables, radius
                )
    # No configuration reached the target recall, so put all vectors in a single bucket.
    return BinaryCodeIndex(centre, projection[:, :_MIN_CODE_BITS], 0, 1, _MIN_CODE_BITS)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation that reduces the binary quantisation error of centred points.

    Starting from a random rotation, alternate between assigning each point to its nearest
    hypercube vertex and solving the orthogonal Procrustes problem for those vertices. This
    balances the variance across the bits.
    """
    points = points.astype(np.float32)
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2, np.float32)).Q
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
):
    """Generate vector pairs with the given cosine similarity.

    Each sampled vector is rotated towards another, so perturbations follow the data distribution.
    """
    anchors, targets = rng.choice(sample, (2, _TRIAL_PAIRS))
    orthogonal = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-300)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
