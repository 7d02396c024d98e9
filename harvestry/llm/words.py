"""Vectorized tokenization and 64-bit fingerprinting of words and word n-grams.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from harvestry.llm.arrays import positions_in_lists

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at a time. Memory usage is about 30 times this size.
BATCH_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned integers. The hash is injective if either input is fixed."""
    mixed = first * _GAMMA + second + _GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts: concatenated bytes, word offsets and per-text word counts."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return one fingerprint per word, hashing it in 8-byte chunks."""
        n_chunks = (self.stops - self.starts + 7) >> 3
        offsets = np.repeat(self.starts, n_chunks) + 8 * positions_in_lists(n_chunks)
        n_remaining = (np.repeat(self.stops, n_chunks) - offsets).astype(np.uint64)
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[offsets]
        word_bytes = chunks << 8 * (8 - np.minimum(n_remaining, 8))
        return np.add.reduceat(
            combine_hashes(n_remaining, word_bytes), np.cumsum(n_chunks) - n_chunks
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, *, lower: bool = False
) -> TokenizedTexts:
    """Split texts into words. ``lower`` lowercases ASCII letters only."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b" ".join([b"", *encoded, b" " * 8])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
    counts = np.diff(np.searchsorted(bounds[::2], text_ends), prepend=0)
    return TokenizedTexts(data, bounds[::2], bounds[1::2], counts)


def hash_ngrams(
    tokens: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all n-grams within each text, and the n-gram count per text."""
    width = 1
    while width < n:
        step = min(width, n - width)
        tokens = combine_hashes(tokens[:-step], tokens[step:])
        width += step
    sizes = np.maximum(counts - n + 1, 0)
    return (
        tokens[
            np.repeat(np.cumsum(counts) - counts, sizes) + positions_in_lists(sizes)
        ],
        sizes,
    )
