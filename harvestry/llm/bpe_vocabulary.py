"""An array-backed byte-level BPE vocabulary with a speculate, verify and repair encoder.

A token sequence is the BPE encoding of its bytes if and only if BPE would leave each adjacent pair
unchanged. A cheap greedy encoding can therefore be verified pairwise, thousands of words at a time.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd

from harvestry.llm.arrays import parent_indices, positions_in_lists

# Tokenizer files map these bytes to the same code point, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Longer words are matched in parallel chunks; chunk boundaries are verified like any token pair.
_CHUNK_BYTES = 256
# Vectorized merging rescans a word for each merge, so longer words are merged individually.
_SHORT_WORD_BYTES = 64


class Vocabulary:
    """The ``tokens`` (bytes by id), ``specials`` (ids by text) and merges of a tokenizer."""

    def __init__(
        self, tokens: list[bytes], merges: list[tuple[int, int, int]], specials: dict
    ):
        """Build the lookup tables. ``merges`` holds (left, right, merged) ids in rank order."""
        self.tokens, self.specials = tokens, specials
        byte_to_id = {token[0]: i for i, token in enumerate(tokens) if len(token) == 1}
        self._byte_ids = [byte_to_id[byte] for byte in range(256)]
        self._merges = {
            (a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merges)
        }

        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self._rank, self._left, self._right = np.full((3, len(tokens)), -1)
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        self._pairs = pd.Index(left * len(tokens) + right)
        self._made = merged
        in_order = np.maximum(self._rank[left], self._rank[right]) < ranks
        if not (in_order & (self._rank[merged] == ranks)).all():
            raise ValueError(
                "each token must come from one merge, of tokens made before it"
            )

        # Greedy matching may only propose tokens that are the BPE encoding of their own bytes.
        is_valid = np.zeros(len(tokens), bool)
        is_valid[self._byte_ids] = True
        for (a, b, token), is_compatible in zip(
            merges, self.compatible(left, right, before=ranks)
        ):
            is_valid[token] = is_compatible and is_valid[a] and is_valid[b]
        self._trie, self._node_token = _trie(
            {tokens[i]: i for i in np.flatnonzero(is_valid)}
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE file in the ``tokenizers`` format, rejecting other types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        variants = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        match_options = "single_word", "lstrip", "rstrip"
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(name) for name in variants)
            or any(token.get(name) for token in added_tokens for name in match_options)
        ):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        to_latin_1 = dict(enumerate(non_printable, 256))
        ids = model["vocab"]
        specials = {token["content"]: token["id"] for token in added_tokens}
        tokens = [b""] * (max([*ids.values(), *specials.values()]) + 1)
        for text, i in (ids | specials).items():
            special = text in specials
            tokens[i] = (
                text.encode()
                if special
                else text.translate(to_latin_1).encode("latin-1")
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], specials)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids, packed as little-endian 32-bit integers."""
        tokens, word_idx = self.longest_matches(words)
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed = np.unique(
            word_idx[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        )
        encoded = _pack_token_ids(tokens, word_idx, len(words))
        is_short = np.array(
            [len(words[i]) <= _SHORT_WORD_BYTES for i in failed.tolist()], bool
        )
        short_words = [words[i] for i in failed[is_short].tolist()]
        encoded[failed[is_short]] = _pack_token_ids(
            *self.merge_side_by_side(short_words), len(short_words)
        )
        for i in failed[~is_short].tolist():
            encoded[i] = np.array(self.merge_exactly(words[i]), "<u4").tobytes()
        return encoded.tolist()

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize speculatively by greedy longest match. Return token ids and word indices."""
        sizes = np.array([len(word) for word in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        is_boundary = np.append(positions_in_lists(sizes) % _CHUNK_BYTES == 0, True)
        token_ids, token_ends = np.full((2, len(data)), -1)
        starts = np.flatnonzero(is_boundary[:-1])
        while len(starts):
            start = starts
            pos = starts
            node = np.zeros(len(starts), np.int64)
            while len(pos):
                node = self._trie.get_indexer(node * 256 + data[pos]) + 1
                pos = pos + 1
                matched = self._node_token[node] >= 0
                token_ids[start[matched]] = self._node_token[node[matched]]
                token_ends[start[matched]] = pos[matched]
                active = (node > 0) & ~is_boundary[pos]
                start = start[active]
                pos = pos[active]
                node = node[active]
            starts = token_ends[starts][~is_boundary[token_ends[starts]]]
        return token_ids[token_ids >= 0], parent_indices(sizes)[token_ids >= 0]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Check, for each token pair, that no merge crosses the boundary between the two tokens.

        The tokens' merges are undone in reverse rank order. At each step, the subtokens at the
        boundary must have no merge that takes priority over the one just undone. If ``before`` is
        given, a merge of the pair itself only counts when its rank is below that value.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), len(self._pairs)) if before is None else before
        while len(pair_idx):
            boundary_rank = self._pairs.get_indexer(left * len(self.tokens) + right)
            is_compatible[pair_idx] = (boundary_rank < 0) | (
                boundary_rank >= rank_limit
            )
            active = is_compatible[pair_idx] & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            undo_left = self._rank[left] > self._rank[right]
            # Merges of equal rank are applied left to right.
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge_side_by_side(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words with exact, vectorized BPE. Return token ids and word indices.

        Words with the same token count form the rows of a matrix. Each row applies its lowest-rank
        merge and moves to the matrix one token narrower, or is emitted if no merge applies.
        """
        sizes = np.array([len(word) for word in words], np.int64)
        byte_ids = np.take(self._byte_ids, np.frombuffer(b"".join(words), np.uint8))
        starts = np.cumsum(sizes) - sizes
        token_ids = np.full(len(byte_ids), -1)
        rows = np.zeros((0, sizes.max(initial=0)), np.int64)
        offsets = starts[:0]
        for width in range(rows.shape[1], 0, -1):
            columns = np.arange(width)
            new_offsets = starts[sizes == width]
            rows = np.vstack([rows, byte_ids[new_offsets[:, None] + columns]])
            offsets = np.append(offsets, new_offsets)
            pairs = rows[:, :-1] * len(self.tokens) + rows[:, 1:]
            ranks = np.full(rows.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # View as unsigned so that -1 (no merge for this pair) ranks last.
            is_best = ranks.view(np.uint64).argmin(axis=1, keepdims=True) == columns
            active = ranks[is_best] >= 0
            token_ids[offsets[~active, None] + columns] = rows[~active]
            rows = rows[active]
            offsets = offsets[active]
            ranks = ranks[active]
            is_best = is_best[active]
            rows[is_best] = self._made[ranks[is_best]]
            rows = rows[~np.roll(is_best, 1, axis=1)].reshape(len(rows), width - 1)
        return token_ids[token_ids >= 0], parent_indices(sizes)[token_ids >= 0]

    def merge_exactly(self, word: bytes) -> list[int]:
        """Encode one word by repeatedly applying the lowest-rank merge, in O(n log n) time."""
        tokens = [None, *map(self._byte_ids.__getitem__, word), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        merges = map(self._merges.get, zip(tokens, tokens[1:]))
        heap = sorted((merge, pos) for pos, merge in enumerate(merges) if merge)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if self._merges.get((tokens[pos], tokens[right_pos])) is merge:
                tokens[pos], tokens[right_pos] = merge[1], None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for pair_pos in (prev_pos[pos], pos):
                    if merge := self._merges.get(
                        (tokens[pair_pos], tokens[next_pos[pair_pos]])
                    ):
                        heapq.heappush(heap, (merge, pair_pos))
        return [token for token in tokens if token is not None]


def _pack_token_ids(
    tokens: np.ndarray, word_idx: np.ndarray, n_words: int
) -> np.ndarray:
    """Pack token ids into one byte string per word."""
    packed = tokens.astype("<u4").tobytes()
    ends = (4 * np.cumsum(np.bincount(word_idx, minlength=n_words))).tolist()
    return np.array([packed[start:end] for start, end in zip([0, *ends], ends)], object)


def _trie(token_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie of the tokens.

    Returns the incoming edge (``parent * 256 + byte``) of each node from 1 onwards, and each
    node's token id, or -1 if it has none.
    """
    prefixes = sorted(
        {token[:end] for token in token_to_id for end in range(len(token) + 1)}
    )
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    edges = [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
    return pd.Index(edges), np.array(
        [token_to_id.get(prefix, -1) for prefix in prefixes]
    )
