"""Shuffle-free byte-level BPE encoding and decoding using speculative tokenisation.

Texts are pre-tokenised into words. Words missing from the task's cache are tokenised by greedy
longest match, and all adjacent token pairs are validated in one batch. Only words with an invalid
pair fall back to exact BPE merging.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from harvestry.llm.arrays import (
    to_list_array,
    bounded_slices,
    list_sizes,
    parent_indices,
    text_slices,
)
from harvestry.llm.bpe_vocabulary import Vocabulary

# Byte-level BPE pre-tokenisation: contractions, letters, numbers, other symbols and whitespace.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SLICE_BYTES = 2 << 20
_WORD_CACHE_SIZE = 400_000


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add each text's untruncated token ids as an array, or little-endian int32s if ``packed``.

    The ids match the tokenizers library: special tokens are never added, but those that appear
    literally in the text are encoded. Null or empty text yields no tokens, and invalid UTF-8 is
    replaced with U+FFFD. All rows (including duplicates) and columns are preserved, except that an
    existing ``output_col`` is overwritten.
    """
    pre_tokenizer = _PreTokenizer(vocabulary.specials, _get_unsupported_alphanumerics())

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in _encode_batches(batches, vocabulary, pre_tokenizer):
            yield (
                pa.array(encoded, pa.binary()) if packed else _unpack_token_ids(encoded)
            )

    return df.withColumn(output_col, encode_udf(F.make_valid_utf8(text_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids (array or packed) into a text column, keeping special tokens.

    Nulls and out-of-vocabulary ids decode to an empty string, and invalid UTF-8 is replaced with
    U+FFFD. All rows and columns are preserved, except that an existing ``output_col`` is
    overwritten.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())
    is_packed = df.select(ids_col).dtypes[0][1] == "binary"

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if is_packed:
                for chunk in text_slices(batch, _SLICE_BYTES):
                    yield _decode_token_ids(
                        _unpack_token_ids(batch[chunk].fill_null(b"").to_pylist()),
                        tokens,
                    )
            else:
                for chunk in bounded_slices(4 * list_sizes(batch), _SLICE_BYTES):
                    yield _decode_token_ids(batch[chunk], tokens)

    return df.withColumn(output_col, decode_udf(ids_col))


def encode_and_decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` columns, equivalent to ``encode`` followed by ``decode``.

    Both steps run in a single Python worker to avoid the memory overhead of a second one.
    """
    pre_tokenizer = _PreTokenizer(vocabulary.specials, _get_unsupported_alphanumerics())

    @F.arrow_udf(f"token_ids {'binary' if packed else 'array<int>'}, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens, pa.binary())
        for encoded in _encode_batches(batches, vocabulary, pre_tokenizer):
            ids = _unpack_token_ids(encoded)
            fields = [
                pa.array(encoded, pa.binary()) if packed else ids,
                _decode_token_ids(ids, tokens),
            ]
            yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    result = round_trip_udf(F.make_valid_utf8(text_col))
    return df.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


class _PreTokenizer:
    """Splits text into special tokens and words."""

    def __init__(self, specials: Iterable[str], unsupported_chars: frozenset[str]):
        specials = sorted(specials, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        )
        self._words = regex.compile(_PRETOKENIZE_PATTERN)
        self._too_new = unsupported_chars
        self._as_signs = dict.fromkeys(map(ord, unsupported_chars), "!")

    def words(self, text: str) -> list[str]:
        words = []
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                words.append(part)
            elif part.isascii() or self._too_new.isdisjoint(part):
                words += self._words.findall(part)
            else:
                sizes = map(len, self._words.findall(part.translate(self._as_signs)))
                words += (
                    part[start:end]
                    for start, end in pairwise(accumulate(sizes, initial=0))
                )
        return words


@cache
def _get_unsupported_alphanumerics() -> frozenset[str]:
    """Return alphanumerics from newer Unicode versions that ``tokenizers`` treats as symbols."""
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return frozenset(
        char
        for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"))
        for char in regex.findall(pattern, unassigned)
        if len(pre_tokenize(prefix + char)) > 1
    )


def _encode_batches(
    batches: Iterable[pa.Array], vocabulary: Vocabulary, pre_tokenizer: _PreTokenizer
) -> Iterator[list[bytes]]:
    """Yield the packed token ids of each text, one chunk of a batch at a time."""
    specials = {
        text: idx.to_bytes(4, "little") for text, idx in vocabulary.specials.items()
    }
    word_cache = dict(specials)
    for texts in batches:
        for chunk in text_slices(texts, _SLICE_BYTES):
            if len(word_cache) > _WORD_CACHE_SIZE:
                word_cache = dict(specials)
            word_lists = [
                pre_tokenizer.words(text or "") for text in texts[chunk].to_pylist()
            ]
            misses = list(set(chain.from_iterable(word_lists)).difference(word_cache))
            word_cache.update(
                zip(misses, vocabulary.encode_words([w.encode() for w in misses]))
            )
            yield [b"".join(map(word_cache.__getitem__, words)) for words in word_lists]


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    sizes = np.array([len(ids) // 4 for ids in packed], np.int64)
    buffer = b"".join(ids[: 4 * size] for ids, size in zip(packed, sizes))
    return to_list_array(np.frombuffer(buffer, "<i4"), sizes)


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(tokens))
    sizes = np.bincount(
        parent_indices(list_sizes(id_lists))[in_vocab], minlength=len(id_lists)
    )
    text_bytes = pc.binary_join(to_list_array(tokens.take(ids[in_vocab]), sizes), b"")
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )
