"""Secret detection using regex patterns and structural validation of decoded candidates.

A base64 or hex string may be a checksum, an image or a key. It is reported as a key or token only
if the decoded bytes parse as one. The scan does not require a shuffle.
"""

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.key_formats import (
    detect_private_key_format,
    detect_signing_algorithm,
)
from harvestry.llm.spans import PATTERN_EVIDENCE, SPANS_SCHEMA, sort_spans

# Secret kind -> (regex, minimum length of its last capture group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Every kind of secret matches this pattern, so texts without a match can be skipped.
_PREFILTER_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_-]{24}"
)

# Encoded data may wrap over several lines, and the line breaks may be escaped, as in JSON.
_SEPARATOR_PATTERN = r"(?:\s|\\[nr])++"
_BASE64_BLOCK_RE = re.compile(
    rf"(?:\\[nr])?+([\w+/-]{{40,}}+(?:{_SEPARATOR_PATTERN}[\w+/]{{40,}}+)*+=*+)",
    re.ASCII,
)
_LAST_LINE_RE = re.compile(rf"{_SEPARATOR_PATTERN}[A-Za-z0-9+/]*+=*+", re.ASCII)
_LINE_RE = re.compile(r"(?:\\[nr])*+([\w+/=-]++)", re.ASCII)
_PEM_BLOCK_RE = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----([\w+/=\s\\]++)-----END \1-----", re.ASCII
)
_SIGNED_TOKEN_RE = re.compile(
    r"(?<![\w-])(e[wy][\w-]{10,}+)\.([\w-]*+)\.([\w-]{43,}+)", re.ASCII
)
_HEX_RE = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2})++)")

_SPAN_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "kind": pa.string(),
    "evidence": pa.string(),
}
Span = tuple[int, int, str, str]


def scan_secrets(
    docs: DataFrame, *, text_col: str = "text", output_col: str = "spans"
) -> DataFrame:
    """Scan each text in full and add a column of secret spans, sorted by position.

    Reports every leftmost non-overlapping match of ``SECRET_PATTERNS`` that meets the minimum
    length, plus each validated ``private_key`` or ``signed_token`` with its format or algorithm as
    ``evidence``. Spans of different kinds may overlap. Null or empty texts have no spans. All rows
    (including duplicates) and columns are preserved; an existing ``output_col`` is overwritten.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_secrets(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row_idx].as_py()
            spans[row_idx] = [
                *_find_pattern_matches(text),
                *_find_signed_tokens(text),
                *_find_private_keys(text),
            ]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    secret_spans = find_secrets(F.make_valid_utf8(text_col))
    return docs.withColumn(output_col, sort_spans(secret_spans, SECRET_PATTERNS))


def _find_pattern_matches(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield *match.span(), kind, PATTERN_EVIDENCE


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in _SIGNED_TOKEN_RE.finditer(text):
        if algorithm := detect_signing_algorithm(
            _decode_base64(match[1]), _decode_base64(match[3])
        ):
            yield *match.span(), "signed_token", algorithm


def _find_private_keys(text: str) -> Iterator[Span]:
    """Yield spans of private keys in PEM blocks and of unarmoured keys in the surrounding text."""
    prev_end = 0
    for match in _PEM_BLOCK_RE.finditer(text):
        if key_format := _detect_encoded_key_format(match[2]):
            yield from _find_unarmoured_keys(text, prev_end, match.start())
            yield *match.span(), "private_key", key_format
            prev_end = match.end()
    yield from _find_unarmoured_keys(text, prev_end, len(text))


def _find_unarmoured_keys(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield spans of private keys that have no PEM header or footer.

    Each encoded block is tried as is, then with its short trailing line, then line by line.
    """
    for block in _BASE64_BLOCK_RE.finditer(text, start, end):
        block_start, block_end = block.span(1)
        last_line = _LAST_LINE_RE.match(text, block_end, end)
        line_spans = [
            line.span(1) for line in _LINE_RE.finditer(text, block_start, block_end)
        ]
        for candidates in (
            [(block_start, block_end)],
            [(block_start, (last_line or block).end())],
            line_spans,
        ):
            formats = [
                (span, _detect_encoded_key_format(text[slice(*span)]))
                for span in candidates
            ]
            if key_spans := [
                (*span, "private_key", key_format)
                for span, key_format in formats
                if key_format
            ]:
                yield from key_spans
                break


def _detect_encoded_key_format(encoded: str) -> str | None:
    """Return the format of a hex- or base64-encoded key or re-encoded PEM file, or None."""
    payload = re.sub(_SEPARATOR_PATTERN, "", encoded)
    hex_match = _HEX_RE.fullmatch(payload)
    data = bytes.fromhex(hex_match[1]) if hex_match else _decode_base64(payload)
    nested_formats = (
        _detect_encoded_key_format(match[2])
        for match in _PEM_BLOCK_RE.finditer(data.decode("latin-1"))
    )
    return detect_private_key_format(data) or next(filter(None, nested_formats), None)


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes on failure."""
    try:
        return base64.urlsafe_b64decode(encoded + "==")
    except ValueError:
        return b""
