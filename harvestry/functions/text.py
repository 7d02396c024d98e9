"""Expressions for decoding bytes and normalizing names for matching."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHARACTER = "�"

# No code point at or above this value decomposes to an ASCII letter or digit.
_END_OF_LATIN_LETTERS = 0x2200


def decode_line(raw: Column) -> Column:
    """Decode a line's bytes as UTF-8, replacing each invalid sequence with ``?``."""
    text = raw.cast("string")
    # Replacement characters already in the source must be preserved. Temporarily escape them
    # as line feeds, which can't occur within a line.
    escaped = F.replace(text, F.lit(REPLACEMENT_CHARACTER), F.lit("\n"))
    repaired = F.translate(
        F.make_valid_utf8(escaped),
        f"{REPLACEMENT_CHARACTER}\n",
        f"?{REPLACEMENT_CHARACTER}",
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def decode_latin_1_as_utf8(text: Column) -> Column:
    """Decode text read as Latin-1 as UTF-8, like ``decode_line`` but allowing line feeds."""
    parts = F.split(text, REPLACEMENT_CHARACTER.encode().decode("latin-1"))

    def decode_part(part: Column) -> Column:
        decoded = F.make_valid_utf8(F.encode(part, "iso-8859-1").cast("string"))
        return F.translate(decoded, REPLACEMENT_CHARACTER, "?")

    return F.array_join(F.transform(parts, decode_part), REPLACEMENT_CHARACTER)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each uppercase or accented letter to the lowercase ASCII letter in its NFD form."""
    accent_map = {}
    for character in map(chr, range(_END_OF_LATIN_LETTERS)):
        base = re.sub("[^a-z]", "", unicodedata.normalize("NFD", character).lower())
        if base and base != character:
            accent_map[character] = base
    return accent_map


def strip_accents(name: Column) -> Column:
    """Lowercase Latin letters and strip their accents, leaving other characters unchanged."""
    accent_map = _build_accent_map()
    return F.translate(name, "".join(accent_map), "".join(accent_map.values()))


def strip_qualifier(name: Column) -> Column:
    """Return the part of a name before the first comma or opening parenthesis."""
    return F.regexp_extract(name, "^[^,(]*", 0)


def folded(name: Column) -> Column:
    """Normalize a name by lowercasing, stripping accents and keeping only a-z and 0-9."""
    return F.regexp_replace(strip_accents(name), "[^a-z0-9]", "")
