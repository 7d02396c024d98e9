"""Helpers for columns of text spans. Offsets are zero-based code points, end exclusive."""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, evidence: string>>"

# Evidence value for spans detected by a regex match alone.
PATTERN_EVIDENCE = "pattern"


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the order of ``kinds``, with unlisted kinds last."""

    def add_sort_key(span: Column) -> Column:
        kind_rank = F.nullif(
            F.array_position(F.lit(list(kinds)), span["kind"]), F.lit(0)
        )
        return F.struct(
            span["start"],
            F.coalesce(kind_rank, F.lit(len(kinds) + 1)),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redact_spans(
    text: Column, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each group of overlapping spans with one placeholder. Spans need not be sorted.

    Starts and ends are sorted independently, and text is retained wherever an end precedes the next
    start. These segments are sliced from UTF-32, which allows constant-time indexing, so runtime is
    linear regardless of the number of spans. Text without spans is returned unchanged.
    """

    def join_segments(segments: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.substr(segments["text"], 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.when(
                start <= end, F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")
            )

        return F.array_join(
            F.zip_with(segments["starts"], segments["ends"], extract_segment),
            placeholder,
        )

    valid_text = F.make_valid_utf8(text)
    retained_segments = F.struct(
        F.encode(valid_text, "UTF-32").alias("text"),
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("starts"),
        F.array_append(F.sort_array(spans["start"]), F.length(valid_text)).alias(
            "ends"
        ),
    )
    # Bind the struct to a lambda argument so the text is encoded once rather than per segment.
    return F.when(
        F.size(spans) > 0, F.transform(F.array(retained_segments), join_segments)[0]
    ).otherwise(text)
