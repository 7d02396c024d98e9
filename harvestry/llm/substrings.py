"""Exact substring deduplication using a compacted de Bruijn graph.

Each window of k words (a k-mer) is an edge from its first k - 1 words to its last k - 1. Only
repeated edges are kept. An edge is identified by its source, the position of its first occurrence,
and coloured by the relative positions of its other occurrences. Consecutive edges of the same
colour always occur together, with no branches in between, so joins compact them into paths. The
words at every occurrence of a path are compared before anything is removed.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.arrays import (
    to_list_array,
    flatten_lists,
    parent_indices,
    positions_in_lists,
    find_runs,
    text_slices,
)
from harvestry.llm.counting import batch_count
from harvestry.llm.tables import select_texts_by_id, materialize
from harvestry.llm.words import BATCH_BYTES, combine_hashes, hash_ngrams, split_words

# An edge with more repeats than this is split into parallel edges, each with its own colour.
_REPEATS_PER_EDGE = 256

_KMER_BATCH_SCHEMA = (
    "bucket long, kmers array<long>, doc_ids array<long>, starts array<int>"
)
_EDGES_SCHEMA = "node int, colour long, source_id long, repeats array<struct<doc_id: long, shift: int>>"
_CLEANED_SCHEMA = """doc_id long, n_words long, n_removed long, text string,
    removed array<struct<start: int, end: int>>"""


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    fingerprint_bits: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Duplicates are detected on the
    original input, so the first occurrence of a passage is kept. Windows are grouped by fingerprint
    and hash collisions are resolved afterwards, so ``fingerprint_bits`` only affects performance.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words, joined by single
    spaces) and ``removed`` (ranges of word positions, end exclusive). Null or blank texts become
    empty strings, texts shorter than a window keep all their words, and long texts are searched in
    full. Rows with a null id are dropped, and the maximum text is kept for duplicate ids. Other
    columns are ignored, and empty input produces an empty result.
    """
    if window < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "the window must be positive, and a fingerprint has 1 to 64 bits"
        )
    texts = select_texts_by_id(docs, id_col, text_col)
    edges = materialize(
        find_repeated_edges(texts, window, fingerprint_bits), "repeated-edges"
    )
    paths = materialize(compact_paths(edges), "paths")
    path_spans = materialize(
        _add_span_digests(_expand_paths_to_spans(paths, window), texts), "walks"
    )

    # A path is valid if all its occurrences have the same digest; otherwise fingerprints collided.
    digest_counts = (
        path_spans.select("path", "words").distinct().groupBy("path").count()
    )
    invalid_paths = materialize(
        digest_counts.filter("count > 1").select("path"), "refuted-paths"
    )
    repeats = path_spans.filter("is_repeat")
    if not invalid_paths.isEmpty():
        rechecked_repeats = _find_repeated_windows(
            path_spans.join(invalid_paths, "path", "left_semi"), texts, window
        )
        repeats = repeats.join(invalid_paths, "path", "left_anti").unionByName(
            rechecked_repeats, True
        )

    spans = repeats.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, _CLEANED_SCHEMA
    )


def find_repeated_edges(
    texts: DataFrame, window: int, fingerprint_bits: int = 64
) -> DataFrame:
    """Return each repeated edge with its start ``node`` in the source, its colour and repeats."""
    partition_kmers = partial(
        _partition_kmers,
        window=window,
        bits=fingerprint_bits,
        n_buckets=batch_count(texts),
    )
    # Sort so that a retried task produces the same batches.
    kmer_batches = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_kmers, _KMER_BATCH_SCHEMA
    )
    return kmer_batches.groupBy("bucket").applyInArrow(_colour_edges, _EDGES_SCHEMA)


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return maximal non-branching paths, from ``first_node`` to ``last_node`` in their source."""
    join_keys = ["node", "colour", "source_id"]
    target_nodes = edges.select(*join_keys).withColumns(
        {"node": F.col("node") + 1, "entered": F.lit(True)}
    )
    # Nodes with incoming and outgoing edges of the same colour are interior; others are endpoints.
    endpoints = edges.join(target_nodes, join_keys, "full").filter(
        "repeats IS NULL OR entered IS NULL"
    )
    next_endpoint = F.lead("node").over(
        Window.partitionBy("colour", "source_id").orderBy("node")
    )
    paths = endpoints.withColumn("last_node", next_endpoint).filter("entered IS NULL")
    return paths.withColumnRenamed("node", "first_node").drop("entered")


def _expand_paths_to_spans(paths: DataFrame, window: int) -> DataFrame:
    """Return one word span per occurrence of each path, including the source occurrence."""
    source = F.struct(F.col("source_id").alias("doc_id"), F.lit(0).alias("shift"))
    occurrences = paths.select("*", F.inline(F.array_append("repeats", source)))
    return occurrences.select(
        "doc_id",
        (F.col("first_node") + F.col("shift")).alias("start"),
        (F.col("last_node") + F.col("shift") + (window - 1)).alias("end"),
        F.struct("colour", "source_id", "first_node").alias("path"),
        ((F.col("doc_id") != F.col("source_id")) | (F.col("shift") != 0)).alias(
            "is_repeat"
        ),
    )


def _add_span_digests(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``words``, a 128-bit cryptographic digest of each span, shuffling each text only once."""

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], BATCH_BYTES):
                flat_spans = batch["spans"][chunk].flatten()
                starts = flat_spans.field("start").to_pylist()
                ends = flat_spans.field("end").to_pylist()
                digests = []
                for words, doc_spans in zip(
                    _words(batch["text"][chunk]), batch["spans"][chunk]
                ):
                    for i in range(len(digests), len(digests) + len(doc_spans)):
                        passage = b" ".join(words[starts[i] : ends[i]])
                        digests.append(
                            hashlib.blake2b(passage, digest_size=16).digest()
                        )
                span_batch = pa.RecordBatch.from_struct_array(flat_spans)
                yield span_batch.append_column("words", pa.array(digests, pa.binary()))

    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("spans")
    )
    schema = spans.withColumn("words", F.lit(None).cast("binary")).schema
    return texts.join(spans_by_doc, "doc_id").mapInArrow(compute_digests, schema)


def _find_repeated_windows(
    path_spans: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Find duplicate windows on invalid paths by comparing the digest of each window's words.

    If a hash collision separates a window from its first occurrence, both lie on an invalid path.
    """
    start = F.explode(F.sequence("start", F.col("end") - window)).alias("start")
    windows = (
        path_spans.select("doc_id", start)
        .distinct()
        .withColumn("end", F.col("start") + window)
    )
    windows = materialize(_add_span_digests(windows, texts), "doubted-windows")
    position = F.struct("doc_id", "start")
    sources = materialize(
        windows.groupBy("words").agg(F.min(position).alias("source")), "sources"
    )
    return (
        windows.join(sources, "words")
        .filter(position != F.col("source"))
        .drop("source")
    )


def _partition_kmers(
    batches: Iterable[pa.RecordBatch], window: int, bits: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Assign the first occurrence of each k-mer in a text chunk to the k-mer's hash bucket.

    All occurrences of k-mers that repeat within the chunk also go to a chunk-local bucket. This
    limits skew: even the most frequent k-mer adds only one entry per chunk to a shared bucket.
    """
    for batch in batches:
        for chunk in text_slices(batch["text"], BATCH_BYTES):
            doc_ids = batch["doc_id"][chunk].to_numpy()
            words = split_words(batch["text"][chunk])
            kmers, sizes = hash_ngrams(words.fingerprints(), words.counts, window)
            kmers = kmers >> (64 - bits)
            kmer_order = np.argsort(kmers, kind="stable")
            run_starts, run_lengths = find_runs(kmers[kmer_order])

            # Preserve text order within each bucket so that positions compress well.
            is_first, is_repeated = np.zeros((2, len(kmers)), bool)
            is_first[kmer_order[run_starts]] = True
            is_repeated[kmer_order] = np.repeat(run_lengths > 1, run_lengths)
            shared_buckets = (kmers[is_first] % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            bucket_order = np.argsort(shared_buckets, kind="stable")
            local_bucket = np.int64(doc_ids[0]) | np.iinfo(np.int64).min
            buckets = np.append(
                shared_buckets[bucket_order], np.full(is_repeated.sum(), local_bucket)
            )
            output_idx = np.append(
                np.flatnonzero(is_first)[bucket_order], np.flatnonzero(is_repeated)
            )

            bucket_starts, bucket_sizes = find_runs(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_starts],
                    "kmers": to_list_array(
                        kmers[output_idx].view(np.int64), bucket_sizes
                    ),
                    "doc_ids": to_list_array(
                        np.repeat(doc_ids, sizes)[output_idx], bucket_sizes
                    ),
                    "starts": to_list_array(
                        positions_in_lists(sizes).astype(np.int32)[output_idx],
                        bucket_sizes,
                    ),
                }
            )


def _colour_edges(parcels: pa.Table) -> pa.Table:
    kmers = flatten_lists(parcels["kmers"])
    order = np.argsort(kmers)
    _, sizes = find_runs(kmers[order])
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    doc_id = flatten_lists(parcels["doc_ids"])[order]
    start = flatten_lists(parcels["starts"])[order]
    order = np.lexsort((start, doc_id, parent_indices(sizes)))
    doc_id = doc_id[order]
    start = start[order]
    rank = positions_in_lists(sizes)

    repeat_idx = np.flatnonzero(rank > 0)
    source_idx = repeat_idx - rank[repeat_idx]
    repeats = {
        "doc_id": doc_id[repeat_idx],
        "shift": start[repeat_idx] - start[source_idx],
    }
    doc_hashes = combine_hashes(repeats["doc_id"].view(np.uint64), 0)
    position_hashes = combine_hashes(doc_hashes, repeats["shift"].astype(np.uint64))
    edge_starts, n_repeats = find_runs(
        source_idx, (rank[repeat_idx] - 1) // _REPEATS_PER_EDGE
    )
    return pa.table(
        {
            "node": start[source_idx[edge_starts]],
            "colour": np.add.reduceat(position_hashes, edge_starts).view(np.int64),
            "source_id": doc_id[source_idx[edge_starts]],
            "repeats": to_list_array(
                pa.record_batch(repeats).to_struct_array(), n_repeats
            ),
        }
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        for chunk in text_slices(batch["text"], BATCH_BYTES):
            cleaned = map(
                _remove_word_spans,
                _words(batch["text"][chunk]),
                batch["spans"][chunk].to_pylist(),
            )
            n_words, n_removed, text, removed = zip(*cleaned)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "text": pa.array(text, pa.binary()).view(pa.string()),
                    "removed": pa.array(removed, ranges_type),
                }
            )


def _remove_word_spans(words: list[bytes], spans: list[list[int]] | None) -> tuple:
    kept_words, merged_spans, prev_end = [], [], 0
    for start, end in sorted(spans or ()):
        kept_words += words[prev_end:start]
        if merged_spans and start <= prev_end:
            start, _ = merged_spans.pop()
        prev_end = max(prev_end, end)
        merged_spans.append((start, prev_end))
    kept_words += words[prev_end:]
    return len(words), len(words) - len(kept_words), b" ".join(kept_words), merged_spans


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    return ((text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist())
