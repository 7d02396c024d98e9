"""Select documents that resemble high-quality examples using importance resampling.

Two bag-of-n-grams models are fitted over the same hash buckets: the target model on the positive
examples and the raw model on the whole corpus. A document's importance weight is its likelihood
ratio. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, each in proportion to its weight.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.arrays import parent_indices, positions_in_lists, text_slices
from harvestry.llm.tables import (
    bounded_sample,
    select_texts_by_id,
    deduplicate_by_key,
    materialize,
    with_running_totals,
)
from harvestry.llm.words import (
    BATCH_BYTES,
    TokenizedTexts,
    combine_hashes,
    hash_ngrams,
    split_words,
)

# Added to each bucket's count in both models to smooth the ratio towards 1.
_PSEUDO_COUNT = 5
# Cost of dropping a good document relative to keeping a bad one, used to calibrate the sample size.
_FALSE_NEGATIVE_COST = 5

# Character class of each byte: lowercase or non-ASCII, uppercase, digit, or else the byte itself.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int | None = None,
    buckets: int = 1 << 18,
    example_words: int = 128,
    max_labels: int = 200_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Sample ``k`` documents, favouring those similar to the ones labelled 1 in ``labels``.

    The features are unigrams and bigrams of words and of word shapes. Each log weight is normalised
    to a length of ``example_words`` words to avoid length bias. At most ``max_labels`` labels,
    sampled by hash, are used. ``k`` defaults to the number of documents above the weight threshold
    that best separates the positive and negative labels.

    Returns ``doc_id``, ``n_words``, ``log_weight``, ``draw_rank`` (1-based) and ``keep``. Null or
    blank texts have a null weight and rank and are never kept; long texts are not truncated. Null
    labels are ignored. With no positive labels all weights are equal, and with no negative labels
    the default sample is every non-blank document. Noise is derived from the id and seed, so
    results are deterministic and duplicate texts are sampled independently; ties go to the smaller
    id. Rows with a null id are dropped, and duplicate ids keep the greatest text or label. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_texts_by_id(docs, id_col, text_col)
    is_good = (F.col(label_col).cast("int") == 1).alias("is_good")
    labels = labels.select(F.col(id_col).cast("long").alias("doc_id"), is_good).dropna()
    labels = bounded_sample(
        deduplicate_by_key(labels, "doc_id", "is_good"), "doc_id", max_labels
    )
    labelled = texts.join(F.broadcast(materialize(labels, "labels")), "doc_id", "left")

    compute_weights = partial(
        _compute_importance_weights,
        ratios=_compute_log_ratios(labelled, buckets),
        example_words=example_words,
    )
    schema = "doc_id long, is_good boolean, n_words long, log_weight double"
    weights = materialize(
        labelled.mapInArrow(compute_weights, schema), "importance-weights"
    )
    if k is None:
        k = weights.where(F.col("log_weight") > _find_weight_threshold(weights)).count()

    noisy_log_weight = F.col("log_weight") + _gumbel_noise(
        F.xxhash64("doc_id", F.lit(seed))
    )
    sort_keys = [noisy_log_weight.desc_nulls_last(), "doc_id"]
    ranked = with_running_totals(weights, sort_keys, draw_rank=F.lit(1).cast("long"))
    rank = F.when(F.col("n_words") > 0, F.col("draw_rank"))
    is_selected = F.coalesce(rank <= k, F.lit(False)).alias("keep")
    return ranked.select(
        "doc_id", "n_words", "log_weight", rank.alias("draw_rank"), is_selected
    )


def _gumbel_noise(random_bits: Column) -> Column:
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def _extract_hashed_features(
    words: TokenizedTexts, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and document index of every occurrence, for each n-gram feature type.

    A word's shape encodes the classes of its first and last bytes, and whether it ends a trigram
    seen earlier in the same text. Shapes let a few examples generalise to any vocabulary.
    """
    tokens = words.fingerprints()
    doc_indices = parent_indices(words.counts)
    trigram_hashes = doc_indices.astype(np.uint64)
    for lag in range(3):
        trigram_hashes = combine_hashes(trigram_hashes, np.roll(tokens, lag))
    is_repeat = pd.Series(trigram_hashes).duplicated().to_numpy() & (
        positions_in_lists(words.counts) >= 2
    )
    first_class = _BYTE_CLASS[words.data[words.starts]]
    last_class = _BYTE_CLASS[words.data[words.stops - 1]]
    shapes = combine_hashes(first_class << 8 | last_class, is_repeat)
    for sequence in (tokens, shapes):
        for n in (1, 2):
            ngrams, ngrams_per_doc = hash_ngrams(sequence, words.counts, n)
            yield (ngrams % buckets).view(np.int64), parent_indices(ngrams_per_doc)


def _compute_log_ratios(labelled: DataFrame, buckets: int) -> np.ndarray:
    """Return the log ratio of target model to raw model probability for each bucket."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, buckets), np.int64)
        for batch in batches:
            is_good = batch["is_good"].fill_null(False).to_numpy(zero_copy_only=False)
            for row_slice in text_slices(batch["text"], BATCH_BYTES):
                for bucket_ids, doc_indices in _extract_hashed_features(
                    split_words(batch["text"][row_slice]), buckets
                ):
                    raw += np.bincount(bucket_ids, minlength=buckets)
                    target += np.bincount(
                        bucket_ids[is_good[row_slice][doc_indices]], minlength=buckets
                    )
        used_buckets = np.flatnonzero(raw)
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "raw": raw[used_buckets],
                "target": target[used_buckets],
            }
        )

    counts = labelled.mapInArrow(count_features, "bucket long, raw long, target long")
    counts = counts.groupBy("bucket").sum("raw", "target").toArrow().sort_by("bucket")
    used_buckets, raw, target = (column.to_numpy() for column in counts.columns)
    ratios = np.zeros(buckets)
    if target.any():
        raw_probs = raw / raw.sum()
        lift = (target + _PSEUDO_COUNT) / (raw_probs * target.sum() + _PSEUDO_COUNT)
        ratios[used_buckets] = np.log(lift / (lift * raw_probs).sum())
    return ratios


def _compute_importance_weights(
    batches: Iterable[pa.RecordBatch], ratios: np.ndarray, example_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], BATCH_BYTES):
            words = split_words(batch["text"][row_slice])
            log_weight = sum(
                np.bincount(doc_indices, ratios[bucket_ids], len(words.counts))
                for bucket_ids, doc_indices in _extract_hashed_features(
                    words, len(ratios)
                )
            )
            scaled_log_weight = log_weight * example_words / np.maximum(words.counts, 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "is_good": batch["is_good"][row_slice],
                    "n_words": words.counts,
                    "log_weight": pa.array(scaled_log_weight, mask=words.counts == 0),
                }
            )


def _find_weight_threshold(weights: DataFrame) -> float:
    """Return the midpoint between labelled weights (or -inf) minimising misclassification cost."""
    examples = (
        weights.select("log_weight", "is_good").dropna().toArrow().sort_by("log_weight")
    )
    log_weights, is_good = (column.to_numpy() for column in examples.columns)
    cost = np.cumsum(np.where(is_good, _FALSE_NEGATIVE_COST, -1))[:-1]
    cost = np.where(log_weights[:-1] < log_weights[1:], cost, 0)
    if not (cost < 0).any():
        return -math.inf
    return float(log_weights[cost.argmin() : cost.argmin() + 2].mean())
