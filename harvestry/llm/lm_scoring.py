"""Score documents by the cross-entropy difference between target and background n-gram models.

Both models are trained on full texts without pruning: one on the target documents, one on the whole
corpus. They share the same order, vocabulary and smoothing, and background counts are scaled to the
target corpus size, so that a difference in loss reflects the text rather than the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.arrays import parent_indices
from harvestry.llm.counting import (
    TextBlocks,
    BucketRequests,
    merge_replies,
    build_bucket_requests,
)
from harvestry.llm.tables import select_texts_by_id, materialize
from harvestry.llm.words import combine_hashes, split_words

# Special tokens for the start of a text and for out-of-vocabulary words.
_START, _UNKNOWN = np.uint64(0), np.uint64(1)

_MODELS = ("target", "background")
_TOTALS = (
    "vocabulary",
    "target_words",
    "background_words",
    "target_unknown",
    "background_unknown",
)
_REQUESTS_SCHEMA = (
    "block int, bucket int, keys array<long>, target array<int>, background array<int>"
)
_REPLIES_SCHEMA = "block int, bucket int, target array<long>, background array<long>"
_LOSSES_SCHEMA = "doc_id long, n_tokens long, n_unknown long, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = 2,
    min_count: int = 2,
    prior: float = 100.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each document by its target model loss minus its background model loss.

    The vocabulary consists of the ASCII-lowercased words that occur at least ``min_count`` times in
    the ``target_ids`` documents; all other words map to one unknown token. Unigrams use add-one
    smoothing, and each higher order is interpolated with the next lower one, weighted as ``prior``
    pseudo-counts. Each document is scored with its own n-grams subtracted from the counts
    (leave-one-out), so that target and non-target documents are comparable.

    Returns ``doc_id``, ``n_tokens``, ``n_unknown``, ``target_loss`` and ``background_loss`` in bits
    per token, and their difference, ``score`` (lower is closer to the target). Null or blank texts
    have no tokens and null losses. Long texts are not truncated, and duplicate texts each count.
    If the target has no words, every score is 0. Rows with a null id are dropped, and duplicate ids
    keep the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError("order, min_count and prior must be positive")
    blocks = TextBlocks(select_texts_by_id(docs, id_col, text_col))
    blocks.store()
    models = _NgramModels(min_count, prior, blocks.count)
    targets = (
        target_ids.select(F.col(id_col).cast("long").alias("doc_id"))
        .dropna()
        .distinct()
    )

    # Per-block side input for scoring: target document ids (n = 0), then counts per n-gram order.
    scoring_input = materialize(
        blocks.assign(targets).withColumn("n", F.lit(0)), "target-ids"
    )
    # To build its n-grams, a block needs only vocabulary membership, not the counts.
    counting_input = scoring_input
    for n in range(1, order + 1):
        requests = blocks.apply_with(
            counting_input, partial(models.ask, n=n), _REQUESTS_SCHEMA
        ).groupBy("bucket")
        if n == 1:
            schema = ", ".join([_REPLIES_SCHEMA, *(f"{name} long" for name in _TOTALS)])
            counts = requests.applyInArrow(
                lambda received: models.count_words(received), schema
            )
            counts = materialize(counts, "word-counts")
            sums = counts.agg(*(F.sum(name).alias(name) for name in _TOTALS))
            totals = sums.fillna(0).first().asDict()
            in_vocab = F.transform("target", lambda count: count >= min_count).alias(
                "known"
            )
            vocabulary = counts.select("block", "bucket", in_vocab, F.lit(n).alias("n"))
            counting_input = counting_input.unionByName(
                vocabulary, allowMissingColumns=True
            )
        else:
            counts = materialize(
                requests.applyInArrow(_count_ngrams, _REPLIES_SCHEMA), "ngram-counts"
            )
        counts = counts.drop(*_TOTALS).withColumn("n", F.lit(n))
        scoring_input = scoring_input.unionByName(counts, allowMissingColumns=True)

    losses = blocks.apply_with(
        scoring_input,
        partial(models.losses, order=order, totals=totals),
        _LOSSES_SCHEMA,
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


class _TokenBlock:
    """The concatenated tokens of a block's texts, with the start token prepended to each text."""

    def __init__(self, docs: pa.Table, side_input: pa.Table):
        self._told = side_input
        words = split_words(docs["text"], lower=True)
        doc_offsets = np.cumsum(words.counts) - words.counts
        self.tokens = np.insert(words.fingerprints(), doc_offsets, _START)
        self.owner = parent_indices(words.counts + 1)
        in_target = np.isin(
            docs["doc_id"].to_numpy(), self._about(0)["doc_id"].to_numpy()
        )
        self.counted = {
            "target": in_target[self.owner],
            "background": np.ones(len(self.owner)),
        }

    def corpus_counts(self, ngrams: np.ndarray, n: int) -> dict[str, np.ndarray]:
        """Return each model's corpus-wide count of the n-gram ending at each token."""
        _, key_indices = np.unique(ngrams, return_inverse=True)
        return {
            model: merge_replies(self._about(n), model)[key_indices]
            for model in _MODELS
        }

    def known(self) -> np.ndarray:
        """Return a boolean mask of the tokens that are in the vocabulary."""
        _, key_indices = np.unique(self.tokens, return_inverse=True)
        return merge_replies(self._about(1), "known")[key_indices]

    def own_counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the count of each n-gram within its own document."""
        codes, _ = pd.factorize(combine_hashes(self.owner.astype(np.uint64), ngrams))
        return np.bincount(codes)[codes]

    def grams(self, in_vocab: np.ndarray, order: int) -> Iterator[np.ndarray]:
        """Yield the shared-vocabulary n-grams ending at each token, for n = 1 to ``order``."""
        is_start = self.tokens == _START
        ngrams = tokens = np.where(in_vocab | is_start, self.tokens, _UNKNOWN)
        yield ngrams
        for _ in range(order - 1):
            ngrams = np.where(
                is_start, _START, combine_hashes(np.roll(ngrams, 1), tokens)
            )
            yield ngrams

    def _about(self, n: int) -> pa.Table:
        return self._told.filter(pc.equal(self._told["n"], n))


@dataclass(frozen=True)
class _NgramModels:
    """Counting and scoring steps for the target and background models."""

    min_count: int
    prior: float
    n_buckets: int

    def ask(self, docs: pa.Table, side_input: pa.Table, n: int) -> pa.Table:
        block = _TokenBlock(docs, side_input)
        ngrams = block.tokens
        if n > 1:
            *_, ngrams = block.grams(block.known(), n)
        keys, key_indices = np.unique(ngrams, return_inverse=True)
        counts = {
            model: np.bincount(key_indices, block.counted[model]) for model in _MODELS
        }
        return build_bucket_requests(docs, self.n_buckets, keys, **counts)

    def count_words(self, received: pa.Table) -> pa.Table:
        """Return word counts per request, with the bucket's partial totals in the first row."""
        requests = BucketRequests(received)
        counts = {model: requests.total(model) for model in _MODELS}
        is_word = requests.keys != _START
        in_vocab = counts["target"] >= self.min_count
        totals = {"vocabulary": np.sum(is_word & in_vocab)}
        for model in _MODELS:
            totals[f"{model}_words"] = counts[model][is_word].sum()
            totals[f"{model}_unknown"] = counts[model][is_word & ~in_vocab].sum()
        replies = requests.reply(**counts)
        is_first = np.arange(len(replies)) == 0
        for name in _TOTALS:
            replies = replies.append_column(name, pa.array(totals[name] * is_first))
        return replies

    def losses(
        self, docs: pa.Table, side_input: pa.Table, order: int, totals: dict
    ) -> pa.Table:
        block = _TokenBlock(docs, side_input)
        is_word = block.tokens != _START
        n_tokens = np.bincount(block.owner[is_word], minlength=len(docs))
        word_counts = block.corpus_counts(block.tokens, 1)
        is_unknown = is_word & (word_counts["target"] < self.min_count)

        probs, context_counts = {}, {}
        for n, ngrams in enumerate(block.grams(~is_unknown, order), 1):
            counts = word_counts if n == 1 else block.corpus_counts(ngrams, n)
            in_doc_counts = block.own_counts(ngrams)
            for model, train_mask in block.counted.items():
                corpus_size = totals[f"{model}_words"]
                scale = totals["target_words"] / max(corpus_size, 1)
                if n == 1:
                    adjusted_counts = np.where(
                        is_unknown, totals[f"{model}_unknown"], counts[model]
                    )
                    adjusted_counts = scale * (
                        adjusted_counts - in_doc_counts * train_mask
                    )
                    adjusted_total = scale * (
                        corpus_size - n_tokens[block.owner] * train_mask
                    )
                    probs[model] = (adjusted_counts + 1) / (
                        adjusted_total + totals["vocabulary"] + 1
                    )
                else:
                    adjusted_counts = scale * (
                        counts[model] - in_doc_counts * train_mask
                    )
                    smoothed_counts = adjusted_counts + self.prior * probs[model]
                    probs[model] = smoothed_counts / (
                        context_counts[model] + self.prior
                    )
                context_counts[model] = np.roll(adjusted_counts, 1)

        result = {"doc_id": docs["doc_id"], "n_tokens": n_tokens}
        result["n_unknown"] = np.bincount(block.owner[is_unknown], minlength=len(docs))
        for model in _MODELS:
            bits = np.bincount(
                block.owner[is_word], -np.log2(probs[model][is_word]), len(docs)
            )
            result[f"{model}_loss"] = pa.array(
                bits / np.maximum(n_tokens, 1), mask=n_tokens == 0
            )
        return pa.table(result)


def _count_ngrams(received: pa.Table) -> pa.Table:
    requests = BucketRequests(received)
    return requests.reply(**{model: requests.total(model) for model in _MODELS})
