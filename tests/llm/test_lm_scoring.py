import math
from collections import Counter

import pytest

from harvestry.llm.counting import TextBlocks
from harvestry.llm.lm_scoring import cross_entropy_difference
from tests.building import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    create_documents_df,
    split_lowercase_words,
)


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def compute_expected_losses(texts, target_ids, order, prior):
    """Return the leave-one-out target and background losses for each text that has words."""
    words = [split_lowercase_words(text) for text in texts]
    target_counts = Counter(word for doc_id in target_ids for word in words[doc_id])
    vocabulary = {word for word, count in target_counts.items() if count >= 2}
    sequences = [
        [0] * order + [word if word in vocabulary else 1 for word in doc_words]
        for doc_words in words
    ]
    orders = range(1, order + 1)
    ngram_counts = [
        Counter(
            tuple(sequence[end - n : end])
            for end in range(order, len(sequence) + 1)
            for n in orders
        )
        for sequence in sequences
    ]

    def compute_loss(doc_id, corpus_ids):
        train_ids = [i for i in corpus_ids if i != doc_id]
        counts = sum((ngram_counts[i] for i in train_ids), Counter())
        scale = target_counts.total() / sum(len(words[i]) for i in corpus_ids)
        scaled_size = scale * sum(len(words[i]) for i in train_ids)
        bits = 0
        for end in range(order + 1, len(sequences[doc_id]) + 1):
            prob = (scale * counts[(sequences[doc_id][end - 1],)] + 1) / (
                scaled_size + len(vocabulary) + 1
            )
            for ngram in (tuple(sequences[doc_id][end - n : end]) for n in orders[1:]):
                prob = (scale * counts[ngram] + prior * prob) / (
                    scale * counts[ngram[:-1]] + prior
                )
            bits -= math.log2(prob)
        return bits / len(words[doc_id])

    all_ids = range(len(texts))
    return {
        i: (compute_loss(i, target_ids), compute_loss(i, all_ids))
        for i in all_ids
        if words[i]
    }


@pytest.mark.parametrize("order", [1, 3])
def test_losses_match_reference_implementation(spark, order):
    generator = TextGenerator(2, "ba ko mi")
    texts = [
        *(generator.text(40) for _ in range(12)),
        "BA ba Ba",
        "BA ba Ba",
        *EDGE_CASE_TEXTS,
    ]
    target_ids = [0, 1, 2, 3, 12, 14]
    docs = create_documents_df(spark, texts, repeated=True)
    target_df = ids(spark, [*target_ids, 0, None, 999])
    actual = index_by_id(
        cross_entropy_difference(docs, target_df, order=order, prior=3)
    )
    expected = compute_expected_losses(texts, target_ids, order, prior=3)
    assert len(actual) == len(texts)
    for doc_id, row in actual.items():
        assert row.n_tokens == len(split_lowercase_words(texts[doc_id]))
        losses = row.target_loss, row.background_loss
        assert losses == pytest.approx(expected.get(doc_id, (None, None)))


def test_held_out_in_domain_texts_score_lowest(spark):
    in_domain = TextGenerator(1)
    out_of_domain = TextGenerator(2, "ba ko mi zy xu qo wi")
    texts = [
        generator.text(120)
        for generator in (in_domain, out_of_domain)
        for _ in range(80)
    ]
    actual = index_by_id(
        cross_entropy_difference(
            create_documents_df(spark, texts), ids(spark, range(40))
        )
    )
    scores = [actual[doc_id].score for doc_id in range(160)]
    assert max(scores[40:80]) < min(scores[80:])


def test_handles_empty_target_and_empty_input(spark):
    empty_target_df = ids(spark, [])
    assert (
        cross_entropy_difference(
            create_documents_df(spark, ["a b", "c"]), empty_target_df
        )
        .first()
        .score
        == 0
    )
    assert (
        cross_entropy_difference(
            create_documents_df(spark, []), empty_target_df
        ).collect()
        == []
    )


def test_scoring_shuffles_counts_but_not_texts(spark, capsys):
    cross_entropy_difference(
        create_documents_df(spark, ["a b a", "b c"]), ids(spark, [0])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort") == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_only_final_pass_receives_count_columns(spark, monkeypatch):
    has_counts, apply_with = [], TextBlocks.apply_with

    def spy_apply_with(blocks, lookup_df, func, schema):
        has_counts.append(not {"target", "background"}.isdisjoint(lookup_df.columns))
        return apply_with(blocks, lookup_df, func, schema)

    monkeypatch.setattr(TextBlocks, "apply_with", spy_apply_with)
    cross_entropy_difference(
        create_documents_df(spark, ["a b a", "b c"]), ids(spark, [0]), order=3
    )
    assert has_counts == [False, False, False, True]


def test_keeps_null_texts_and_ignores_null_or_duplicate_ids(spark):
    clean = [(0, "b a b a"), (1, "a b c"), (2, None), (3, " ")]
    dirty = [*clean, *clean, (0, "a a"), (1, None), (None, "b a b")]
    expected, actual = (
        index_by_id(cross_entropy_difference(docs, ids(spark, [0, 0, 2, None, 999])))
        for docs in (
            create_df(spark, rows, "doc_id long, text string")
            for rows in (clean, dirty)
        )
    )
    assert actual == expected
    assert [actual[doc_id].n_unknown for doc_id in range(4)] == [0, 1, 0, 0]
    assert actual[2].score is actual[3].score is None
