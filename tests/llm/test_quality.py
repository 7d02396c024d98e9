import math

import pytest

from harvestry.llm.quality import importance_resample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    create_documents_df,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def make_low_quality_text(generator: TextGenerator, variant: int) -> str:
    # Deliberately corrupted test text: all caps, a pipe-separated link list, or a repeated word.
    words = generator.text(60).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 60][
        variant % 3
    ]


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    generator = TextGenerator(4)
    sizes = [30, 80, 200, 3000]
    texts = [
        generator.text(sizes[i % 4]) if i % 5 else make_low_quality_text(generator, i)
        for i in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)] + [
        (101, None),
        (None, 1),
        (1, 0),
    ]
    docs = create_documents_df(spark, texts + EDGE_CASE_TEXTS, repeated=True)
    actual = index_by_id(
        importance_resample(docs, create_labels_df(spark, labels), max_labels=80)
    )
    assert [actual[doc_id].keep for doc_id in range(300)] == [
        doc_id % 5 > 0 for doc_id in range(300)
    ]
    assert [actual[doc_id][1:] for doc_id in (300, 301, 302)] == [
        (0, None, None, False)
    ] * 3
    assert sorted(row.draw_rank for row in actual.values() if row.n_words) == list(
        range(1, 304)
    )


def test_sampling_follows_weights_regardless_of_partitioning(spark):
    docs = create_documents_df(spark, ["plain words", "ODD SIGNS!"] * 3000)
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in (0, 2, 4)])
    actual = index_by_id(importance_resample(docs, labels_df, k=400, example_words=1))
    odds = math.exp(actual[0].log_weight - actual[1].log_weight)
    sampled_ids = [doc_id for doc_id, row in actual.items() if row.keep]
    assert len(sampled_ids) == 400 and 2 < odds < 20
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 400 == pytest.approx(
        1 / (1 + odds), abs=0.06
    )
    assert (
        index_by_id(
            importance_resample(docs.repartition(3), labels_df, k=400, example_words=1)
        )
        == actual
    )


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels_df = create_labels_df(spark, [])
    actual = importance_resample(
        create_documents_df(spark, ["a b", "a b", "C!"]), empty_labels_df
    ).collect()
    assert {(row.log_weight, row.keep) for row in actual} == {(0, True)}
    assert (
        importance_resample(create_documents_df(spark, []), empty_labels_df).collect()
        == []
    )
