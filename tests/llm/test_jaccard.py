from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from harvestry.llm.jaccard import JaccardJoin, PrefixFilter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    create_documents_df,
    split_lowercase_words,
    find_connected_components,
)


def get_shingles(text, n):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def make_corpus():
    generator = TextGenerator(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words",
        "É b",
        "é b",
        generator.text(9000),
    ]
    texts.append(generator.edited(texts[-1], 200))
    for size in (6, 12, 40, 40, 90, 200):
        original = generator.text(size)
        texts += [
            generator.edited(original, edit_pct * size // 100)
            for edit_pct in (0, 0, 1, 2, 3, 4, 5)
        ]
    # Add a cluster near the similarity threshold, a chain of edits, and a pair at exactly 0.75.
    template = generator.text(60)
    texts += [generator.edited(template, 1 + i % 3) for i in range(60)]
    for _ in range(15):
        texts.append(generator.edited(texts[-1], 1))
    texts += ["a b c d e f g h", "a b c d e f g"]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "n", "slice_size"), [(0.75, 5, 6), (0.5, 2, 400)]
)
def test_pairs_and_components_match_brute_force(spark, threshold, n, slice_size):
    texts = make_corpus()
    shingle_sets = [get_shingles(text, n) for text in texts]
    edges = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    }
    labels = find_connected_components(range(len(shingle_sets)), edges)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]

    docs = create_documents_df(spark, texts, repeated=n == 2)
    join = JaccardJoin(
        docs, threshold=threshold, shingle_words=n, slice_size=slice_size
    )
    expected = {
        i: (i, len(shingles), labels[i], canonical_ids[i])
        for i, shingles in enumerate(shingle_sets)
    }
    assert index_by_id(join.components()) == expected
    assert sorted(row[:3] for row in join.pairs().collect()) == [
        (a, b, overlap)
        for (a, b), overlap in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_each_additional_ordering_prunes_candidates():
    rng = np.random.default_rng(0)
    shingles = [rng.choice(300, 20, replace=False) for _ in range(80)]
    shingle_sets = pa.table(
        {"n_shingles": [20] * 80, "shingles": shingles, "rarity": [[1] * 20] * 80}
    )
    count_1, count_2, count_3 = (
        PrefixFilter(Fraction(3, 4), n).candidates(shingle_sets).sum()
        for n in (1, 2, 3)
    )
    assert count_1 > 2 * count_2 > 4 * count_3


def test_handles_empty_input(spark):
    assert JaccardJoin(create_documents_df(spark, [])).components().collect() == []
