import random
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestry.llm.components import connected_components
from harvestry.llm.tables import bounded_sample, with_running_totals
from harvestry.llm.words import hash_ngrams, split_words
from tests.llm.corpora import find_connected_components, words_of


@settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("ab\0é \n\x0b\x1c", max_size=40)), st.integers(1, 6)
)
def test_hashes_match_only_for_identical_ngrams(texts, n):
    words = split_words(pa.array(texts, pa.string()))
    hashes, _ = hash_ngrams(words.fingerprints(), words.counts, n)
    tokenized = [words_of(text) for text in texts]
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in tokenized
        for i in range(len(tokens) - n + 1)
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, scattered):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((500, leaf) for leaf in range(100, 160)),
    ]
    edges += [(rng.randrange(-90, 0), rng.randrange(-90, 0)) for _ in range(60)]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    assert dict(result.collect()) == {
        node: root for node, root in labels.items() if node != root
    }


def test_running_totals_span_partitions_and_batches(spark, scattered):
    totals = with_running_totals(spark.range(50), [F.desc("id")], total=F.col("id"))
    assert dict(totals.collect()) == dict(
        zip(range(49, -1, -1), accumulate(range(49, -1, -1)))
    )


def test_bounded_sample_caps_row_count_and_preserves_small_tables(spark):
    assert bounded_sample(spark.range(5000), "id", 7).count() == 7
    assert bounded_sample(spark.range(7), "id", 7).count() == 7
