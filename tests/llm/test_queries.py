"""Test the predefined queries against reference implementations on the sample tables."""

import struct
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from harvestry.llm import queries
from tests.llm.corpora import index_by_id, find_connected_components, words_of
from tests.llm.plain_scans import PII_PATTERNS, SECRET_PATTERNS, scan
from tests.llm.test_bpe import get_tokenizer_path
from tests.llm.test_jaccard import get_shingles
from tests.llm.test_substrings import find_duplicate_word_positions


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_data):
    return read_column_by_id(medium_data, "documents", "text")


@pytest.mark.parametrize(
    ("query", "kinds"),
    [(queries.personal_data, PII_PATTERNS), (queries.secret_findings, SECRET_PATTERNS)],
)
def test_span_reports(spark, medium_data, texts, query, kinds):
    actual = index_by_id(query(spark, medium_data))
    for doc_id, text in texts.items():
        spans = [f"{kind}:{start}:{end}" for start, end, kind in scan(text, kinds)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in kinds]
        assert actual[doc_id] == (
            doc_id,
            *counts,
            digest(",".join(spans)),
            ",".join(spans),
        )


def test_jaccard_components(spark, small_data):
    shingle_sets = {
        doc_id: get_shingles(text, 5)
        for doc_id, text in read_column_by_id(small_data, "documents", "text").items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    actual = index_by_id(queries.jaccard_components(spark, small_data))
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == find_connected_components(shingle_sets, edges)


def test_source_mix(spark, medium_data):
    rows = queries.source_mix(spark, medium_data).collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(r.size for r in rows)
    )
    for (source, target), n_words in sampled_words.items():
        assert abs(n_words - target) <= max(
            row.size for row in rows if row.source == source
        )


def test_bpe_round_trip(spark, medium_data, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    actual = index_by_id(queries.bpe_round_trip(spark, medium_data))
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        ids_digest = sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert actual[doc_id] == (doc_id, len(ids), ids_digest, digest(text))


def test_quality_sample_and_lm_scores_agree_with_labels(spark, medium_data):
    labels = read_column_by_id(medium_data, "labels", "quality")
    sample = index_by_id(queries.quality_sample(spark, medium_data))
    assert (
        np.mean([sample[doc_id].keep == label for doc_id, label in labels.items()])
        > 0.98
    )
    scores = index_by_id(queries.language_model_scores(spark, medium_data))
    low_quality, high_quality = (
        [scores[doc_id].score for doc_id in labels if labels[doc_id] == label]
        for label in (0, 1)
    )
    assert np.less.outer(high_quality, low_quality).mean() > 0.8


def test_nearest_embeddings(spark, medium_data):
    vectors = read_column_by_id(medium_data, "embeddings", "embedding")
    quantized = {
        vec_id: np.floor(256 * np.array(vector)).astype(int)
        for vec_id, vector in vectors.items()
    }
    expected = []
    for query_id in sorted(vec_id for vec_id in quantized if vec_id % 50 == 0):
        ranked = sorted(
            (-quantized[query_id] @ vector, vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert sorted(queries.nearest_embeddings(spark, medium_data).collect()) == expected


def test_substring_dedup(spark, medium_data, texts):
    actual = index_by_id(queries.substring_dedup(spark, medium_data))
    for doc_id, duplicate_positions in find_duplicate_word_positions(texts, 20).items():
        words = words_of(texts[doc_id])
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        assert actual[doc_id] == (
            doc_id,
            len(words),
            len(duplicate_positions),
            digest(deduplicated_text),
        )
