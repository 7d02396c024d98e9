import pytest

from harvestry.llm.substrings import (
    compact_paths,
    remove_repeated_passages,
    find_repeated_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    create_documents_df,
    words_of,
)


def find_duplicate_word_positions(texts: dict, window: int) -> dict[int, set[int]]:
    seen = set()
    duplicate_positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return duplicate_positions


def make_corpus() -> dict:
    gen = TextGenerator(5)
    passage, long_text = gen.text(55), gen.text(3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        gen.edited(long_text, 40),
        "la " * 700,
        "to and fro " * 30,
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", "\n\t"),
        f"{passage} again {passage}",
    ]
    texts += [" ".join(passage.split()[3:end]) for end in (22, 22, 23, 23, 24)]
    texts += [f"{gen.text(i)} {gen.edited(passage, i % 3)} end" for i in range(30)]
    return dict(zip(gen.random.sample(range(-50, 10**12), len(texts)), texts)) | {
        -7: long_text[:400]
    }


@pytest.mark.parametrize(("window", "bits"), [(20, 64), (20, 10), (3, 64)])
def test_passage_deduplication_matches_brute_force(spark, window, bits):
    texts = make_corpus()
    docs_df = create_documents_df(spark, texts, repeated=window == 3)
    rows_by_id = index_by_id(
        remove_repeated_passages(docs_df, window=window, fingerprint_bits=bits)
    )
    assert rows_by_id.keys() == texts.keys()
    for doc_id, duplicate_positions in find_duplicate_word_positions(
        texts, window
    ).items():
        words, row = words_of(texts[doc_id]), rows_by_id[doc_id]
        expected = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        assert (row.n_words, row.n_removed, row.text) == (
            len(words),
            len(duplicate_positions),
            expected,
        )
        assert [i for span in row.removed for i in range(*span)] == sorted(
            duplicate_positions
        )


def test_compacted_paths_split_at_merge_and_branch_points(spark):
    docs_df = create_documents_df(
        spark, ["a b c d e f g h", "x a b c d e f g h", "c d e f y"]
    ).coalesce(1)
    paths_df = compact_paths(
        find_repeated_edges(docs_df.select("doc_id", "text"), window=2)
    )
    result = paths_df.select("source_id", "first_node", "last_node").collect()
    assert sorted(result) == [(0, 0, 2), (0, 2, 5), (0, 5, 7)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
