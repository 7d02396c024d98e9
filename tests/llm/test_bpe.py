import os
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from harvestry.llm import bpe
from harvestry.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_documents_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    TextGenerator(1).text(5000),
    "It's they'LL we'd 'tis ''s 1234567 3.14 ¼ ٣",
    "a  b \n\n c\r\n\t d  e\u0085​   ",
    "<|endoftext|>x <|endoftext|> <|endoftext|><|endoftext|> <|endoftext",
    "日本語のテキスト، עברית é � \U0010ffff",
    "new࢏letters 1\U00011de0's \U000323b0's",
    "=" * 3001 + " " * 500 + "0" * 777,
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library, packed
):
    docs = create_documents_df(spark, TEXTS, repeated=True)
    rows = bpe.decode(bpe.encode(docs, vocabulary, packed=packed), vocabulary).collect()
    assert len(rows) == docs.count()
    assert bpe.encode_and_decode(docs, vocabulary, packed=packed).collect() == rows
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row.decoded, row["a.b"]) == (row.text or "", "extra")


def test_round_trip_encodes_each_text_once(spark, vocabulary, capsys):
    bpe.encode_and_decode(create_documents_df(spark, ["a"]), vocabulary).explain()
    assert capsys.readouterr().out.count("there_and_back") == 1


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(0, upper_bound, 40).tolist()
        for upper_bound in (256, 256, 50_257, 60_000)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], None]], "token_ids array<int>"
    )
    for row in bpe.decode(df, vocabulary).collect():
        assert row.decoded == library.decode(
            row.token_ids or [], skip_special_tokens=False
        )


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.text("aeinrst", min_size=1) | st.text("0=-.", min_size=1), min_size=1)
)
def test_greedy_tokenization_passes_validation_iff_correct(vocabulary, library, words):
    candidates, word_indices = vocabulary.longest_matches(
        [word.encode() for word in words]
    )
    for i, word in enumerate(words):
        tokens = candidates[word_indices == i]
        expected = [token.id for token in library.model.tokenize(word)]
        assert vocabulary.merge_exactly(word.encode()) == expected
        assert vocabulary.compatible(tokens[:-1], tokens[1:]).all() == (
            tokens.tolist() == expected
        )


@settings(database=None, deadline=None, max_examples=200)
@given(st.lists(st.text("aeinrst") | st.text("0=", max_size=90)))
def test_batched_merge_matches_reference_tokenizer(vocabulary, library, words):
    tokens, word_indices = vocabulary.merge_side_by_side(
        [word.encode() for word in words]
    )
    for i, word in enumerate(words):
        assert tokens[word_indices == i].tolist() == [
            token.id for token in library.model.tokenize(word)
        ]


def test_encoding_skips_tokens_unreachable_by_merges():
    a, b, c = b"abc"
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"abc"]
    vocabulary = Vocabulary(tokens, [(b, c, 256), (a, b, 257), (257, c, 258)], {})
    assert vocabulary.encode_words([b"abc"]) == [struct.pack("<2I", a, 256)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
