import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns
from tests.llm.test_bpe import get_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(40)
JUNK = range(40, 50)
COPY = 50
NEAR_COPY = 51
LEAK = 52


def table(spark, texts):
    sources = ["web", "books", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 3], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [*rows[:2], *((None, *row[1:]) for row in rows[:1])]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    generator = TextGenerator(9)
    texts = [generator.text(100) for _ in CLEAN]
    # The all-caps text and the password are synthetic test data.
    texts += [generator.text(50).upper().replace(" ", "!! ") for _ in JUNK]
    texts += [
        texts[3],
        generator.edited(texts[4], 1),
        f"{generator.text(100)} password=not-a-real-one",
    ]
    path = tmp_path_factory.mktemp("corpus")
    table(spark, texts + EDGE_CASE_TEXTS[:3]).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(0, 50, 2)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    filtered, deduplicated, redacted, mixed, encoded = results

    assert [row.doc_id for row in filtered] == [*CLEAN, COPY, NEAR_COPY, LEAK]
    assert [row.doc_id for row in deduplicated] == [*CLEAN, LEAK]
    assert redacted[:-1] == deduplicated[:-1]
    assert redacted[-1].text == deduplicated[-1].text.replace(
        "password=not-a-real-one", "[REDACTED]"
    )
    assert redacted[-1].n_chars == len(redacted[-1].text)
    assert len(mixed) == 61 and set(mixed) <= set(redacted)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert [tokenizer.decode(row.token_ids) for row in encoded] == [
        row.text for row in mixed
    ]
    assert all(row.round_trips for row in encoded)
    end_to_end_rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(end_to_end_rows, key=lambda row: row.doc_id) == encoded


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("quality", 3), ("near_duplicates", 6), ("secrets", 9), ("mix", 4), ("tokens", 9)],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS[:3], "one two", "é \U0001f33e", "x" * 70_000 + " y"]
    assert len(stage(spark, table(spark, texts), folder).collect()) == n_rows
    assert stage(spark, table(spark, []), folder).collect() == []
