# All addresses, numbers and identifiers in this file are synthetic test data.

import random

from pyspark.sql import functions as F

from harvestry.llm.personal_data import find_personal_data
from harvestry.llm.spans import redact_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, create_documents_df
from tests.llm.plain_scans import PII_PATTERNS, scan

PII_FRAGMENTS = [
    *"ann.b@mail.example.org a@b.c_d@e.f x@y 10.0.0.255 256.1.1.1 0001.2.3.4.5.6.7.8".split(),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "+44 20 79",
        "+0 0000",
    ),
    *" .-@+(\né7\U0001f33e",
]


def test_seed_spans_match_reference_scan(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(PII_FRAGMENTS, k=12)) for _ in range(300)
    ] + EDGE_CASE_TEXTS[:-1]
    actual = index_by_id(
        find_personal_data(create_documents_df(spark, texts, repeated=True))
    )
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        seeds = [
            span[:3] for span in actual[doc_id].spans if span.evidence == "pattern"
        ]
        assert seeds == scan(text, PII_PATTERNS)


def test_long_inputs_avoid_deep_recursion_and_excessive_backtracking(spark):
    texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " 1",
        "a@b" + ".c" * 100_000,
    ]
    texts += ["+1" + "(" * 100_000, "é 1.2.3.4 " * 20_000]
    actual = index_by_id(find_personal_data(create_documents_df(spark, texts)))
    assert [len(actual[doc_id].spans) for doc_id in range(6)] == [0, 0, 0, 1, 0, 20_000]


def test_pattern_bootstrapping_discovers_new_identifiers(spark):
    texts = [f"Please call me on +1 555 010 00{n:02} today." for n in range(30)]
    texts += [f"You can call me on 555-01{n:02}\nFax: 555-01{n:02}" for n in range(12)]
    texts += [f"Passport number P00000{n} is mine." for n in range(8)]
    # Negative cases: a context mostly followed by non-seeds, and duplicates, which add no support.
    texts += [f"one of the +1 555 010 00{n:02}" for n in range(6)]
    texts += [f"one of the 1000{n:02} trees" for n in range(40)]
    texts += ["ping host 10.0.0.1"] * 20 + ["ping host srv-0042"]
    texts += ["FAX: 020 7946 0000", "I lost P000007."]
    seeds = [("passport", f"P00000{n}") for n in range(7)]
    docs = create_documents_df(spark, texts)
    findings_df = find_personal_data(
        docs, seeds=spark.createDataFrame(seeds, ["kind", "value"])
    )
    discovered = {
        (texts[row.doc_id][span.start : span.end], span.kind)
        for row in findings_df.collect()
        for span in row.spans
        if span.evidence != "pattern"
    }
    assert discovered == {
        *((f"555-01{n:02}", "phone") for n in range(12)),
        ("020 7946 0000", "phone"),
        *((f"P00000{n}", "passport") for n in range(8)),
    }
    sorted_df = (
        docs.select("doc_id", "text")
        .join(findings_df, "doc_id")
        .orderBy(F.desc("doc_id"))
    )
    redacted = sorted_df.select(redact_spans(F.col("text"), F.col("spans"), "#")).take(
        2
    )
    assert redacted == [("I lost #.",), ("FAX: #",)]


def test_bootstrapping_continues_when_only_confidence_increases(spark):
    # Round 1 finds the short numbers with confidence 0.71 and round 2 raises it to 0.81. Only then
    # do they give the fax pattern enough support.
    texts = [f"call me on +1 555 010 00{n:02}" for n in range(10)]
    texts += [
        f"{prefix} 555-01{n:02}" for n in range(12) for prefix in ("call me on", "Fax:")
    ]
    docs = create_documents_df(spark, ["Fax: 020 7946 0000", *texts])
    assert index_by_id(find_personal_data(docs, rounds=2))[0].spans == []
    assert index_by_id(find_personal_data(docs, rounds=3))[0].spans == [
        (5, 18, "phone", "fax : _")
    ]


def test_handles_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
