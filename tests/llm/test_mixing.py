import random
from collections import Counter

import pytest

from harvestry.llm.mixing import apply_mix_plan, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    with_conflicting_columns,
    words_of,
)


def table(spark, rows):
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return with_conflicting_columns(rows)


def compute_expected_allocation(
    sizes: dict, weights: dict, budget: float, epochs: int
) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: epochs * sizes[s]
            for s in uncapped
            if scale * weights[s] > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def test_sources_reach_capped_targets_and_interleave_evenly(spark, scattered):
    rng = random.Random(1)
    sources = ["", "B", "a", "a10", "a2", "￮", "\U0001f33e", None]
    rows = [(doc_id, text, "") for doc_id, text in enumerate(EDGE_CASE_TEXTS[:3])]
    for doc_id, source in enumerate(
        rng.choices(sources[1:], [3, 9, 1, 3, 3, 2, 3], k=600), 3
    ):
        rows.append((doc_id, "w\t" * rng.randint(0, 20), source))
    docs = table(spark, [*rows, rows[9], (None, "no id", "a")])
    plan = index_by_id(mix_sources(docs, (5, 2, 1), budget_share=1.5, max_epochs=2))

    sizes = Counter()
    sampled_words = Counter()
    first_half_words = Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(words_of(text))
    budget = 1.5 * sizes.total()
    targets = compute_expected_allocation(
        sizes, dict(zip(sources, (5, 2, 1) * 3)), budget, epochs=2
    )
    assert len(plan) == len(rows)
    for doc_id, text, source in rows:
        row = plan[doc_id]
        assert (row.size, row.source_size) == (len(words_of(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
        first_half_words[source] += sum(
            row.size for offset in row.offsets if offset < budget / 2
        )
    assert budget - 20 < sampled_words.total() <= budget
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target) <= 20
            and abs(first_half_words[source] - target / 2) <= 30
        )
    repartitioned_plan = mix_sources(
        docs.repartition(5), (5, 2, 1), budget_share=1.5, max_epochs=2
    )
    assert index_by_id(repartitioned_plan) == plan


def test_named_weights_determine_mix_order(spark):
    docs = table(
        spark,
        [(doc_id, "two words", ["a", "b", None][doc_id % 3]) for doc_id in range(12)],
    )
    plan = mix_sources(docs, {"a": 2, None: 1}, budget_share=0.75, max_epochs=3)
    mixed_df = apply_mix_plan(docs, plan)
    assert mixed_df.columns == docs.columns
    assert [row.source for row in mixed_df.collect()] == ["a", "a", None] * 3


def test_handles_empty_input(spark):
    assert mix_sources(table(spark, []), (5, 2, 1)).collect() == []
