"""Tests for rolling up hierarchies of arbitrary shape and depth."""

import random
from collections import defaultdict

from harvestry.operators import forests, reachability
from harvestry.operators.reachability import roll_up_hierarchy
from harvestry.storage.scratch import materialized
from tests.building import create_df
from tests.comparing import assert_rows_equal


def run_rollup(spark, parents, node_items):
    parents = create_df(spark, parents, "node int, parent int")
    return roll_up_hierarchy(
        parents, create_df(spark, node_items, "node int, item int")
    )


def compute_expected_rollup(parents, node_items):
    children = defaultdict(set)
    items = defaultdict(set)
    for node, parent in parents:
        children[parent].add(node)
    for node, item in node_items:
        items[node].add(item)
    for root in {node for node, _ in parents}:
        seen, frontier, depth = {root}, {root}, 0
        while (
            frontier := {child for node in frontier for child in children[node]} - seen
        ):
            seen, depth = seen | frontier, depth + 1
        yield root, len(seen) - 1, len(
            {item for node in seen for item in items[node]}
        ), depth


def test_rollup_matches_bfs_for_trees_diamonds_cycles_and_shared_items(spark):
    rng = random.Random(8)
    parents = []
    node_items = []
    for first in range(0, 3000, 25):
        nodes = range(first, first + 25)
        # Use a nearby predecessor as the parent to make trees deep, then add a few random edges.
        parents += [
            (node, rng.randint(max(first, node - 4), node - 1)) for node in nodes[1:]
        ]
        parents += [(first, rng.choice([None, -1, rng.choice(nodes), nodes[-1]]))]
        parents += [
            tuple(rng.choices(nodes, k=2)) for _ in range(rng.choice([0, 1, 2, 6]))
        ]
        node_items += [tuple(rng.choices(nodes, k=2)) for _ in range(30)]
    assert_rows_equal(
        run_rollup(spark, parents, node_items),
        compute_expected_rollup(parents, node_items),
    )


def test_long_chain_and_cycle_materialize_at_most_one_row_per_node_per_pass(
    spark, monkeypatch
):
    length, row_counts = 20_000, []

    def materialize_and_count(df, label):
        materialized_df = materialized(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (forests, reachability):
        monkeypatch.setattr(module, "materialized", materialize_and_count)
    chain = range(length)
    cycle = range(length, 2 * length)
    parents = [(node, node - 1) for node in [*chain, *cycle[1:]]] + [
        (cycle[0], cycle[-1])
    ]
    result = run_rollup(spark, parents, [(node, node) for node in chain])
    expected = [
        (node, length - 1 - node, length - node, length - 1 - node) for node in chain
    ]
    assert_rows_equal(
        result, expected + [(node, length - 1, 0, length - 1) for node in cycle]
    )
    assert max(row_counts) <= 2 * length and len(row_counts) <= 3 * length.bit_length()
