"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from harvestry.llm.tables import materialize

EDGE_SCHEMA = "node long, parent long"

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES = 100


def contract_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[root[has_parent]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with ``component_id``, the smallest node in its component.

    ``edges`` has two long columns. Each task contracts its edges locally. Every iteration then
    points a node and its other parents to its smallest parent's parent (pointer jumping), which
    halves every path. Rows are only grouped by child, so a hub's edges never gather in one task.
    """
    forest = _aggregate_parents(edges)
    stats = _get_convergence_stats(forest)
    while stats.n_nodes:
        grandparents = forest.select(
            F.col("node").alias("parent"), F.col("parent").alias("above")
        )
        forest = _aggregate_parents(
            forest.join(grandparents, "parent", "left").select(
                F.explode(F.array_append("others", F.col("node"))),
                F.coalesce("above", "parent"),
            )
        )
        prev_stats = stats
        stats = _get_convergence_stats(forest)
        if stats == prev_stats and not stats.n_others:
            break
    return forest.select("node", F.col("parent").alias("component_id"))


def _aggregate_parents(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES):
            left, right = pa.Table.from_batches(chunk).columns
            yield from contract_edges(left.to_numpy(), right.to_numpy()).to_batches()

    parents = F.sort_array(F.collect_set("parent"))
    # Sort so that a retried task contracts the same groups of edges.
    edges = edges.toDF("left", "right").sortWithinPartitions("right", "left")
    forest = edges.mapInArrow(contract_partition, EDGE_SCHEMA).groupBy("node")
    other_parents = F.slice(parents, 2, F.size(parents))
    return materialize(
        forest.agg(parents[0].alias("parent"), other_parents.alias("others")), "forest"
    )


def _get_convergence_stats(forest: DataFrame) -> Row:
    """Return the aggregates used to detect convergence.

    Once every node has one parent, parent ids can only decrease, so an unchanged sum means that no
    parent has changed.
    """
    return forest.agg(
        F.count("*").alias("n_nodes"),
        F.sum(F.size("others")).alias("n_others"),
        F.sum(F.col("parent").cast("decimal(38,0)")).alias("parent_sum"),
    ).first()
