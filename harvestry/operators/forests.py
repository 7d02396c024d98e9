"""Pointer jumping over nodes with at most one parent, stored in the ``up`` column.

Each iteration doubles the distance a pointer spans, so depth d takes about log2(d) iterations,
each with one row per node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.operators.checks import union_all
from harvestry.storage.scratch import materialized


def find_cycle_min_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ``node`` of each cycle.

    Each upward path tracks its minimum node. If the next path segment has the same minimum, the
    path has completed a cycle and that node is its minimum. Paths that reach a root are dropped.
    """
    paths_df = materialized(
        edges_df.select("node", "up", F.col("node").alias("least")), "walks"
    )
    cycle_min_dfs = []
    while not cycle_min_dfs or not paths_df.isEmpty():
        extended_df = paths_df.join(
            paths_df.toDF("up", "further", "least_further"), "up"
        ).select(
            "node",
            F.col("further").alias("up"),
            F.least("least", "least_further").alias("least"),
            (F.col("least") == F.col("least_further")).alias("came_round"),
        )
        extended_df = materialized(extended_df, "walks")
        cycle_min_dfs.append(
            extended_df.filter("came_round").select(F.col("least").alias("node"))
        )
        paths_df = extended_df.filter("NOT came_round").drop("came_round")
    return union_all(cycle_min_dfs).distinct()


class Forest:
    """A set of trees built from ``node``, its parent ``up`` and ``weight`` (null counts as 0).

    ``subtrees`` has one row per ``node`` with its root (``head``), its ``depth``, and its subtree's
    ``size``, ``weight``, ``height`` and deepest ``leaf``. Ties resolve to the largest leaf ID.
    """

    def __init__(self, nodes_df: DataFrame):
        node = F.col("node")
        initial_df = nodes_df.select(
            "node", "up", F.zeroifnull("weight").alias("weight")
        ).withColumns(
            {
                "head": node,
                "depth": F.lit(0),
                "size": F.lit(1),
                "height": F.lit(0),
                "leaf": node,
            }
        )
        self._jumps = []
        state_df = materialized(initial_df, "forest")
        while not (active_df := state_df.filter("up IS NOT NULL")).isEmpty():
            state_df = materialized(
                _pointer_jumping_step(state_df, reach=2 ** len(self._jumps)), "forest"
            )
            self._jumps.append(active_df.select("node", "up"))
        self.subtrees = state_df.drop("up")

    def carried_up(self, df: DataFrame) -> DataFrame:
        """Propagate rows from each ``node`` to its ancestors, keeping the minimum ``distance``."""
        other_cols = [name for name in df.columns if name not in ("node", "distance")]
        for level, jumps_df in enumerate(self._jumps):
            distance = (F.col("distance") + 2**level).alias("distance")
            ancestor = F.struct(F.col("up").alias("node"), distance)
            node_and_ancestor = F.array(F.struct("node", "distance"), ancestor)
            propagated = df.join(jumps_df, "node", "left").select(
                *other_cols, F.inline(node_and_ancestor)
            )
            propagated = propagated.filter("node IS NOT NULL").groupBy(
                "node", *other_cols
            )
            df = propagated.agg(F.min("distance").alias("distance"))
        return df


def _pointer_jumping_step(state_df: DataFrame, reach: int) -> DataFrame:
    """Extend each node's ancestor and subtree statistics from ``reach`` levels to twice as many."""
    ancestors_df = state_df.select("node", "up", "head", "depth")
    ancestors_df = ancestors_df.toDF("up", "further", "its_head", "its_depth")
    height = F.col("height")
    advanced_df = state_df.join(ancestors_df, "up", "left").select(
        "node",
        F.col("further").alias("up"),
        F.coalesce("its_head", "head").alias("head"),
        F.coalesce(F.col("its_depth") + reach, "depth").alias("depth"),
        "size",
        "weight",
        height,
        "leaf",
    )
    descendant_stats_df = state_df.filter("up IS NOT NULL").select(
        F.col("up").alias("node"),
        "size",
        "weight",
        (height + reach).alias("height"),
        "leaf",
    )
    deepest = F.max(F.struct("height", "leaf"))
    return (
        advanced_df.unionByName(descendant_stats_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("up", "head", "depth")),
            *(F.sum(name).alias(name) for name in ("size", "weight")),
            *(deepest[name].alias(name) for name in ("height", "leaf")),
        )
    )
