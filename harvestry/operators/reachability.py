"""Transitive closure and rollups for hierarchies of any depth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.operators.forests import Forest, find_cycle_min_nodes
from harvestry.operators.lookup import join_lookup
from harvestry.storage.scratch import materialized


def find_descendants(edges_df: DataFrame) -> DataFrame:
    """Return every (``ancestor``, ``descendant``) pair with its shortest ``distance``.

    Each (``parent``, ``child``) edge has length 1 unless a ``distance`` column is given. Multiple
    parents and cycles are allowed; a node is never its own descendant. Each iteration extends the
    paths with the most edges so far by every known path, so depth d takes about log2(d) iterations.
    If only totals are needed rather than all pairs, ``roll_up_hierarchy`` is far cheaper.
    """
    edge_length = F.col("distance") if "distance" in edges_df.columns else F.lit(1)
    one_hop_df = edges_df.select("parent", "child", edge_length, F.lit(1))
    paths_df = _keep_shortest_paths(
        one_hop_df.toDF("ancestor", "descendant", "distance", "edges")
    )
    max_hops = 1
    while not (frontier_df := paths_df.filter(F.col("edges") == max_hops)).isEmpty():
        prefixes_df = frontier_df.toDF("ancestor", "middle", "head", "head_edges")
        extended_df = prefixes_df.join(
            paths_df.withColumnRenamed("ancestor", "middle"), "middle"
        ).select(
            "ancestor",
            "descendant",
            F.col("head") + F.col("distance"),
            F.col("edges") + max_hops,
        )
        paths_df = _keep_shortest_paths(paths_df.union(extended_df))
        max_hops = 2 * max_hops
    return paths_df.drop("edges")


def roll_up_hierarchy(parents: DataFrame, node_items_df: DataFrame) -> DataFrame:
    """Compute ``num_below``, ``num_items`` and ``levels_below`` for each ``node``.

    ``parents`` holds (``node``, ``parent``) pairs; parents that are not also nodes are ignored.
    ``node_items_df`` holds (``node``, ``item``) pairs. ``num_below`` counts a node's descendants,
    ``num_items`` counts the distinct items at or below it, and ``levels_below`` is the maximum
    shortest-path distance to a descendant.

    The hierarchy is split into trees by cutting the incoming edges of every multi-parent node and
    one edge of each remaining cycle. A tree can only be entered at its root (``head``), so a node
    reaches its own subtree plus a set of whole trees, all of which can be pre-aggregated. A node is
    only paired with the roots and shared items below it.
    """
    nodes_df = parents.select("node").distinct()
    edges_df = parents.filter("node != parent").join(
        nodes_df.toDF("parent"), "parent", "left_semi"
    )
    edges_df = materialized(edges_df.select("node", "parent").distinct(), "edges")
    single_parent_df = edges_df.groupBy("node").agg(
        F.min("parent").alias("up"), F.count("*").alias("n")
    )
    single_parent_df = single_parent_df.filter("n = 1").drop("n")
    tree_edges_df = single_parent_df.join(
        find_cycle_min_nodes(single_parent_df), "node", "left_anti"
    )
    exclusive_counts_df, shared_items_df = _split_exclusive_and_shared_items(
        node_items_df
    )
    forest = Forest(
        nodes_df.join(tree_edges_df, "node", "left").join(
            exclusive_counts_df, "node", "left"
        )
    )

    subtrees_df = forest.subtrees
    trees_df = subtrees_df.filter("node = head").select(
        "head", "size", "weight", "height"
    )
    cut_edges_df = edges_df.toDF("head", "node").join(trees_df, "head", "left_semi")
    links_df = cut_edges_df.unionByName(shared_items_df, allowMissingColumns=True)
    links_df = materialized(
        forest.carried_up(links_df.withColumn("distance", F.lit(1))), "marks"
    )
    reachable_df = _find_reachable_trees(
        links_df.filter("head IS NOT NULL").drop("item")
    )

    # A node on a cycle reaches its own tree, whose totals already include the node's subtree.
    is_own_tree = F.col("head") == F.col("own_head")
    size = F.col("size")
    weight = F.col("weight")
    reachable_stats_df = reachable_df.join(trees_df, "head").join(
        _compute_heights_outside_subtree(subtrees_df, reachable_df), "node", "left"
    )
    height = F.when(is_own_tree, F.col("height_outside")).otherwise(F.col("height"))
    totals_df = (
        reachable_stats_df.withColumn("height", F.col("distance") + height)
        .unionByName(
            subtrees_df.withColumn("is_own", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            (_sum_without_overlap(size) - 1).alias("num_below"),
            _sum_without_overlap(weight).alias("num_own"),
            F.max("height").alias("levels_below"),
        )
    )

    items_df = links_df.filter("item IS NOT NULL").select("node", "item")
    items_df = items_df.union(
        reachable_df.join(items_df.toDF("head", "item"), "head").select("node", "item")
    )
    shared_counts_df = items_df.groupBy("node").agg(
        F.count_distinct("item").alias("num_shared")
    )
    num_items = (F.col("num_own") + F.zeroifnull("num_shared")).alias("num_items")
    rollup_df = totals_df.join(shared_counts_df, "node", "left")
    return rollup_df.select("node", "num_below", num_items, "levels_below")


def _sum_without_overlap(amount: Column) -> Column:
    double_counted = F.when(
        F.count("own_head") > 0, F.sum(F.when(F.col("is_own"), amount))
    )
    return F.sum(amount) - F.zeroifnull(double_counted)


def _keep_shortest_paths(paths_df: DataFrame) -> DataFrame:
    paths_by_pair = paths_df.filter("ancestor != descendant").groupBy(
        "ancestor", "descendant"
    )
    shortest_df = paths_by_pair.agg(F.min(F.struct("distance", "edges")).alias("best"))
    return materialized(shortest_df.select("ancestor", "descendant", "best.*"), "paths")


def _split_exclusive_and_shared_items(
    node_items_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return each node's exclusive item count as ``weight``, and the rows for shared items.

    An item that belongs to a single node can't be double counted, so it doesn't need to be
    propagated to each ancestor.
    """
    node_items_df = node_items_df.dropna()
    node_bounds_df = node_items_df.groupBy("item").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    exclusive_counts_df = (
        node_bounds_df.filter("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("weight"))
    )
    shared_items_df = node_bounds_df.filter("node != last").select("item")
    return exclusive_counts_df, join_lookup(
        node_items_df, shared_items_df, ["item"], "left_semi"
    )


def _find_reachable_trees(direct_df: DataFrame) -> DataFrame:
    """Expand the roots directly below each subtree to all reachable roots, with ``distance``."""
    roots_df = direct_df.select(F.col("head").alias("node"))
    root_edges_df = direct_df.join(roots_df, "node", "left_semi").select(
        "node", "head", "distance"
    )
    closure_df = find_descendants(
        root_edges_df.toDF("parent", "child", "distance")
    ).toDF("head", "next", "more")
    indirect_df = direct_df.join(closure_df, "head").select(
        "node", "next", F.col("distance") + F.col("more")
    )
    paths_df = (
        direct_df.select("node", "head", "distance")
        .union(indirect_df)
        .filter("node != head")
    )
    shortest_df = paths_df.groupBy("node", "head").agg(
        F.min("distance").alias("distance")
    )
    return materialized(shortest_df, "reached")


def _compute_heights_outside_subtree(
    subtrees_df: DataFrame, reachable_df: DataFrame
) -> DataFrame:
    """For each node that reaches its ``own_head``, compute the tree height excluding its subtree.

    This is the full tree height unless the node lies on the longest root-to-leaf path. In that case
    it is the maximum depth of the path above the node and of any branch that diverges above it.
    """
    cycle_nodes_df = reachable_df.join(
        subtrees_df, ["node", "head"], "left_semi"
    ).select("node", "head")
    longest_paths_df = subtrees_df.filter("node = head").join(
        cycle_nodes_df, "head", "left_semi"
    )
    longest_paths_df = longest_paths_df.select(
        "head", F.col("leaf").alias("deepest"), F.col("height").alias("full")
    )
    tree_nodes_df = subtrees_df.join(longest_paths_df, "head")
    on_longest_path = F.col("leaf") == F.col("deepest")
    depth = F.col("depth")
    branch_depth = F.when(on_longest_path, depth - 1).otherwise(depth + F.col("height"))
    levels_df = tree_nodes_df.groupBy("head", "depth").agg(
        F.max(branch_depth).alias("bottom")
    )
    running_max_depth = F.max("bottom").over(
        Window.partitionBy("head").orderBy("depth")
    )
    height_outside = F.when(on_longest_path, F.col("bottom")).otherwise(F.col("full"))
    return (
        tree_nodes_df.join(cycle_nodes_df, ["node", "head"])
        .join(levels_df.withColumn("bottom", running_max_depth), ["head", "depth"])
        .select(
            "node",
            F.col("head").alias("own_head"),
            height_outside.alias("height_outside"),
        )
    )
