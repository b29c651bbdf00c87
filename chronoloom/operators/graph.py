"""Graph reachability using iterative joins. The number of iterations is logarithmic in the longest path.

Every iteration is materialized to shared storage, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.operators.joins import flag_matching_keys, lookup_join, union_all
from chronoloom.scratch import materialize


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Find the root of each node in `edges_df` (one `parent` per `node`) by pointer doubling.

    Adds `root`, the ancestor that has no parent, and `hops`. Both are null if the path leads into a cycle.
    """
    first_hop_df = edges_df.select(
        "node",
        "parent",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("hops"),
    )
    paths_df = materialize(
        flag_matching_keys(
            first_hop_df,
            edges_df.select(F.col("node").alias("root")),
            ["root"],
            "goes_on",
        )
    )
    resolved_dfs = []
    while True:
        resolved_dfs.append(paths_df.where(~F.col("goes_on")))
        unresolved_df = paths_df.where("goes_on")
        num_resolved, num_unresolved = paths_df.agg(
            F.count_if(~F.col("goes_on")), F.count_if("goes_on")
        ).first()
        # A path to a root has a node at every smaller depth, so if an iteration resolves nothing, only cycles remain.
        if not num_resolved or not num_unresolved:
            break
        ancestor_paths_df = union_all([*resolved_dfs, unresolved_df]).select(
            F.col("node").alias("root"),
            F.struct("root", "hops", "goes_on").alias("onward"),
        )
        hops = (F.col("hops") + F.col("onward.hops")).alias("hops")
        extended_df = lookup_join(unresolved_df, ancestor_paths_df, ["root"], "inner")
        paths_df = materialize(
            extended_df.select("node", "parent", "onward.root", hops, "onward.goes_on")
        )
    return union_all([*resolved_dfs, unresolved_df.select("node", "parent")]).drop(
        "goes_on"
    )


def build_shared_value_edges(df: DataFrame, shared_cols: Sequence[str]) -> DataFrame:
    """Build edges (`a`, `b`) between nodes with equal `shared_cols`, with the group's row count as `n_rows`.

    Each node is linked to the minimum node of its group, which gives the same connectivity as linking all pairs.
    """
    groups_df = df.groupBy(*shared_cols).agg(
        F.min("node").alias("b"),
        F.count("*").alias("n_rows"),
        (F.min("node") < F.max("node")).alias("_is_shared"),
    )
    joined_df = lookup_join(df, groups_df.where("_is_shared"), shared_cols, "inner")
    return joined_df.select(F.col("node").alias("a"), "b", "n_rows")


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component` (the component's minimum node) and `component_size` to `nodes_df`, which has one row per `node`."""
    labelled_df = materialize(
        _relabel_nodes(
            nodes_df.withColumn("_label", F.col("node")),
            "_label",
            find_component_leaders(edges_df),
        )
    )
    components_df = labelled_df.groupBy("_label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labelled_df, components_df, ["_label"], "inner").drop("_label")


def find_component_leaders(edges_df: DataFrame) -> DataFrame:
    """Return one row per non-isolated `node`, with the `leader` that represents its connected component.

    `edges_df` connects nodes `a` and `b`. Each iteration contracts neighbourhoods into single nodes. Fully contracted
    components drop out, so later iterations process only the few long chains.
    """
    contractions = []
    edges_df = _simplify_edges(edges_df)
    for iteration in count():
        if edges_df.isEmpty():
            break
        leaders_df = _choose_leaders(edges_df, iteration)
        contractions.append(leaders_df)
        edges_df = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges_df, "a", leaders_df), "b", leaders_df)
        )

    result_df = contractions.pop() if contractions else edges_df.toDF("node", "leader")
    for leaders_df in reversed(contractions):
        result_df = _relabel_nodes(leaders_df, "leader", result_df)
    return result_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized_df.where(F.col("a") != F.col("b")).distinct())


def _choose_leaders(
    edges_df: DataFrame, iteration: int, num_hops: int = 3
) -> DataFrame:
    """Assign each node a leader by following its lowest-ranked neighbour for up to `num_hops` hops.

    Ranks are hashes salted with the iteration number, so no ordering of node IDs can cause slow convergence.
    """
    lower_ranked = F.when(
        F.xxhash64("a", F.lit(iteration)) < F.xxhash64("b", F.lit(iteration)),
        F.col("a"),
    ).otherwise(F.col("b"))
    min_neighbour_df = (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), lower_ranked.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64("leader", F.lit(iteration))).alias("leader"))
    )
    leaders_df = min_neighbour_df
    for _ in range(num_hops - 1):
        leaders_df = _relabel_nodes(leaders_df, "leader", min_neighbour_df)
    return materialize(leaders_df)


def _relabel_nodes(df: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined_df = lookup_join(
        df,
        leaders_df.select(
            F.col("node").alias(node_col), F.col("leader").alias("_leader")
        ),
        [node_col],
    )
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )
