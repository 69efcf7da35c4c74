"""Connected components via hooking and shortcutting, based on Liu and Tarjan (2019)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.operators.lookup import join_lookup, join_salted
from swelter.scratch import Workspace

# Each iteration would broadcast the parents twice, and they compress too well for stored size to bound that cost.
MAX_BROADCAST_NODES = 50_000


def connected_components(
    edges: DataFrame, scratch: Workspace, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each non-root node with the minimum node of its component as ``root``.

    ``edges`` holds undirected edges between ``node`` and ``other``, with a separate graph per ``keys``.
    A node that isn't returned is its own root. Every iteration shortens all paths, so the iteration
    count is logarithmic in the longest path. Each iteration is materialized in ``scratch`` to truncate
    the lineage. No task gets all edges of a node, so one component can safely hold most of the graph.
    """
    edges = scratch.materialize(
        _orient_edges_descending(edges).select(*keys, "node", "other")
    )
    while True:
        min_neighbors = edges.groupBy(*keys, "node").agg(F.min("other").alias("parent"))
        parents, parent_metrics = scratch.materialize_measured(
            min_neighbors, nodes=F.count("*")
        )
        join = (
            join_lookup
            if parent_metrics["nodes"] <= MAX_BROADCAST_NODES
            else _join_shuffled
        )
        neighbor_parents = parents.withColumnsRenamed(
            {"node": "other", "parent": "others_parent"}
        )
        hooked = join(edges, parents, [*keys, "node"])
        # Shortcut a node's parent edge to its grandparent. Rewire any other edge to the parents of its endpoints.
        rewired = join(hooked, neighbor_parents, [*keys, "other"], "left").selectExpr(
            *keys,
            "if(other = parent, node, parent) AS node",
            "coalesce(others_parent, other) AS other",
            "other != parent OR others_parent IS NOT NULL AS moved",
        )
        deduped = (
            _orient_edges_descending(rewired)
            .groupBy(*keys, "node", "other")
            .agg(F.max("moved").alias("moved"))
        )
        edges, edge_metrics = scratch.materialize_measured(
            deduped, moved=F.count_if("moved")
        )
        if not edge_metrics["moved"]:
            return edges.selectExpr(*keys, "node", "other AS root")


def _join_shuffled(
    edges: DataFrame, parents: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    return join_salted(edges, parents.hint("merge"), keys, how)


def _orient_edges_descending(edges: DataFrame) -> DataFrame:
    endpoints = {"node": F.greatest("node", "other"), "other": F.least("node", "other")}
    return edges.filter("node != other").withColumns(endpoints)
