"""Least-squares estimation of a graph's node values from the differences measured along its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.scratch import Workspace, materialize, workspace

_STATE_COLUMNS = ("degree", "value", "residual", "direction", "image")


def fit_node_values(edges: DataFrame, ridge: float, tolerance: float) -> DataFrame:
    """Fit a ``value`` per ``node`` to minimize Σ (difference − value(node) + value(other))² + ridge · Σ value².

    ``edges`` holds each pair once. The minimizer solves (L + ridge · I) x = b, where L is the graph
    Laplacian. This uses the Chronopoulos and Gear (1989) variant of conjugate gradients with a diagonal
    preconditioner: each iteration is one join and one aggregation, and its inner products are collected
    as observed metrics during materialization. Each value's error is at most the largest residual divided
    by ``ridge``, so iteration stops once that bound is within ``tolerance``. ``degree`` counts a node's edges.
    """
    if ridge <= 0:
        raise ValueError("ridge must be positive, or the values aren't unique")
    with workspace(edges.sparkSession) as scratch:
        return materialize(_solve(edges, ridge, tolerance, scratch))


def _solve(
    edges: DataFrame, ridge: float, tolerance: float, scratch: Workspace
) -> DataFrame:
    symmetrize_expr = "stack(2, node, other, difference, other, node, -difference) AS (node, other, difference)"
    adjacency = scratch.materialize(edges.selectExpr(symmetrize_expr))
    totals = adjacency.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("difference").alias("residual")
    )
    nodes = totals.withColumns(
        dict.fromkeys(("value", "direction", "image"), F.lit(0.0))
    )

    degree, value, residual, direction, image = map(F.col, _STATE_COLUMNS)
    scaled = residual / (degree + ridge)
    # Matrix-vector product with ``scaled``: the diagonal term is the residual, and the neighbors supply the rest.
    matvec = residual - F.col("received")
    state_aggs = [F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "received")]
    metrics = {
        "size": F.sum(residual * scaled),
        "curvature": F.sum(matvec * scaled),
        "worst": F.max(F.abs(residual)),
    }

    gamma, alpha = float("inf"), 1.0
    while True:
        messages = adjacency.join(
            nodes.select(F.col("node").alias("other"), scaled.alias("received")),
            "other",
        )
        combined = nodes.unionByName(
            messages.select("node", "received"), allowMissingColumns=True
        )
        nodes, observed = scratch.materialize_measured(
            combined.groupBy("node").agg(*state_aggs), **metrics
        )
        if not (observed["worst"] or 0.0) > ridge * tolerance:
            return nodes.select("node", "degree", "value")
        beta = observed["size"] / gamma
        gamma = observed["size"]
        alpha = gamma / (observed["curvature"] - beta * gamma / alpha)
        with_direction = nodes.withColumns(
            {"direction": scaled + direction * beta, "image": matvec + image * beta}
        )
        updates = {
            "value": value + direction * alpha,
            "residual": residual - image * alpha,
        }
        nodes = with_direction.withColumns(updates).drop("received")
