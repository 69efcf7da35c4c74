"""Prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projection's expressions, once per reference.
    The filter can't be pushed below a generator, so a single-element generator acts as a pushdown barrier.
    """
    barrier_expr = f"inline_outer(array(struct({', '.join(columns)})))"
    return df.withColumns(dict(columns)).selectExpr(
        *[f"`{name}`" for name in df.columns], barrier_expr
    )
