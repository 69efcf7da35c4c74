"""Fit one linear regression per group in a single aggregation.

Each group is reduced to the sums of products of its columns before the shuffle, so group size doesn't
matter. The small system of normal equations is then solved with column expressions, for all groups at once.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is dropped as collinear if earlier features leave at most this fraction of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    ridge: float = 0.0,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return ``cases``, ``weights`` (one field per feature), ``rmse`` and the ``extra`` aggregates per ``keys``.

    The weights minimize the squared residuals plus an L2 penalty scaled by ``ridge``. There is
    no intercept unless a feature is constant. A collinear feature gets weight 0, so
    a solution always exists. Features should be scaled to about 1. If ``ridge`` is nonzero, ``rmse``
    includes the penalty.
    """
    columns = [*features, target]
    n_features = len(features)
    cells = list(combinations_with_replacement(range(n_features + 1), 2))
    penalty = {(i, i): f" + {ridge!r}d" for i in range(n_features)}
    sums = [
        F.expr(
            f"sum({columns[i]} * {columns[j]}){penalty.get((i, j), '')} AS _m{i}_{j}"
        )
        for i, j in cells
    ]
    system = df.groupBy(*keys).agg(F.count("*").alias("cases"), *extra, *sums)
    output_cols = system.columns[: -len(cells)]
    system = system.selectExpr(
        "*",
        *[
            f"{COLLINEARITY_TOLERANCE!r}d * greatest(_m{i}_{i}, cases) AS _least{i}"
            for i in range(n_features)
        ],
    )

    for pivot in range(n_features):
        inverse = F.expr(
            f"if(_m{pivot}_{pivot} > _least{pivot}, 1 / _m{pivot}_{pivot}, 0d)"
        )
        eliminated = {
            f"_m{i}_{j}": F.expr(
                f"_m{i}_{j} - _m{pivot}_{i} * _m{pivot}_{j} * _inverse{pivot}"
            )
            for i, j in cells
            if i > pivot
        }
        system = system.withColumn(f"_inverse{pivot}", inverse).withColumns(eliminated)
    for i in reversed(range(n_features)):
        solved_terms = "".join(
            f" - _m{i}_{j} * _weight{j}" for j in range(i + 1, n_features)
        )
        system = system.withColumn(
            f"_weight{i}", F.expr(f"(_m{i}_{n_features}{solved_terms}) * _inverse{i}")
        )

    weights = ", ".join(f"_weight{i} AS {name}" for i, name in enumerate(features))
    rmse = f"sqrt(try_divide(greatest(_m{n_features}_{n_features}, 0d), cases))"
    return system.selectExpr(
        *output_cols, f"struct({weights}) AS weights", f"{rmse} AS rmse"
    )


def predict(features: Sequence[str], weights: Column | dict[str, float]) -> Column:
    """Return the weighted sum of the features."""
    return sum(F.col(name) * weights[name] for name in features)


def fit_shared_weights(
    df: DataFrame, features: Sequence[str], target: str, ridge: float
) -> dict[str, float]:
    """Fit a single regression over all rows and return its weights, which are all 0 for empty input."""
    weights = fit_least_squares(df, [], features, target, ridge).first().weights
    return {name: weights[name] or 0.0 for name in features}
