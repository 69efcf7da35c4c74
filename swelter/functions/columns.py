"""Shared helpers for building column expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_not_null(*column_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def is_finite(*values: ColumnOrName) -> Column:
    """Check whether all values are finite. False for NaN, which Spark orders above infinity; nulls propagate."""
    return all_of(
        (value > -math.inf) & (value < math.inf) for value in map(as_column, values)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. Nulls are preserved, and NaN becomes ``upper``."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def sample_stddev(value: ColumnOrName) -> Column:
    """Compute a group's sample standard deviation: null for a single value, exactly 0 if all values are equal."""
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition (the low 33 bits of ``monotonically_increasing_id``)."""
    return F.monotonically_increasing_id() % 2**33
