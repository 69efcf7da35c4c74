"""Skew-tolerant joins of a large DataFrame to a lookup table with one or a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.session import fits_broadcast, get_shuffle_partitions

HOT_KEY_FRACTION = 0.002
MAX_SALTS = 1_024


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    Broadcasts the table if it is small enough, and otherwise falls back to :func:`join_salted`.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return join_salted(rows, table, keys, how)


def join_salted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to spread the rows of hot keys across tasks.

    One pass over the join keys finds those with more than :data:`HOT_KEY_FRACTION` of the rows, of which
    there are at most 500. Their rows are salted, and only their lookup table entries are replicated for each
    salt. Adaptive query execution alone can miss such keys, because it detects skew by size in bytes and
    the rows of one sensor compress well.
    """
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    num_salts = F.when(
        is_hot, min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
