"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from swelter.scratch import Workspace

MAX_FILTER_WORDS = 1 << 20


def row_key(*extra_columns: str) -> Column:
    """Build a compact ``key`` for joining results back to their source rows without carrying the text.

    The key is never null. A hash of ``text`` and ``extra_columns`` distinguishes rows with a null or duplicate ``doc_id``.
    """
    return F.struct(
        "doc_id", F.xxhash64("text", F.isnull("text"), *extra_columns).alias("content")
    ).alias("key")


def stored_order(df: DataFrame) -> Column:
    """Return a sort key that restores the order in which Spark wrote the rows, regardless of file read order."""
    try:
        df.select(F.input_file_name())
    except AnalysisException:
        # Joined rows have no single input file, so fall back to partition order.
        return F.monotonically_increasing_id()
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("bigint")
    return F.array(
        part_number, F.input_file_block_start(), F.monotonically_increasing_id()
    )


def repartition_round_robin(
    df: DataFrame, id_column: str, n_partitions: int
) -> DataFrame:
    """Assign consecutive ids to consecutive partitions, avoiding the skew from hash-partitioning a few large groups."""
    return df.repartitionById(
        n_partitions, F.pmod(id_column, F.lit(n_partitions)).cast("int")
    )


def deduplicate_by_row_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep one row per :func:`row_key`, nested in a ``row`` struct to avoid name collisions with operator columns."""
    keyed = docs.select(row_key(*extra_columns), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json(F.col("row").dropFields("text")))
    )
    return keyed.withColumn("number", row_number).filter("number = 1").drop("number")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row for each :func:`row_key` that matches a ``key`` in ``keys``."""
    return (
        deduplicate_by_row_key(docs)
        .join(keys.select("key"), "key", "left_semi")
        .select("row.*")
    )


def prefilter_by_key_bitmap(docs: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Prefilter ``docs`` to rows whose :func:`row_key` matches a ``key`` in ``keys``, without shuffling them.

    The keys are hashed into a broadcast bitmap of at most :data:`MAX_FILTER_WORDS` 64-bit words.
    The result contains every match and may contain false positives.
    """
    n_words = min(n_keys // 2 + 1, MAX_FILTER_WORDS)

    def word_index(key: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(n_words))

    def bit_mask(key: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.xxhash64(key).bitwiseAND(63).cast("int"),
        )

    key = F.col("key")
    bitmap = keys.groupBy(word_index(key).alias("word")).agg(
        F.bit_or(bit_mask(key)).alias("bits")
    )
    is_set = (word_index(key) == F.col("word")) & (
        bit_mask(key).bitwiseAND(F.col("bits")) != 0
    )
    keyed = docs.select(row_key(), F.struct("*").alias("row"))
    return keyed.join(F.broadcast(bitmap), is_set, "left_semi").select("row.*")


def with_prefix_sums(
    df: DataFrame,
    scratch: Workspace,
    order_by: Sequence[Column | str],
    **amounts: Column
) -> DataFrame:
    """Add a column for each of ``amounts`` holding its exclusive prefix sum, ordered by ``order_by``.

    The rows are range-partitioned and materialized so that retried tasks see the same ranges.
    Each range is summed in its own task, and only the per-range totals are collected to the driver.
    """
    partitioned = (
        df.withColumns(amounts)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    partitioned = scratch.materialize(partitioned)
    range_sums = partitioned.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    totals = {row["_range"]: row for row in range_sums.collect()}
    n_ranges = max(totals, default=0) + 1
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def prefix_sum(name: str) -> Column:
        offsets = accumulate(
            (totals[i][name] if i in totals else 0 for i in range(n_ranges)), initial=0
        )
        offsets_array = F.from_json(
            F.lit(json.dumps(list(offsets))),
            ArrayType(range_sums.schema[name].dataType),
        )
        return offsets_array[F.col("_range")] + F.coalesce(
            F.sum(name).over(preceding_window), F.lit(0)
        )

    repartitioned = partitioned.repartitionById(n_ranges, "_range")
    return repartitioned.withColumns({name: prefix_sum(name) for name in amounts}).drop(
        "_range"
    )
