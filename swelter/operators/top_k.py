"""Select the top k rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.columns import ColumnOrName

NUM_SALT_BUCKETS = 256


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``order``, which must be unique, with a 1-based rank in ``place``.

    Each group is ranked within up to :data:`NUM_SALT_BUCKETS` salt buckets before the final ranking, so no
    task sorts a whole group. The salt is derived from the input partition ID, which lets Spark limit each
    partition to ``k`` rows per group before the shuffle.
    """
    salted_window = Window.partitionBy(*keys, "_heat").orderBy(*order)
    final_window = Window.partitionBy(*keys).orderBy(*order)
    ranked = rows.withColumn("_heat", F.spark_partition_id() % NUM_SALT_BUCKETS)
    for window in (salted_window, final_window):
        ranked = ranked.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= k
        )
    return ranked.drop("_heat")
