"""Profile the schemas and missing values of the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.schemas import STAR_TABLE_SCHEMAS
from swelter.sources.warehouse import Source, open_warehouse

PROFILE_COLUMNS = (
    "table_name",
    "column_name",
    "position",
    "data_type",
    "row_count",
    "null_count",
    "nan_count",
)


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and row, null and NaN counts, in a single scan."""
    column_profiles = [
        F.struct(
            *map(F.lit, (table_name, column, position, data_type)),
            F.count("*"),
            F.count_if(F.isnull(column)),
            F.count_if(
                F.isnan(column) if data_type in ("double", "float") else F.lit(False)
            ),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(F.array(*column_profiles).alias("columns"))
        .select(F.inline("columns"))
        .toDF(*PROFILE_COLUMNS)
    )


def warehouse_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the five star schema tables, using the schemas inferred from storage."""
    warehouse = open_warehouse(spark, source)
    return reduce(
        DataFrame.unionByName,
        [profile_table(name, warehouse.discover(name)) for name in STAR_TABLE_SCHEMAS],
    )
