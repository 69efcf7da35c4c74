"""Read the warehouse's star schema and feed tables by name."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.star import Star
from swelter.schemas import (
    FACTS_SCHEMA,
    LEGACY_LONGITUDE_COLUMN,
    LOCATIONS_SCHEMA,
    TABLE_SCHEMAS,
    column_names,
    parse_column_types,
)
from swelter.sources.database import Database, DatabaseWarehouse, is_database_url
from swelter.sources.files import FileSystem
from swelter.sources.tables import Table


class Warehouse(Protocol):
    """Interface for reading tables by name, independent of the storage backend."""

    def discover(self, name: str) -> DataFrame:
        """Read a table as is, with the schema inferred from storage."""

    def table(self, name: str) -> DataFrame:
        """Read a table with the columns and types defined in :mod:`swelter.schemas`."""

    def dimension(self, name: str) -> DataFrame:
        """Read a :meth:`table` with size statistics, so that Spark broadcasts it in joins only when it is small."""


class FolderWarehouse:
    """A warehouse that stores each table as a Parquet file, folder or versioned table at ``<name>`` or ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def path(self, name: str) -> str:
        candidates = [f"{self.folder}/{name}", f"{self.folder}/{name}.parquet"]
        existing_paths = [path for path in candidates if self._files.exists(path)]
        if len(existing_paths) != 1:
            raise FileNotFoundError(
                f"expected exactly one of {' and '.join(candidates)}, but found {len(existing_paths)}"
            )
        return existing_paths[0]

    def discover(self, name: str) -> DataFrame:
        return self._read(name, schema=None)

    def table(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        if schema != LOCATIONS_SCHEMA:
            return self._read(name, schema).select(*column_names(schema))
        locations_df = self._read(name, f"{schema}, {LEGACY_LONGITUDE_COLUMN} double")
        return locations_df.withColumn(
            "longitude", F.coalesce("longitude", LEGACY_LONGITUDE_COLUMN)
        ).drop(LEGACY_LONGITUDE_COLUMN)

    def dimension(self, name: str) -> DataFrame:
        return self.table(name)

    def _read(self, name: str, schema: str | None) -> DataFrame:
        path = self.path(name)
        if not self._files.is_file(path):
            versioned_table = Table(self.spark, path, schema)
            if versioned_table.exists():
                return versioned_table.read()
        return self.spark.read.load(
            path, format="parquet", schema=schema, mergeSchema=True
        )


# A folder of Parquet tables, a JDBC URL, or a database with its connection settings.
Source = str | Database


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open the folder or database warehouse at ``source``."""
    if isinstance(source, Database):
        return DatabaseWarehouse(spark, source)
    if is_database_url(source):
        return DatabaseWarehouse(spark, Database(source))
    return FolderWarehouse(spark, source)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table by name, with its standard schema."""
    return open_warehouse(spark, source).table(name)


def read_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the fact table."""
    return read_table(spark, source, "weather_data")


def read_facts_with_all_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Read the fact table with every stored column, for jobs that copy it."""
    facts_df = open_warehouse(spark, source).discover("weather_data")
    return facts_df.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in parse_column_types(FACTS_SCHEMA).items()
        }
    )


def read_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Read the location dimension for use in joins."""
    return open_warehouse(spark, source).dimension("location_dimension")


def read_star(
    spark: SparkSession, source: Source, facts: DataFrame | None = None
) -> Star:
    """Read the star schema: the four dimensions and the fact table, or ``facts`` if given."""
    warehouse = open_warehouse(spark, source)
    return Star(
        facts=warehouse.table("weather_data") if facts is None else facts,
        locations=warehouse.dimension("location_dimension"),
        times=warehouse.dimension("time_dimension"),
        dates=warehouse.dimension("date_dimension"),
        warnings=warehouse.dimension("warning_dimension"),
    )


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table in a warehouse folder."""
    return FolderWarehouse(spark, folder).path(name)
