"""Read and write relational database tables over JDBC."""

import logging
import math
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from swelter.schemas import LEGACY_LONGITUDE_COLUMN, TABLE_SCHEMAS, parse_column_types
from swelter.scratch import materialize, workspace
from swelter.sources.ledger import WriteAheadLog, get_rows_per_step
from swelter.sources.tables import Batch

DEFAULT_INSERT_BATCH_SIZE = 100
FETCH_SIZE = 10_000
MAX_INSERT_ATTEMPTS = 3

log = logging.getLogger(__name__)


def is_database_url(url: str) -> bool:
    return url.startswith("jdbc:")


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    Concurrent writers can commit higher ids before lower ones. An incremental reader therefore
    waits ``settle_seconds`` before fetching up to the highest id it saw. Set this longer than the
    time a loader takes to write one batch.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    settle_seconds: float = 0.0

    def read(
        self,
        spark: SparkSession,
        table: str,
        above_id: int | None = None,
        until_id: int | None = None,
    ) -> DataFrame:
        """Read a table with its inferred schema, in parallel id ranges if it has an ``id`` column."""
        reader = self._reader(spark).option("dbtable", table)
        df = reader.load()
        if "id" not in df.columns:
            return df
        min_id, max_id = self.id_range(spark, table)
        if min_id is not None:
            max_id = max_id if until_id is None else until_id
            min_id = min(min_id if above_id is None else above_id, max_id)
            partition_options = {
                "lowerBound": min_id,
                "upperBound": max_id,
                "numPartitions": self.connections,
            }
            df = reader.options(partitionColumn="id", **partition_options).load()
        df = df if above_id is None else df.filter(F.col("id") > above_id)
        return df if until_id is None else df.filter(F.col("id") <= until_id)

    def id_range(
        self, spark: SparkSession, table: str
    ) -> tuple[int | None, int | None]:
        """Return a table's minimum and maximum ``id``, pushing the query down to the database."""
        return self._ask(
            spark, f'SELECT MIN("id") AS lowest, MAX("id") AS highest FROM {table}'
        )

    def count_above(self, spark: SparkSession, table: str, above_id: int) -> int:
        """Count rows with an ``id`` greater than ``above_id``, pushing the query down to the database."""
        return self._ask(
            spark, f'SELECT COUNT(*) AS total FROM {table} WHERE "id" > {above_id:d}'
        )[0]

    def insert_once(
        self,
        df: DataFrame,
        table: str,
        above_id: int,
        batch_size: int = DEFAULT_INSERT_BATCH_SIZE,
    ) -> None:
        """Idempotently insert ``df``, skipping ids already in the table. Every ``id`` must exceed ``above_id``.

        Each task commits its own rows. If an executor is lost just after committing, the retried
        task fails on the table's primary key, and the next attempt inserts only the missing rows.
        """
        spark = df.sparkSession
        jdbc_options = {
            "url": self.url,
            "dbtable": table,
            "batchsize": batch_size,
            **self.options,
        }
        for attempt in range(1, MAX_INSERT_ATTEMPTS + 1):
            missing_df = df
            max_id = self.id_range(spark, table)[1]
            if max_id is not None and max_id > above_id:
                missing_df = df.join(
                    self.read(spark, table, above_id).select("id"), "id", "left_anti"
                )
            # Range-partition so that each connection writes its own contiguous range of the primary key index.
            sorted_df = missing_df.repartitionByRange(
                self.connections, "id"
            ).sortWithinPartitions("id")
            try:
                sorted_df.write.save(format="jdbc", mode="append", **jdbc_options)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == MAX_INSERT_ATTEMPTS:
                    raise
                log.warning(
                    "attempt %d to insert into %s failed; inserting what is missing",
                    attempt,
                    table,
                )

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Run one statement that Spark's JDBC source can't express, such as declaring a primary key."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = getattr(spark._jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def _ask(self, spark: SparkSession, query: str) -> tuple:
        row = self._reader(spark).option("query", query).load().first()
        return tuple(None if value is None else int(value) for value in row)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        jdbc_options = {
            "url": self.url,
            "fetchsize": FETCH_SIZE,
            "preferTimestampNTZ": True,
            **self.options,
        }
        return spark.read.format("jdbc").options(**jdbc_options)


class DatabaseWarehouse:
    """A star schema stored in a relational database."""

    def __init__(self, spark: SparkSession, database: Database):
        self.spark = spark
        self.database = database

    def discover(self, name: str) -> DataFrame:
        return self.database.read(self.spark, name)

    def table(self, name: str) -> DataFrame:
        return _cast_to_schema(self.discover(name), name)

    def dimension(self, name: str) -> DataFrame:
        """Materialize a dimension in shared storage, because Spark has no size statistics for JDBC tables."""
        return materialize(self.table(name))

    def new_rows(self, name: str, wal_dir: str) -> Iterator[tuple[DataFrame, Batch]]:
        """Yield batches of rows with ids above the high-water mark logged in ``wal_dir``, fetching each batch once."""

        def plan_steps(last_step: dict) -> list[dict]:
            min_id, max_id = self.database.id_range(self.spark, name)
            if max_id is None or max_id <= (
                last_id := last_step.get("until", min_id - 1)
            ):
                return []
            time.sleep(self.database.settle_seconds)
            num_steps = (
                math.ceil(
                    self.database.count_above(self.spark, name, last_id)
                    / get_rows_per_step(self.spark)
                )
                or 1
            )
            bounds = [
                last_id + (max_id - last_id) * step // num_steps
                for step in range(num_steps + 1)
            ]
            return [{"after": start, "until": end} for start, end in pairwise(bounds)]

        for step, batch in WriteAheadLog(self.spark, wal_dir, "ids").steps(plan_steps):
            df = _cast_to_schema(
                self.database.read(self.spark, name, step["after"], step["until"]), name
            )
            with workspace(self.spark) as temp_workspace:
                yield temp_workspace.materialize(df), batch


def _cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast to the table's declared schema, converting ``NUMERIC`` measures to double and ``INTEGER`` ids to bigint."""
    df = df.withColumnRenamed(LEGACY_LONGITUDE_COLUMN, "longitude")
    if dict(df.dtypes).get("time_id", "").startswith("timestamp"):
        # Spark reads a TIME column as that time of day on 1970-01-01.
        df = df.withColumn(
            "time_id", F.substring(F.col("time_id").cast("string"), 12, 8)
        )
    column_types = parse_column_types(TABLE_SCHEMAS[table_name])
    return df.select(
        *[
            F.col(column).cast(data_type).alias(column)
            for column, data_type in column_types.items()
        ]
    )
