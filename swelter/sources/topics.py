"""Message topics backed by Kafka or a folder, and streaming reads of folders.

Both topic types yield rows with :data:`swelter.schemas.MESSAGES_SCHEMA`, so jobs can be chained
through either.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import to_utc_ntz
from swelter.operators.messages import payloads_to_messages
from swelter.schemas import (
    MESSAGES_SCHEMA,
    PAYLOADS_SCHEMA,
    TABLE_SCHEMAS,
    column_names,
    parse_column_types,
)
from swelter.sources.files import FileSystem
from swelter.sources.ledger import get_rows_per_step
from swelter.sources.tables import (
    REPLACED,
    REWRITTEN,
    VERSION_COLUMN,
    Batch,
    Manifest,
    Table,
)
from swelter.sources.warehouse import table_path

LANDING_TOPIC = "SENSOR-PAYLOADS"
RAW_TOPIC = "RAW-DATA"
ENRICHED_TOPIC = "TRANSFORMED-DATA"

# Splits a large backlog into separately checkpointed micro-batches. Only for jobs that don't depend on file order.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}

_KAFKA_SCHEME = "kafka://"


class TableReplacedError(RuntimeError):
    """Raised when a stream's source table has been overwritten, invalidating the rows already emitted."""


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    checkpoint_dir: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file, folder or versioned table as a stream, for the job checkpointed at ``checkpoint_dir``.

    A new job reads a table's current snapshot and then any appends. It skips rows rewritten by
    compaction, and fails if the table is overwritten. ``options`` are passed to Spark's file source.
    """
    current_manifest = Manifest()
    if FileSystem(spark, path).is_file(path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    else:
        current_manifest = Table(spark, path).note()
    start_manifest = Manifest(
        **json.loads(
            FileSystem(spark, checkpoint_dir).remember(
                f"{checkpoint_dir}/start", json.dumps(asdict(current_manifest))
            )
        )
    )
    error_message = f"{path} was replaced since this job began to follow it: start again with a new output"
    if current_manifest.last_replaced > start_manifest.first_live:
        raise TableReplacedError(error_message)

    # Declare partition columns last, where Spark puts them, so that the stream can start on an empty table.
    column_types = parse_column_types(schema) | {
        REWRITTEN: "boolean",
        REPLACED: "boolean",
        VERSION_COLUMN: "bigint",
    }
    ordered_columns = sorted(column_types, key=lambda name: name == "date_id")
    reader = spark.readStream.schema(
        ", ".join(f"{name} {column_types[name]}" for name in ordered_columns)
    )
    live_df = (
        reader.options(**(options or {}))
        .parquet(path)
        .filter(F.isnull(VERSION_COLUMN) | start_manifest.is_live())
    )
    is_new = (
        F.when(F.col(VERSION_COLUMN) == start_manifest.first_live, True)
        .when(F.col(REPLACED), F.raise_error(error_message))
        .otherwise(F.isnull(REWRITTEN))
    )
    return live_df.filter(is_new).select(*column_names(schema))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    checkpoint_dir: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table in a warehouse folder as a stream."""
    return stream_folder(
        spark,
        table_path(spark, folder, name),
        TABLE_SCHEMAS[name],
        checkpoint_dir,
        options,
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Messages keep their partition and offset, and are delivered exactly once.

    Each batch is published atomically, so readers see offsets in order unless
    ``options`` limit the files per trigger.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return Table(spark, self.path, MESSAGES_SCHEMA).read()

    def subscribe(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        return stream_folder(
            spark, self.path, MESSAGES_SCHEMA, checkpoint_dir, self.options
        )

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Append messages to the topic, including any extra columns."""
        Table(messages.sparkSession, self.path).append(messages, batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, whose writes are at-least-once."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the topic still retains."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self._subscription(spark))
        )

    def subscribe(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        stream_options = {
            "maxOffsetsPerTrigger": str(get_rows_per_step(spark)),
            **self._subscription(spark),
        }
        return from_kafka_records(
            spark.readStream.load(format="kafka", **stream_options)
        )

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, spark: SparkSession) -> dict[str, str]:
        """Return the source options. ``minPartitions`` splits a hot partition into offset ranges to use all cores."""
        min_partitions = str(spark.sparkContext.defaultParallelism)
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": min_partitions,
            **self._connection(),
        }


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("message_offset"),
        to_utc_ntz("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records, so that a high-volume location doesn't create a hot partition."""
    return messages.select(F.col("payload").alias("value"))


def is_kafka_address(address: str) -> bool:
    return address.startswith(_KAFKA_SCHEME)


def open_topic(
    address: str, default_name: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port][/name]``. Any other address is treated as a folder path."""
    if not is_kafka_address(address):
        return FolderTopic(address, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or default_name, options or {})


def subscribe_payloads(
    spark: SparkSession,
    address: str,
    checkpoint_dir: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream sensor payloads as messages from a landing folder or a gateway's Kafka topic."""
    if is_kafka_address(address):
        return open_topic(address, LANDING_TOPIC, options).subscribe(
            spark, checkpoint_dir
        )
    return payloads_to_messages(
        stream_folder(spark, address, PAYLOADS_SCHEMA, checkpoint_dir, options)
    )
