"""Run checkpointed streaming queries that can stop at any point and resume without data loss or duplicates."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swelter.scratch import is_local_mode
from swelter.session import default_settings, get_partitioned_table_settings
from swelter.sources.files import FileSystem
from swelter.sources.ledger import compute_step_boundaries
from swelter.sources.tables import Batch

# State grows with the sensor network, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STEPS_PER_BATCH = 1_000_000_000


@dataclass(frozen=True)
class Run:
    """Starts streaming queries with a checkpoint location (``progress``) and a trigger interval (``every``).

    With ``every``, such as ``"5 minutes"``, the job runs until it is stopped. Otherwise it processes
    all available data and terminates. A ``bounded_source``, such as Kafka, limits its own batch size
    while preserving order, so its batches don't need an extra scan to be split into steps.
    """

    progress: str
    every: str | None = None
    bounded_source: bool = False

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. A batch is replayed if the job fails before checkpointing it.

        Batch IDs restart in a new checkpoint directory, so each directory gets its own writer ID.
        This keeps tables from mistaking a new job's batches for replays.
        """
        writer_id = FileSystem(stream.sparkSession, self.progress).remember(
            f"{self.progress}/writer", uuid4().hex
        )
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, Batch(writer_id, batch_id))
        )
        return self._start(stream, writer.outputMode(output_mode))

    def in_steps(
        self,
        stream: DataFrame,
        order_column: str,
        handler: Callable[[DataFrame, Batch], None],
    ) -> StreamingQuery:
        """Run :meth:`for_each_batch`, splitting a large backlog into bounded steps by ascending ``order_column``.

        Limiting the files per trigger is not enough when order matters, because files written in
        parallel are unordered. A replayed micro-batch resumes at the interrupted step.
        """

        def process_in_steps(batch_df: DataFrame, batch: Batch) -> None:
            fs = FileSystem(batch_df.sparkSession, self.progress)
            boundaries_path = f"{self.progress}/steps/{batch.number}"
            if not fs.exists(boundaries_path):
                fs.remember(
                    boundaries_path,
                    json.dumps(compute_step_boundaries(batch_df, order_column)),
                )
            boundaries = json.loads(fs.read_text(boundaries_path))
            for step, (lower_bound, upper_bound) in enumerate(
                pairwise([None, *boundaries, None])
            ):
                if fs.exists(f"{boundaries_path}.{step}.done"):
                    continue
                step_df = (
                    batch_df
                    if lower_bound is None
                    else batch_df.filter(F.col(order_column) > lower_bound)
                )
                step_df = (
                    step_df
                    if upper_bound is None
                    else step_df.filter(F.col(order_column) <= upper_bound)
                )
                handler(
                    step_df, Batch(batch.writer, batch.number * _STEPS_PER_BATCH + step)
                )
                if upper_bound is not None:
                    fs.create_text(f"{boundaries_path}.{step}.done", "")

        return self.for_each_batch(
            stream, handler if self.bounded_source else process_in_steps
        )

    def append_to_folder(
        self, stream: DataFrame, folder: str, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Append each row to a folder exactly once, using Spark's file sink."""
        return self._start(
            stream, stream.writeStream.format(file_format).option("path", folder)
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        writer_with_trigger = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        spark = stream.sparkSession
        settings = STATE_SETTINGS | get_partitioned_table_settings(spark)
        if is_local_mode(spark):
            # Every state partition writes files in every batch, so Spark's default of 200 overloads a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return writer_with_trigger.option(
                "checkpointLocation", self.progress
            ).start()


def run_into_folder(
    stream: DataFrame,
    output: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Append the stream to ``output/table`` until the query terminates, and return that folder's contents."""
    Run(f"{output}/progress", every).append_to_folder(
        stream, f"{output}/table", file_format
    ).awaitTermination()
    return stream.sparkSession.read.load(f"{output}/table", file_format, stream.schema)
