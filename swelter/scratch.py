"""Scratch space for intermediate results on the cluster's shared storage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from swelter.session import default_settings
from swelter.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once the result is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share one machine and one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="swelter-")).as_uri()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/swelter/{prefix}-{uuid4().hex}"


class Workspace:
    """A unique scratch directory for intermediate tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = make_scratch_path(spark, "step")

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to shared storage once and return a DataFrame that reads the result.

        Unlike caching, this survives executor loss, truncates the lineage, and gives the
        optimizer accurate size statistics for choosing between broadcast and shuffle joins.
        """
        path = f"{self.folder}/{uuid4().hex}"
        with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def materialize_measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Run :meth:`materialize` and collect the named aggregates over all rows in the same pass."""
        observation = Observation()
        observed_df = rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return self.materialize(observed_df), observation.get


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Use :func:`materialize` for results that must outlive it."""
    temp_workspace = Workspace(spark)
    with FileSystem(spark, temp_workspace.folder).temporary_folder(
        temp_workspace.folder
    ):
        yield temp_workspace


def materialize(rows: DataFrame) -> DataFrame:
    """Run :meth:`Workspace.materialize` in a directory that is not cleaned up."""
    return Workspace(rows.sparkSession).materialize(rows)


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :meth:`Workspace.materialize_measured` in a directory that is not cleaned up."""
    return Workspace(rows.sparkSession).materialize_measured(rows, **aggregates)
