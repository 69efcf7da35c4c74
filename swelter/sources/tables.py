"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a hidden staging folder that is then renamed to ``version=N``. Readers never see
a partial write, and a failed job leaves the table unchanged. A manifest in each version records the
streaming batches committed so far, so that replayed batches are skipped. Committed files are never
modified or deleted. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swelter.schemas import column_names, parse_column_types
from swelter.session import cached, default_settings, get_partitioned_table_settings
from swelter.sources.files import FileSystem

VERSION_COLUMN = "version"
SEGMENT_COLUMN = "segment"
NUM_HASH_SEGMENTS = 8

# Marker columns that tell streaming readers which rows came from a compaction or an overwrite, respectively.
REWRITTEN, REPLACED = "_rewritten", "_replaced"

_MANIFEST_FILE = "_note.json"
# Folder with an empty marker file for every version except the latest, used to find the latest without a full listing.
_PASSED = "_passed"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """The idempotency key of a write: a writer ID and that writer's monotonically increasing batch number."""

    writer: str
    number: int


@dataclass
class Manifest:
    """Metadata describing a table's contents as of one version."""

    version: int = 0
    first_live: int = 1
    last_replaced: int = 0
    deleted: list[str] = field(default_factory=list)
    columns: dict[str, str] = field(default_factory=dict)
    segments: dict[str, int] | None = None
    batches: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number

    def is_live(self) -> Column:
        """Return a predicate matching the rows that are live in this version and all rows written later."""
        not_deleted = [f"({condition}) IS NOT TRUE" for condition in self.deleted]
        return F.expr(
            " AND ".join([f"{VERSION_COLUMN} >= {self.first_live}", *not_deleted])
        )


class Table:
    """A versioned table supporting append and overwrite. Without a ``schema``, reads return every stored column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._files = FileSystem(spark, self.path)

    def note(self) -> Manifest:
        """Return the latest manifest. Version 0 means the table has never been written to."""
        latest_version = self._files.count_numbered(f"{self.path}/{_PASSED}")
        while self._files.exists(self._folder(latest_version + 1)):
            latest_version += 1
        return (
            Manifest(
                **json.loads(
                    self._files.read_text(
                        f"{self._folder(latest_version)}/{_MANIFEST_FILE}"
                    )
                )
            )
            if latest_version
            else Manifest()
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.note().version > 0

    def read(self, where: str = "true") -> DataFrame:
        """Return a snapshot that is isolated from later writes. ``where`` may reference the ``version`` column."""
        manifest = self.note()
        if manifest.segments is not None:
            return self._scan(
                self._segment_folders(manifest.segments), manifest, F.expr(where)
            )
        folders = [
            self._folder(version)
            for version in range(manifest.first_live, manifest.version + 1)
        ]
        return self._scan(folders, manifest, manifest.is_live() & F.expr(where))

    def superseded_folders(self) -> list[str]:
        """List the version folders with no live rows. Only in-flight jobs and lagging streams still read them."""
        manifest = self.note()
        live_versions = (
            range(manifest.first_live, manifest.version)
            if manifest.segments is None
            else set(manifest.segments.values())
        )
        stored_versions = map(
            int, self._files.partition_values(self.path, VERSION_COLUMN)
        )
        return [
            self._folder(version)
            for version in stored_versions
            if version < manifest.version and version not in live_versions
        ]

    def append(
        self, df: DataFrame, batch: Batch | None = None, last_id: int | None = None
    ) -> None:
        """Append ``df`` unless it is empty or ``batch`` is already committed. ``last_id`` is the highest ID so far."""
        manifest = self._note_for_writing()
        observation = Observation()
        if manifest.holds(batch):
            return
        with self._staged(
            df.observe(observation, F.count("*").alias("rows")), manifest
        ) as staged_path:
            if observation.get["rows"]:
                manifest.last_id = last_id
                self._publish(staged_path, manifest, batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df`` unless ``batch`` is already committed. Existing streaming readers then fail."""
        manifest = self._note_for_writing()
        if not manifest.holds(batch):
            new_manifest = Manifest(
                manifest.version,
                manifest.version + 1,
                manifest.version + 1,
                batches=manifest.batches,
            )
            with self._staged(
                df, new_manifest, REPLACED if manifest.version else None
            ) as staged_path:
                self._publish(staged_path, new_manifest, batch)

    def rewrite(
        self, df: DataFrame, manifest: Manifest, verify: Callable[[DataFrame], None]
    ) -> None:
        """Rewrite the snapshot at ``manifest`` into new files. Streams that already read its rows skip these files.

        ``verify`` checks the staged data and raises to abort the commit. Any write since ``manifest`` also aborts it.
        """
        self._note_for_writing()
        new_manifest = replace(manifest, first_live=manifest.version + 1, deleted=[])
        with self._staged(
            df, new_manifest, REWRITTEN if manifest.version else None
        ) as staged_path:
            verify(self._scan([staged_path], new_manifest, base=staged_path))
            self._publish(staged_path, new_manifest)

    def delete(self, where: str, batch: Batch) -> None:
        """Soft-delete the current rows matching ``where``, without modifying data files. A later rewrite drops them."""
        manifest = self._note_for_writing()
        if not manifest.holds(batch):
            manifest.deleted.append(
                f"{VERSION_COLUMN} <= {manifest.version} AND ({where})"
            )
            with self._staged(self._scan([], manifest), manifest) as staged_path:
                self._publish(staged_path, manifest, batch)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version:09d}"

    def _segment_folders(self, segments: dict[str, int]) -> list[str]:
        return [
            f"{self._folder(version)}/{SEGMENT_COLUMN}={name}"
            for name, version in segments.items()
        ]

    def _scan(
        self,
        folders: list[str],
        manifest: Manifest,
        predicate: Column | str = "true",
        base: str | None = None,
    ) -> DataFrame:
        column_types = (
            parse_column_types(self.schema) if self.schema else manifest.columns
        )
        read_schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in (column_types | {VERSION_COLUMN: "bigint"}).items()
        )
        reader = (
            self.spark.read.option("basePath", base or self.path)
            if folders
            else self.spark.read
        )
        with default_settings(self.spark, get_partitioned_table_settings(self.spark)):
            return (
                reader.load(folders, "parquet", read_schema)
                .filter(predicate)
                .selectExpr(*[f"`{name}`" for name in column_types])
            )

    def _note_for_writing(self) -> Manifest:
        manifest = self.note()
        if not manifest.version and self._files.has_visible_entries(self.path):
            raise FileExistsError(
                f"{self.path} holds other data, which a table written there would hide"
            )
        return manifest

    @contextmanager
    def _staged(
        self, df: DataFrame, manifest: Manifest, marker_column: str | None = None
    ) -> Iterator[str]:
        """Stage ``df`` and record its columns in ``manifest``. The staged files are deleted on exit unless committed."""
        df = df.select(*column_names(self.schema)) if self.schema else df
        manifest.columns = manifest.columns | dict(df.dtypes)
        staging_dir = f"{self.path}/_staging/{uuid4().hex}"
        with self._files.temporary_folder(staging_dir):
            marked_df = (
                df.withColumn(marker_column, F.lit(True)) if marker_column else df
            )
            with default_settings(
                df.sparkSession,
                get_partitioned_table_settings(self.spark) if self.partition_by else {},
            ):
                marked_df.write.partitionBy(*self.partition_by).parquet(
                    f"{staging_dir}/rows"
                )
            yield f"{staging_dir}/rows"

    def _publish(
        self, staged_path: str, manifest: Manifest, batch: Batch | None = None
    ) -> None:
        if manifest.version:
            self._files.remember(f"{self.path}/{_PASSED}/{manifest.version}", "")
        manifest.version += 1
        if batch:
            manifest.batches[batch.writer] = batch.number
        self._files.create_text(
            f"{staged_path}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        self._files.rename(staged_path, self._folder(manifest.version))
        log.info("%s is at version %d", self.path, manifest.version)


class UpsertTable(Table):
    """A table whose upserts rewrite only the affected segments, so merge cost does not grow with history.

    Rows are partitioned by the string column ``segment``: a calendar period such as ``2024-2``,
    or a :func:`hash_segment`. Files are sorted by the first column, which readers usually filter on.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, f"{schema}, {SEGMENT_COLUMN} string", [SEGMENT_COLUMN]
        )

    def upsert(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch,
        clustered: bool = False,
    ) -> None:
        """Merge ``changes`` into the affected segments unless ``batch`` is already committed.

        ``combine`` reduces existing and changed rows to one row per key. ``changes`` must already
        have one row per key. If they are ``clustered``, with few segments per Spark partition, the
        initial load skips the extra shuffle.
        """
        manifest = self._note_for_writing()
        if manifest.holds(batch):
            return
        with cached(changes) if manifest.segments else nullcontext():
            merged_df = (
                combine(changes.unionByName(self._touched_by(changes, manifest)))
                if manifest.segments
                else changes
            )
            if manifest.segments or not clustered:
                # Rebalance so that a small segment is written as one file and a large one is split across tasks.
                merged_df = merged_df.hint("rebalance", SEGMENT_COLUMN)
            sorted_df = merged_df.sortWithinPartitions(
                SEGMENT_COLUMN, column_names(self.schema)[0]
            )
            with self._staged(sorted_df, manifest) as staged_path:
                if written_segments := self._files.partition_values(
                    staged_path, SEGMENT_COLUMN
                ):
                    manifest.segments = (manifest.segments or {}) | dict.fromkeys(
                        written_segments, manifest.version + 1
                    )
                    self._publish(staged_path, manifest, batch)

    def _touched_by(self, changes: DataFrame, manifest: Manifest) -> DataFrame:
        """Read the segments affected by ``changes``. Only their names are collected, and the calendar bounds their number."""
        affected_segments = {
            row[SEGMENT_COLUMN]
            for row in changes.select(SEGMENT_COLUMN).distinct().collect()
        } & manifest.segments.keys()
        return self._scan(
            self._segment_folders(
                {name: manifest.segments[name] for name in affected_segments}
            ),
            manifest,
        )


def hash_segment(key: str) -> Column:
    """Return the hash bucket of ``key``, used as the segment in tables with one row per key and no date partitioning."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_HASH_SEGMENTS)).cast("string")
