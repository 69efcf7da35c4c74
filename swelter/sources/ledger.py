"""Process a source incrementally in bounded steps, resuming from where the previous run stopped."""

import json
import math
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.sources.files import FileSystem
from swelter.sources.tables import Batch

STEP_SETTING = "spark.swelter.rowsPerStep"
DEFAULT_ROWS_PER_STEP = 100_000_000


def get_rows_per_step(spark: SparkSession) -> int:
    """Return the approximate number of rows processed between commits, which bounds the work lost on failure."""
    return int(spark.conf.get(STEP_SETTING, None) or DEFAULT_ROWS_PER_STEP)


def compute_step_boundaries(df: DataFrame, order_column: str) -> list[int]:
    """Return the upper bound of ``order_column`` for every step except the last, in ascending order."""
    num_steps = math.ceil(df.count() / get_rows_per_step(df.sparkSession))
    if num_steps <= 1:
        return []
    quantiles = [step / num_steps for step in range(1, num_steps)]
    return sorted(
        set(
            df.agg(
                F.percentile_approx(order_column, quantiles, 100 * num_steps)
            ).first()[0]
        )
    )


class WriteAheadLog:
    """A log of numbered job steps, each recorded before it starts and marked as committed when it completes."""

    def __init__(self, spark: SparkSession, wal_dir: str, writer: str):
        self.folder, self.writer = wal_dir, writer
        self._files = FileSystem(spark, wal_dir)

    def steps(
        self, plan_steps: Callable[[dict], Iterable[dict]]
    ) -> Iterator[tuple[dict, Batch]]:
        """Replay any uncommitted step exactly as logged, then yield the new steps from ``plan_steps``.

        ``plan_steps`` receives the last logged step, or an empty dict if there is none.
        A step is committed when the caller requests the next one.
        """
        step_id = self._files.count_numbered(self.folder)
        last_step = (
            json.loads(self._files.read_text(f"{self.folder}/{step_id}"))
            if step_id
            else {}
        )
        if step_id and not self._files.exists(f"{self.folder}/{step_id}.done"):
            yield from self._run(last_step, step_id)
        for step_id, step in enumerate(plan_steps(last_step), start=step_id + 1):
            yield from self._run(
                json.loads(
                    self._files.remember(f"{self.folder}/{step_id}", json.dumps(step))
                ),
                step_id,
            )

    def _run(self, step: dict, step_id: int) -> Iterator[tuple[dict, Batch]]:
        yield step, Batch(self.writer, step_id)
        self._files.create_text(f"{self.folder}/{step_id}.done", "")


def iter_new_message_batches(
    messages_df: DataFrame, wal_dir: str
) -> Iterator[tuple[DataFrame, Batch]]:
    """Yield the messages after the offsets committed in ``wal_dir``, in batches numbered from 1."""

    def plan_steps(last_step: dict) -> Iterator[dict]:
        start_offsets = last_step.get("until", {})
        new_df = _filter_after_offsets(messages_df, start_offsets)
        latest_offsets = dict(
            new_df.groupBy(F.col("topic_partition").cast("string"))
            .agg(F.max("message_offset"))
            .collect()
        )
        for boundary in (
            [*compute_step_boundaries(new_df, "message_offset"), math.inf]
            if latest_offsets
            else []
        ):
            end_offsets = start_offsets | {
                partition: max(
                    min(latest, boundary), start_offsets.get(partition, -math.inf)
                )
                for partition, latest in latest_offsets.items()
            }
            yield {"after": start_offsets, "until": end_offsets}
            start_offsets = end_offsets

    for step, batch in WriteAheadLog(
        messages_df.sparkSession, wal_dir, "offsets"
    ).steps(plan_steps):
        start_offsets, end_offsets, offset = (
            step["after"],
            step["until"],
            F.col("message_offset"),
        )
        # Literal bounds allow predicate pushdown, so the scan skips data outside this step.
        min_offset = (
            min(start_offsets.values())
            if start_offsets.keys() == end_offsets.keys()
            else -(2**63)
        )
        in_range = offset.between(min_offset, max(end_offsets.values())) & (
            offset <= _lookup_partition_offset(end_offsets)
        )
        yield _filter_after_offsets(messages_df, start_offsets).filter(in_range), batch


def _filter_after_offsets(messages_df: DataFrame, offsets: dict[str, int]) -> DataFrame:
    return messages_df.filter(
        F.coalesce(
            F.col("message_offset") > _lookup_partition_offset(offsets), F.lit(True)
        )
    )


def _lookup_partition_offset(offsets: dict[str, int]) -> Column:
    return F.from_json(F.lit(json.dumps(offsets)), "map<string, bigint>")[
        F.col("topic_partition").cast("string")
    ]
