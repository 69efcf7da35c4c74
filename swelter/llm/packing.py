"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import (
    Batches,
    parent_indices,
    packed,
    concat_ranges,
    slice_batches,
)
from swelter.llm.configurations import Plan, plan_sequences
from swelter.llm.frames import with_prefix_sums
from swelter.llm.vocabularies import Encoder, read_vocabulary
from swelter.scratch import Workspace, materialize, workspace
from swelter.session import get_shuffle_partitions

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"

_USES_PER_RUN = 10_000
_PART_TYPE = pa.struct(dict.fromkeys(("length", "start", "end"), pa.int64()))
_LAYOUT_SCHEMA = pa.schema(
    {"first": pa.int64(), "uses": pa.int64(), "parts": pa.list_(_PART_TYPE)}
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str = VOCABULARY,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, the document's ``position`` if given, ``piece`` (0-based chunk index), ``start``,
    ``length``, and the token ``ids`` as little-endian uint32. A null or empty text yields one chunk containing
    only ``eos_id``. Rows with null or duplicate ids are also processed; other columns are ignored.
    """
    vocab_definition = read_vocabulary(vocabulary)
    position_cols = [] if position is None else [position.alias("position")]
    texts = docs.select(F.col("doc_id").cast("bigint"), *position_cols, "text")
    metadata_schema = texts.drop("text").schema

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or Encoder(vocab_definition)
            token_ids, token_counts = encoder.encode(batch["text"])
            n_chunks = token_counts // capacity + 1
            doc_indices, chunk_indices = parent_indices(n_chunks), concat_ranges(
                0, n_chunks
            )
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_indices)
                        for name in metadata_schema.names
                    },
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": packed(
                        np.insert(token_ids, np.cumsum(token_counts), eos_id), lengths
                    ),
                }
            )

    return texts.mapInArrow(
        tokenize,
        f"{metadata_schema.toDDL()}, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk the ``sequence_id`` and ``offset`` at which its ``length`` tokens are packed.

    Sequences are numbered from 0 and filled without gaps. If the chunks have a ``position`` column, nearby
    chunks share a sequence and sequence ids follow that order, so packing preserves a curriculum.
    Otherwise, and to break ties, chunks are ordered by row hash, so the result is deterministic. Other columns
    are passed through and shuffled once; existing ``sequence_id`` and ``offset`` columns are replaced. A length
    that is null or outside 1 to ``capacity`` raises ``ValueError``. Only the length histogram is collected.
    """
    row_hash = F.xxhash64(F.col("piece").cast("string")).alias("draw")
    sort_key = (
        F.struct("piece.position", row_hash)
        if "position" in chunks.columns
        else row_hash
    )
    wrapped = chunks.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("piece")
    )
    with workspace(chunks.sparkSession) as work:
        rows = work.materialize(
            wrapped.withColumns(
                {"turn": sort_key, "row": F.monotonically_increasing_id()}
            )
        )
        slots = _build_slots(plan_sequences(_length_histogram(rows, capacity)), work)
        ranked = with_prefix_sums(
            rows.drop("piece"), work, ["length", "turn"], rank=F.lit(1)
        )
        assigned = work.materialize(
            ranked.join(slots, "rank").select("row", "turn", "sequence", "offset")
        )
        # Order sequences by the sort key of their first chunk, which is also their longest.
        sequence_ids = with_prefix_sums(
            assigned.filter("offset = 0"),
            work,
            ["turn", "sequence"],
            sequence_id=F.lit(1),
        )
        placements = assigned.join(
            sequence_ids.select("sequence", "sequence_id"), "sequence"
        )
        return materialize(
            rows.join(placements, "row").select("piece.*", "sequence_id", "offset")
        )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, in order, with its token ``ids`` and chunk ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("ids")
    partitioned = packed_chunks.repartitionByRange("sequence_id")
    sequences = (
        partitioned.groupBy("sequence_id")
        .agg(parts)
        .sortWithinPartitions("sequence_id")
    )
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("parts.doc_id AS doc_ids"),
        F.expr("parts.offset AS offsets"),
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in chunks.groupBy(length_bin).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces don't have a length from 1 to {capacity}")
    return counts


def _build_slots(plan: Plan, work: Workspace) -> DataFrame:
    """Return the ``sequence`` and ``offset`` of each slot in the plan, with the ``rank`` of the chunk that fills it.

    Slots are ranked by length and then by time, with each configuration's sequences spread evenly over training.
    """
    configurations = work.spark.createDataFrame(
        pa.Table.from_pylist(list(_generate_layouts(plan)), _LAYOUT_SCHEMA)
    )
    runs = configurations.withColumn(
        "run", F.expr(f"explode(sequence(0, uses - 1, {_USES_PER_RUN}))")
    )
    use_index = F.expr(
        f"explode(sequence(run, least(run + {_USES_PER_RUN}, uses) - 1)) AS use"
    )
    sequences = runs.repartition(
        get_shuffle_partitions(work.spark), "first", "run"
    ).select("*", use_index)
    slots = sequences.select("*", F.inline("parts")).selectExpr(
        "length",
        "(use + 0.5D) / uses AS time",
        "first + use AS sequence",
        "explode(sequence(start, end - length, length)) AS offset",
    )
    return with_prefix_sums(slots, work, slots.columns, rank=F.lit(1)).select(
        "rank", "sequence", "offset"
    )


def _generate_layouts(plan: Plan) -> Iterator[dict]:
    """Yield each configuration's ``first`` sequence, number of ``uses`` and offset range for each chunk length."""
    for first_sequence, (configuration, n_uses) in zip(
        accumulate(plan.values(), initial=0), plan.items()
    ):
        bounds = pairwise(
            accumulate((length * count for length, count in configuration), initial=0)
        )
        parts = [
            (length, start, end)
            for (length, _), (start, end) in zip(configuration, bounds)
        ]
        yield {"first": first_sequence, "uses": n_uses, "parts": parts}
