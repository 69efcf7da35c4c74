"""Blocking for the similarity join: assign documents to small overlapping groups so every similar pair shares one.

Prefix filtering orders shingles by document frequency, so two similar sets share one of their rarest
shingles. Each shingle maps to a *canopy*, identified by the first document containing it, and a document
is assigned to the canopies of its rarest shared shingles. Near-duplicates need few canopies because their
shingles mostly occur in the same documents, and a document with many unique shingles gets none.

Counting with one row per shingle would shuffle many times the input size. Instead, each chunk of
documents emits one packed record of partial counts per hash bucket, and gets back results for only its
shared shingles. A frequent shingle costs one entry per chunk, regardless of how many documents contain it.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import (
    Batches,
    groups,
    parent_indices,
    packed,
    concat_ranges,
    slice_batches,
    run_start_mask,
    unpack_arrays,
)
from swelter.llm.frames import repartition_round_robin, row_key
from swelter.llm.shingles import compute_shingle_sets
from swelter.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 12 << 20
# A slice of this size has at most 4,096 rows, so row indices and counts fit in 16 bits.
CHUNK_BYTES = 4 << 20

_SHINGLE_COUNTS_SCHEMA = (
    "chunk bigint, bucket bigint, keys binary, rows binary, counts binary"
)
_MULTI_ROW_SENTINEL = 0xFFFF


def assign_canopies(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``key``, the ``size`` and 128-bit ``set_id`` of its shingle set, and its ``canopies``.

    Each ``canopy`` has a ``reach``: the maximum overlap with a set whose rarest shared shingle maps to
    that canopy. Partitions are sorted first so that chunk boundaries are deterministic across task retries.
    """
    texts = docs.select(row_key(), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = max(4 * n_partitions, n_bytes // TEXT_BYTES_PER_BUCKET)

    def count_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=CHUNK_BYTES):
            yield from _count_chunk_shingles(
                batch["key"],
                compute_shingle_sets(batch["text"], shingle_size),
                n_buckets,
            )

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, groups(batches, ["bucket"])):
            yield (
                batch
                if batch["bucket"][0].as_py() < 0
                else _find_shared_shingles(batch).cast(batch.schema)
            )

    def select_canopies(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in groups(batches, ["chunk"]):
            # Duplicate rows can produce identical chunks with identical stats. Deduplicate, then emit once per copy.
            stats, n_copies = [], 0
            for batch in chunk:
                buckets = batch["bucket"].to_numpy()
                stats.append(batch.filter(run_start_mask(buckets)))
                n_copies += np.count_nonzero(buckets < 0)
            stats = pa.concat_batches(stats)
            yield from [
                _assign_chunk_canopies(
                    stats.filter(run_start_mask(stats["bucket"].to_numpy())), threshold
                )
            ] * n_copies

    partial_counts = texts.sortWithinPartitions("key").mapInArrow(
        count_shingles, _SHINGLE_COUNTS_SCHEMA
    )
    merged = (
        repartition_round_robin(partial_counts, "bucket", n_partitions)
        .sortWithinPartitions("bucket")
        .mapInArrow(merge_counts, _SHINGLE_COUNTS_SCHEMA)
    )
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, set_id binary, size bigint, canopies array<struct<canopy bigint, reach bigint>>"
    return (
        merged.repartition("chunk")
        .sortWithinPartitions("chunk", "bucket")
        .mapInArrow(select_canopies, schema)
    )


def _count_chunk_shingles(
    row_keys: pa.Array, shingle_sets: list[np.ndarray], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit the 32-bit truncated hash, first row index and row count of each distinct shingle in a chunk.

    Shingles whose truncated hashes collide are counted together, which changes their order but loses no matches.
    Chunk metadata is emitted under a negative bucket id, along with all row indices of multi-row shingles.
    """
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    set_ids = list(map(xxhash.xxh3_128_digest, shingle_sets))
    chunk_id = xxhash.xxh3_64_intdigest(repr(row_keys.to_pylist()).encode()) >> 2
    hashes = np.concatenate(shingle_sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    rows = parent_indices(sizes).astype("<u2")[order]
    run_starts = np.flatnonzero(run_start_mask(hashes))
    counts = np.diff(run_starts, append=len(hashes)).astype("<u2")

    metadata = _serialize_batch(
        pa.record_batch({"key": row_keys, "set_id": set_ids, "size": sizes})
    )
    postings = {
        "rows": [rows[np.repeat(counts > 1, counts)].tobytes()],
        "counts": [counts[counts > 1].tobytes()],
    }
    yield pa.record_batch(
        {"chunk": [chunk_id], "bucket": [~chunk_id], "keys": [metadata], **postings}
    )

    hashes = hashes[run_starts]
    rows = np.minimum.reduceat(rows, run_starts)
    lengths = np.bincount(
        ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
            np.int64
        )
    )
    buckets = np.flatnonzero(lengths)
    columns = {"keys": hashes.astype("<u4"), "rows": rows, "counts": counts}
    packed_columns = {
        name: packed(values, lengths[buckets]) for name, values in columns.items()
    }
    yield pa.record_batch(
        {"chunk": np.full(len(buckets), chunk_id), "bucket": buckets, **packed_columns}
    )


def _find_shared_shingles(partial_counts: pa.RecordBatch) -> pa.RecordBatch:
    """Filter a bucket to shared shingles, with canopy ids in ``keys`` and log document frequencies in ``counts``."""
    keys, lengths = unpack_arrays(partial_counts["keys"], "<u4")
    rows, counts = (
        unpack_arrays(partial_counts[name], "<u2")[0] for name in ("rows", "counts")
    )
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    shingle_ids = np.empty(len(keys), np.int32)
    shingle_ids[order] = parent_indices(np.diff(run_starts, append=len(keys)))
    doc_freqs = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    canopies = np.minimum.reduceat(
        (np.repeat(partial_counts["chunk"].to_numpy(), lengths) + rows)[order],
        run_starts,
    )

    is_shared = (doc_freqs > 1)[shingle_ids]
    columns = {
        "keys": canopies[shingle_ids[is_shared]],
        "rows": np.where(counts > 1, np.uint16(_MULTI_ROW_SENTINEL), rows)[is_shared],
        "counts": (np.log2(doc_freqs[shingle_ids[is_shared]]) * 1024).astype("<u2"),
    }
    lengths = np.bincount(
        parent_indices(lengths)[is_shared], minlength=len(partial_counts)
    )
    packed_columns = {name: packed(values, lengths) for name, values in columns.items()}
    return pa.record_batch(
        {
            "chunk": partial_counts["chunk"],
            "bucket": partial_counts["bucket"],
            **packed_columns,
        }
    )


def _assign_chunk_canopies(
    stats: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    """Append each row's canopies to the chunk metadata. ``stats`` must be sorted by bucket, metadata record first."""
    metadata = pa.ipc.open_stream(stats["keys"][0].as_py()).read_next_batch()
    canopies, _ = unpack_arrays(stats["keys"][1:], "<i8")
    rows, log_freqs = (
        unpack_arrays(stats[name][1:], "<u2")[0] for name in ("rows", "counts")
    )
    repeats = np.ones(len(rows), np.int64)
    repeats[rows == _MULTI_ROW_SENTINEL] = unpack_arrays(stats["counts"][:1], "<u2")[0]
    canopies, rows, log_freqs = (
        np.repeat(values, repeats) for values in (canopies, rows, log_freqs)
    )
    rows[rows == _MULTI_ROW_SENTINEL] = unpack_arrays(stats["rows"][:1], "<u2")[0]

    freq_desc_order = np.lexsort((canopies, ~log_freqs, rows))
    canopies, rows, max_overlap = (
        canopies[freq_desc_order],
        rows[freq_desc_order],
        concat_ranges(1, np.bincount(rows)),
    )
    prefix = np.flatnonzero(
        max_overlap * threshold.denominator
        >= metadata["size"].to_numpy()[rows] * threshold.numerator
    )
    prefix = prefix[np.lexsort((-max_overlap[prefix], canopies[prefix], rows[prefix]))]
    selected = prefix[run_start_mask(rows[prefix], canopies[prefix])]
    entries = pa.StructArray.from_arrays(
        [canopies[selected], max_overlap[selected]], ["canopy", "reach"]
    )
    offsets = np.searchsorted(rows[selected], np.arange(len(metadata) + 1)).astype(
        np.int32
    )
    return metadata.append_column(
        "canopies", pa.ListArray.from_arrays(offsets, entries)
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
