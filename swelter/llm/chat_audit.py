"""Decode formatted conversations to verify that no content was lost and that the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from swelter.llm.arrays import Batches, slice_batches
from swelter.llm.chat import ChatTemplate

_TEXTS_SCHEMA = (
    "conv_id bigint, block bigint, part int, whole boolean, "
    "n_turns bigint, turns string, learned_chars bigint, learned string, chars bigint"
)
_DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def audit_chats(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode ``input_ids`` and ``loss_mask`` and return counts and SHA-256 digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` hashes the
    unescaped text selected by the loss mask. A ``whole`` conversation is hashed before the shuffle. Split
    conversations are decoded in parallel, but hashing is order-dependent, so a single task streams each
    conversation's parts through the hash in small batches.
    """

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for is_whole, ids, mask in zip(
                batch["whole"].to_pylist(), batch["input_ids"], batch["loss_mask"]
            ):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                turns, loss_text = template.read_turns(ids), template.content(ids[mask])
                turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
                to_payload = _sha256 if is_whole else str
                rows.append(
                    (
                        len(turns),
                        to_payload(turns_text),
                        len(loss_text),
                        to_payload(loss_text),
                        len(template.render(ids)),
                    )
                )
            yield _build_record_batch(
                [*batch.columns[:4], *map(pa.array, zip(*rows))], _TEXTS_SCHEMA
            )

    def hash_conversations(batches: Batches) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in slice_batches(batches, "turns")
            for part in batch.to_pylist()
        )
        digests = (
            (conv_id, *_compute_digests(group))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, 10_000):
            conv_ids, *audit_columns = zip(*rows)
            yield _build_record_batch(
                [pa.array(conv_ids, pa.int64()), *map(pa.array, audit_columns)],
                _DIGESTS_SCHEMA,
            )

    decoded = examples.select(
        "conv_id", "block", "part", "whole", "input_ids", "loss_mask"
    ).mapInArrow(decode_batches, _TEXTS_SCHEMA)
    return (
        decoded.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .mapInArrow(hash_conversations, _DIGESTS_SCHEMA)
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _compute_digests(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        if part["whole"]:
            return itemgetter("n_turns", "turns", "learned_chars", "learned", "chars")(
                part
            )
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["learned"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["learned_chars"]
        formatted_chars += part["chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _build_record_batch(columns: list[pa.Array], schema: str) -> pa.RecordBatch:
    return pa.record_batch(
        columns, names=[field.split()[0] for field in schema.split(",")]
    )
