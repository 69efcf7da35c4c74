"""Format conversations as tokenized training examples.

Each turn has the form ``<turn>role<say>text</turn>``. The role and text are tokenized separately and
the markers are inserted as special token ids, so tokens never span a boundary and content cannot inject
a marker. Control strings in the content are also escaped to keep the decoded text unambiguous.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import Batches, slice_batches
from swelter.llm.vocabularies import read_vocabulary

OPEN, SAY, CLOSE = MARKERS = "<turn>", "<say>", "</turn>"
CONTROL_STRINGS = (*MARKERS, "<|endoftext|>")

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long texts are encoded in chunks. Chunks end before a space where possible, which leaves the token ids unchanged.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?= ))|.{1,8192}", re.DOTALL)
_NEEDS_ESCAPE = re.compile(
    r"\\|<(?=" + "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS) + ")"
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

_EXAMPLES_SCHEMA = "conv_id bigint, block bigint, part int, whole boolean, input_ids array<int>, loss_mask array<boolean>"
_TOKENS_PER_BATCH = 1_000_000


def escape(content: str) -> str:
    r"""Double each backslash and insert one after the ``<`` of each control string, e.g. ``<\/turn>``."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", content)


def unescape(content: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", content)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template for the byte-level BPE vocabulary in ``ranks``. Special token ids follow the vocabulary's ids.

    The loss mask includes the text of ``learned_roles``, plus their closing markers if ``learn_to_stop`` is set.
    """

    ranks: str
    learned_roles: Sequence[str] = ("assistant",)
    learn_to_stop: bool = False

    @classmethod
    def from_file(
        cls, vocabulary: str = "byte_bpe_50k.tiktoken", **options
    ) -> "ChatTemplate":
        return cls(read_vocabulary(vocabulary), **options)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, self.ranks.splitlines())
        }
        special_tokens = dict(
            zip(("<|endoftext|>", *MARKERS), range(len(ranks), len(ranks) + 4))
        )
        return tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def marker_ids(self) -> list[int]:
        return [self.encoding.encode_single_token(marker) for marker in MARKERS]

    def segments(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Tokenize a turn into ``(token_ids, is_target)`` segments. Only targets contribute to the loss."""
        open_id, say_id, close_id = self.marker_ids
        is_target = role in self.learned_roles
        header = [open_id, *self._encode(role), say_id]
        return [
            (header, False),
            (self._encode(text), is_target),
            ([close_id], is_target and self.learn_to_stop),
        ]

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode an example back into ``(role, text)`` pairs."""
        marker_positions = np.flatnonzero(ids >= self.marker_ids[0]).reshape(-1, 3)
        return [
            (self.content(ids[start + 1 : sep]), self.content(ids[sep + 1 : end]))
            for start, sep, end in marker_positions
        ]

    def content(self, ids: np.ndarray) -> str:
        """Decode and unescape the token ids between markers to recover the original text."""
        return unescape(self.render(ids))

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids into the model's input text, including markers and escapes."""
        return self.encoding.decode(ids.tolist())

    def _encode(self, content: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(
                    self.encoding.encode_ordinary,
                    _TEXT_CHUNK_PATTERN.findall(escape(content)),
                )
            )
        )


def concat_with_loss_mask(
    segments: list[tuple[list[int], bool]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate token ids and build the loss mask as a prefix sum of +1 at each target's start and -1 at its end."""
    token_lists, is_target = zip(*segments)
    offsets = np.cumsum([0, *map(len, token_lists)])
    is_target = np.array(is_target)
    size = offsets[-1] + 1
    deltas = np.bincount(offsets[:-1][is_target], minlength=size) - np.bincount(
        offsets[1:][is_target], minlength=size
    )
    return (
        np.fromiter(chain.from_iterable(token_lists), np.int32),
        np.cumsum(deltas[:-1]) > 0,
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate,
    turns_per_block: int = 256,
    tokens_per_part: int = 131_072,
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into examples with ``input_ids`` and ``loss_mask``.

    A typical conversation produces one row with ``whole`` set. Very long conversations are distributed
    across tasks in blocks of ``turns_per_block`` turn numbers, and a block starts a new part once the
    current one reaches ``tokens_per_part`` tokens. Read these rows in ``block``, ``part`` order.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null id form
    one conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Other
    columns are ignored, and empty input produces empty output.
    """

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, n_tokens = [], 0
        for row in _generate_examples(batches, template, tokens_per_part):
            rows.append(row)
            n_tokens += len(row[-1])
            if n_tokens >= _TOKENS_PER_BATCH:
                yield _build_example_batch(rows)
                rows, n_tokens = [], 0
        if rows:
            yield _build_example_batch(rows)

    normalized = turns.selectExpr(
        "CAST(conv_id AS bigint)",
        f"coalesce(turn, {2**63 - 1}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    blocks = normalized.withColumn("block", F.expr(f"turn DIV {turns_per_block:d}"))
    sentinel_rows = (
        blocks.filter("block != 0").selectExpr("conv_id", "0L AS block").distinct()
    )
    partitioned = blocks.unionByName(
        sentinel_rows, allowMissingColumns=True
    ).repartition("conv_id", "block")
    ordered = partitioned.sortWithinPartitions(
        "conv_id", "block", "turn", "role", "text"
    )
    return ordered.select("conv_id", "block", "role", "text").mapInArrow(
        tokenize_batches, _EXAMPLES_SCHEMA
    )


def _generate_examples(
    batches: Batches, template: ChatTemplate, tokens_per_part: int
) -> Iterator[tuple]:
    """Yield examples from sorted turns. A null-role sentinel row in block 0 signals that other blocks exist."""
    rows = (
        row
        for batch in slice_batches(batches)
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (conv_id, block), turns in groupby(rows, itemgetter(0, 1)):
        part = 0
        is_whole = block == 0
        segments = []
        n_tokens = 0
        for *_, role, text in turns:
            if role is None:
                is_whole = False
                continue
            if n_tokens >= tokens_per_part:
                yield conv_id, block, part, False, *concat_with_loss_mask(segments)
                part = part + 1
                is_whole = False
                segments = []
                n_tokens = 0
            turn_segments = template.segments(role, text)
            segments += turn_segments
            n_tokens += sum(len(ids) for ids, _ in turn_segments)
        if segments:
            yield conv_id, block, part, is_whole, *concat_with_loss_mask(segments)


def _build_example_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [
        pa.int64(),
        pa.int64(),
        pa.int32(),
        pa.bool_(),
        pa.list_(pa.int32()),
        pa.list_(pa.bool_()),
    ]
    columns = [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)]
    return pa.record_batch(
        columns, names=["conv_id", "block", "part", "whole", "input_ids", "loss_mask"]
    )
