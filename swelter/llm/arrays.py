"""Executor-side array helpers for Arrow batch slicing, word tokenization and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, in order, dictionary-encoded so that each distinct word is processed once."""

    vocabulary: pa.Array
    entries: np.ndarray
    owners: np.ndarray


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``size`` bytes of text. Rows count as at least 1 KB."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), 1024
        )
        for start, end in runs((np.cumsum(row_sizes) - row_sizes) // size):
            yield batch.slice(start, end - start)
        # Arrow's pool retains freed memory. Release it so it doesn't add to NumPy's usage in the worker's next task.
        pa.default_memory_pool().release_unused()


def runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end offsets of each run of consecutive equal keys."""
    return pairwise([*np.flatnonzero(run_start_mask(*keys)).tolist(), len(keys[0])])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def groups(batches: Batches, keys: Sequence[str]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one batch iterator per group, without buffering groups. The input must be sorted by the numeric keys."""

    def split_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in runs(*key_columns):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    for _, group in groupby(split_by_key(), itemgetter(0)):
        yield map(itemgetter(1), group)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = parent_indices(pc.list_value_length(token_lists).to_numpy())[
        is_word.to_numpy(zero_copy_only=False)
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and the length of each string. The input must not contain nulls."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())), ""
    )[0].as_py()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64),
        pc.utf8_length(strings).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string. All strings must be non-empty."""
    characters, lengths = code_points(strings)
    positional_hashes = splitmix64(
        characters | (concat_ranges(1, lengths).astype(np.uint64) << np.uint64(21))
    )
    return np.add.reduceat(positional_hashes, np.cumsum(lengths) - lengths)


def hash_ngrams(
    items: np.ndarray, row_indices: np.ndarray, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the n-gram hashes and their row indices, skipping n-grams that cross a row boundary."""
    hashes = np.full(len(items) + 1, 0x9E3779B97F4A7C15, np.uint64)
    for size in range(1, sizes.stop):
        hashes = splitmix64(hashes[:-1] + items[size - 1 :])
        if size in sizes:
            end_rows = row_indices[size - 1 :]
            same_row = row_indices[: len(hashes)] == end_rows
            yield hashes[same_row], end_rows[same_row]


def packed(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack flattened numeric lists into one binary value per list, which Spark can transfer without decoding."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`packed` into flattened values and the length of each list."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return values, pc.binary_length(column).to_numpy() // values.itemsize
