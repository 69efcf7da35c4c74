"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from swelter.llm.arrays import (
    hash_ngrams,
    parent_indices,
    packed,
    concat_ranges,
    runs,
    slice_batches,
    split_words,
    run_start_mask,
    hash_strings,
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words; a null text or one with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.bincount(words.owners, minlength=len(texts))
    padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
    word_hashes = np.zeros(padded_counts.sum(), np.uint64)
    word_hashes[concat_ranges(np.cumsum(padded_counts) - padded_counts, counts)] = (
        hash_strings(words.vocabulary)[words.entries]
    )
    hashes, text_indices = next(
        hash_ngrams(word_hashes, parent_indices(padded_counts), range(width, width + 1))
    )
    shingle_sets = [hashes[:0]] * len(texts)
    for start, end in runs(text_indices):
        sorted_hashes = np.sort(hashes[start:end])
        shingle_sets[text_indices[start]] = sorted_hashes[run_start_mask(sorted_hashes)]
    return shingle_sets


def packed_shingles(text: Column | str, width: int) -> Column:
    """Return each text's shingle set (see :func:`compute_shingle_sets`) packed into one binary value."""

    def shingle(texts: pa.Array) -> pa.Array:
        arrays = [pa.array([], pa.binary())]
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            arrays.append(
                packed(
                    np.concatenate(shingle_sets),
                    np.fromiter(map(len, shingle_sets), np.int64),
                )
            )
        return pa.concat_arrays(arrays)

    return F.arrow_udf(shingle, "binary")(text)
