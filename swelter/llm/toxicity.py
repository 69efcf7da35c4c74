"""Toxicity scoring with a bag-of-subwords classifier, based on Joulin et al. (2016) and Bojanowski et al. (2017).

A word's vector is the mean of the embeddings of its character n-grams and of the word itself. A
text's vector is the mean of its word vectors, and a linear softmax layer maps it to "clean" and
"toxic" probabilities. An unseen misspelling shares most n-grams with the correctly spelled word.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import (
    Batches,
    code_points,
    hash_ngrams,
    parent_indices,
    concat_ranges,
    slice_batches,
    split_words,
    hash_strings,
)
from swelter.llm.examples import LabeledExamples, sample_examples

BUCKETS = 1 << 22
GRAM_SIZES = range(3, 7)
THRESHOLD = 0.3

# A subword gets an embedding only if its G statistic and its lift (toxic rate / clean rate) exceed these thresholds.
MIN_EVIDENCE, MIN_LIFT = 15.0, 10.0


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.rows, self.values * column[self.columns], self.shape[0])
            for column in dense.T
        ]
        return np.stack(sums, axis=1)

    def product(self, other: "_Sparse") -> "_Sparse":
        other = other.summed()
        counts = np.bincount(other.rows, minlength=other.shape[0])
        repeats = counts[self.columns]
        left = parent_indices(repeats)
        right = concat_ranges((np.cumsum(counts) - counts)[self.columns], repeats)
        values = self.values[left] * other.values[right]
        return _Sparse(
            self.rows[left],
            other.columns[right],
            values,
            (self.shape[0], other.shape[1]),
        ).summed()

    def summed(self) -> "_Sparse":
        """Return the matrix with duplicate entries summed, sorted by row."""
        cells, inverse = np.unique(
            self.rows.astype(np.int64) << 32 | self.columns, return_inverse=True
        )
        return _Sparse(
            cells >> 32,
            cells & 0xFFFFFFFF,
            np.bincount(inverse, self.values),
            self.shape,
        )

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the selected subword ``buckets`` (all others are zero), and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Nulls and texts without words score 0."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            row_lookup = _build_row_lookup(self.buckets)
            for texts in batches:
                chunks = slice_batches([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate(
                        [
                            [],
                            *(
                                self._chances(chunk["text"], row_lookup)
                                for chunk in chunks
                            ),
                        ]
                    )
                )

        return F.arrow_udf(score_batches, "double")(text)

    def _chances(self, texts: pa.Array, row_lookup: np.ndarray) -> np.ndarray:
        vocabulary, word_pooling = _build_word_pooling(texts)
        vectors = word_pooling.product(
            _build_subword_pooling(vocabulary, row_lookup, len(self.buckets))
        ).times(self.embeddings)
        has_words = np.bincount(word_pooling.rows, minlength=len(texts)) > 0
        return _softmax(vectors @ self.weights + self.biases)[:, 1] * has_words


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 14_000,
    max_chars: int = 24_000_000,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a deterministic sample of at most ``max_examples`` whole texts and ``max_chars``
    characters. Rows with a null id, text or label are excluded. With no toxic examples every
    score is near 0, and with no clean examples every score is near 1.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).selectExpr(
        "doc_id", "CAST(toxic AS int) AS label"
    )
    return fit(sample_examples(docs, valid_labels, max_examples, max_chars))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``), replacing them if they exist."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(model.score("text") < threshold)


def fit(
    examples: LabeledExamples,
    dimensions: int = 8,
    steps: int = 600,
    weight_decay: float = 2e-4,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on cross-entropy loss with full-batch Adam.

    A few words determine the label of a long text, so nearly all subwords are noise and keep a zero embedding.
    ``weight_decay`` spreads a word's signal over all of its n-grams, so that a misspelling retains most of it.
    """
    sample = [pa.record_batch({"text": examples.texts, "label": examples.labels})]
    buckets = _select_informative_buckets(slice_batches(sample))
    bags = _build_embedding_bags(slice_batches(sample), buckets)
    targets = np.eye(2)[examples.labels]
    embeddings = _Adam(np.zeros((len(buckets), dimensions)), rate=0.5)
    weights = _Adam(np.random.default_rng(0).normal(0, 3, (dimensions, 2)), rate=0.5)
    biases = _Adam(np.log(targets.sum(axis=0) + (0.99, 0.01)), rate=0.05)
    for step in range(steps):
        errors = (
            _softmax(bags.times(embeddings.value @ weights.value) + biases.value)
            - targets
        )
        bucket_gradient = bags.transposed().times(errors)
        lr_scale = min(1.0, 3 * (1 - step / steps))
        weight_gradient = (
            embeddings.value.T @ bucket_gradient + weight_decay * weights.value
        )
        embeddings.descend(
            bucket_gradient @ weights.value.T + weight_decay * embeddings.value,
            lr_scale,
        )
        weights.descend(weight_gradient, lr_scale)
        biases.descend(errors.sum(axis=0), lr_scale)
    return ToxicityModel(buckets, embeddings.value, weights.value, biases.value)


class _Adam:
    """A parameter and its Adam optimizer state, with one step size per row."""

    def __init__(self, value: np.ndarray, rate: float):
        self.value, self._rate = value, rate
        self._steps = self._mean = self._square = 0

    def descend(self, gradient: np.ndarray, lr_scale: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * (gradient**2).mean(
            axis=-1, keepdims=True
        )
        step_size = (
            lr_scale
            * self._rate
            / (np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12)
        )
        self.value -= step_size * self._mean / (1 - 0.9**self._steps)


def _select_informative_buckets(batches: Batches) -> np.ndarray:
    """Select the buckets that a G-test finds far more frequent in the distinct words of toxic texts than clean ones."""
    bucket_counts = np.zeros((2, BUCKETS), np.float32)
    for batch in batches:
        vocabulary, word_pooling = _build_word_pooling(batch["text"])
        doc_terms = word_pooling.summed()
        labels = batch["label"].to_numpy()[doc_terms.rows]
        doc_freqs = [
            np.bincount(doc_terms.columns, labels == label, len(vocabulary))
            for label in (0, 1)
        ]
        for buckets, word_indices in _hash_subwords(vocabulary):
            for counts, doc_freq in zip(bucket_counts, doc_freqs):
                np.add.at(counts, buckets, doc_freq[word_indices].astype(np.float32))
    buckets = np.flatnonzero(bucket_counts[1])
    observed = bucket_counts[:, buckets] + 1e-9
    totals = bucket_counts.sum(axis=1, dtype=float) + 1e-9
    lift = observed / np.outer(totals / totals.sum(), observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(lift)).sum(axis=0)
    return buckets[(g_statistic > MIN_EVIDENCE) & (lift[1] > MIN_LIFT * lift[0])]


def _build_embedding_bags(batches: Batches, buckets: np.ndarray) -> _Sparse:
    """Build the sparse matrix of each embedding's weight in each text's vector."""
    row_lookup = _build_row_lookup(buckets)
    offset = 0
    entries = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for batch in batches:
        vocabulary, word_pooling = _build_word_pooling(batch["text"])
        bag = word_pooling.product(
            _build_subword_pooling(vocabulary, row_lookup, len(buckets))
        )
        entries.append((bag.rows + offset, bag.columns, bag.values))
        offset += len(batch)
    return _Sparse(*map(np.concatenate, zip(*entries)), (offset, len(buckets)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_row_lookup(buckets: np.ndarray) -> np.ndarray:
    row_lookup = np.full(BUCKETS, -1, np.int32)
    row_lookup[buckets] = np.arange(len(buckets))
    return row_lookup


def _build_word_pooling(texts: pa.Array) -> tuple[pa.Array, _Sparse]:
    """Return the vocabulary (lowercased, outer punctuation stripped) and the matrix that mean-pools words per text."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    ).dictionary_encode()
    weights = (1 / np.maximum(np.bincount(words.owners), 1)).astype(np.float32)[
        words.owners
    ]
    shape = len(texts), len(normalized.dictionary)
    return normalized.dictionary, _Sparse(
        words.owners, normalized.indices.to_numpy()[words.entries], weights, shape
    )


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(buckets, word_indices)`` for the whole words, then for their n-grams of each size."""
    delimited = pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", "")
    characters, lengths = code_points(delimited)
    yield _hash_to_bucket(hash_strings(delimited)), np.arange(
        len(delimited), dtype=np.int32
    )
    for hashes, word_indices in hash_ngrams(
        characters, parent_indices(lengths), GRAM_SIZES
    ):
        yield _hash_to_bucket(hashes), word_indices


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)


def _build_subword_pooling(
    vocabulary: pa.Array, row_lookup: np.ndarray, num_embeddings: int
) -> _Sparse:
    """Build the matrix that mean-pools embeddings per word. Subwords without an embedding count as zero vectors."""
    counts = np.zeros(len(vocabulary), np.float32)
    word_indices = []
    rows = []
    for buckets, parent_words in _hash_subwords(vocabulary):
        counts += np.bincount(parent_words, minlength=len(vocabulary))
        embedding_rows = row_lookup[buckets]
        word_indices.append(parent_words[embedding_rows >= 0])
        rows.append(embedding_rows[embedding_rows >= 0])
    word_indices = np.concatenate(word_indices)
    return _Sparse(
        word_indices,
        np.concatenate(rows),
        1 / counts[word_indices],
        (len(vocabulary), num_embeddings),
    )
