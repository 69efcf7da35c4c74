"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting between linear support vector machines (SVMs) over hashed character n-grams.
The SVM for two related languages is trained only on that pair, so it learns just the features that separate them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import code_points, hash_ngrams, parent_indices, slice_batches
from swelter.llm.examples import LabeledExamples, sample_examples

UNDETERMINED = "und"
N_FEATURES = 4096
GRAM_SIZES = range(1, 4)
# Scales an SVM margin to log-odds, so that a text on the margin boundary gets a confidence of 0.98.
SHARPNESS = 4.0

# ISO 639-1 codes by language family. Any unlisted code is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_SLICE_BYTES = 256 << 10
_STRETCH_CHARS = 1 << 20


@dataclass(frozen=True)
class Vote:
    """A one-vs-one classifier. Each column of ``weights`` is the linear SVM for one pair of ``classes``."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> "Vote":
        """Train on the given ``rows`` of the feature matrix."""
        classes = np.unique(labels[rows])
        svm_weights = []
        for first, second in combinations(classes, 2):
            pair_rows = rows[(labels[rows] == first) | (labels[rows] == second)]
            svm_weights.append(
                fit_svm(features, np.where(labels == first, 1.0, -1.0), pair_rows)
            )
        return cls(
            classes, np.array(svm_weights, np.float32).reshape(-1, features.shape[1]).T
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict the class with the most votes and a confidence from its smallest margin, which also breaks ties."""
        n_classes = len(self.classes)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, first, second] = features @ self.weights
        margins[:, second, first] = -margins[:, first, second]
        confidence = 1 / (1 + np.exp(-SHARPNESS * margins.min(axis=2)))
        predicted_indices = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            self.classes[predicted_indices],
            confidence[np.arange(len(features)), predicted_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: Vote
    languages: dict[str, Vote]

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the predicted ``language`` of the whole text and a ``confidence`` from 0 to 1.

        Texts that are null or have no letters get ``und`` with confidence 0, as do all texts if the model had no
        training data.
        """

        def identify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                slices = slice_batches(
                    [pa.record_batch({"text": texts})], size=_SLICE_BYTES
                )
                yield pa.concat_arrays(
                    [self._identify(batch["text"]) for batch in slices]
                    or [self._identify(texts)]
                )

        return F.arrow_udf(
            identify_batches, "struct<language string, confidence double>"
        )(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            features = extract_text_features(texts)
            families, family_confidence = self.families.decide(features)
            for family, classifier in self.languages.items():
                rows = np.flatnonzero(has_letter & (families == family))
                languages[rows], confidence[rows] = classifier.decide(features[rows])
            confidence *= family_confidence
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), confidence], ["language", "confidence"]
        )


def train_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 4_000,
    max_chars: int = 12_000_000,
) -> LanguageModel:
    """Train on a deterministic sample of ``text`` and ``lang``, capped by ``max_examples`` and ``max_chars``.

    Rows with a null id, text or language are excluded.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return fit(sample_examples(docs, labels, max_examples, max_chars), families)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from :meth:`LanguageModel.identify` to every row, including duplicates.

    Existing columns with these names are overwritten and all others are preserved. Empty input gives empty output.
    """
    predictions = docs.withColumn("lang_pred", model.identify("text"))
    return predictions.withColumns(
        {
            "lang_pred": F.col("lang_pred.language"),
            "score": F.col("lang_pred.confidence"),
        }
    )


def fit(
    examples: LabeledExamples, families: Mapping[str, Sequence[str]]
) -> LanguageModel:
    """Train the family classifier and one language classifier per family."""
    features = np.empty((len(examples.texts), N_FEATURES), np.float32)
    offset = 0
    for batch in slice_batches(
        [pa.record_batch({"text": examples.texts})], size=_SLICE_BYTES
    ):
        features[offset : offset + len(batch)] = extract_text_features(batch["text"])
        offset += len(batch)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    family_labels = np.array(
        [family_by_code.get(code, code) for code in examples.labels], object
    )
    family_clf = Vote.fit(features, family_labels, np.arange(len(family_labels)))
    language_clfs = {
        family: Vote.fit(
            features, examples.labels, np.flatnonzero(family_labels == family)
        )
        for family in family_clf.classes
    }
    return LanguageModel(family_clf, language_clfs)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its lowercased character n-grams' relative frequencies."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")).cast(pa.string()), " ", ""
    )
    characters, lengths = code_points(padded)
    text_indices = parent_indices(lengths)
    overlap = max(GRAM_SIZES) - 1

    def count_ngrams(start: int, end: int) -> np.ndarray:
        flat_indices = [
            rows.astype(np.int64) * N_FEATURES
            + (hashes & np.uint64(N_FEATURES - 1)).astype(np.int64)
            for hashes, rows in hash_ngrams(
                characters[start:end], text_indices[start:end], GRAM_SIZES
            )
        ]
        return np.bincount(
            np.concatenate(flat_indices), minlength=len(texts) * N_FEATURES
        )

    # Count very long texts in overlapping chunks. Subtract n-grams entirely within an overlap to avoid double counting.
    counts = count_ngrams(0, _STRETCH_CHARS)
    for start in range(_STRETCH_CHARS, len(characters), _STRETCH_CHARS):
        counts += count_ngrams(start - overlap, start + _STRETCH_CHARS) - count_ngrams(
            start - overlap, start
        )
    counts = counts.reshape(-1, N_FEATURES).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def fit_svm(
    features: np.ndarray, targets: np.ndarray, rows: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008) until convergence."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > 0.02:
        max_violation = 0.0
        for row in rng.permutation(rows):
            gradient = targets[row] * (features[row] @ weights) - 1 + ridge * duals[row]
            step = max(-gradient / (1 + ridge), -duals[row])
            if step:
                duals[row] += step
                weights += np.float32(step * targets[row]) * features[row]
                max_violation = max(max_violation, abs(gradient))
    return weights
