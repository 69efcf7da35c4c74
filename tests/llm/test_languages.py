"""Language identification tests. Texts are generated from syllables; only the language codes are real."""

import random

import numpy as np
import pyarrow as pa
import pytest

from swelter.llm.languages import (
    fit_svm,
    identify_languages,
    extract_text_features,
    train_languages,
)
from swelter.llm.queries import document_languages, read_corpus
from tests.llm.corpus import documents, with_conflicting_columns
from tests.rows import make_dataframe

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
NORDIC_SYLLABLES = "en er de ska vi ll og st".split()
SYLLABLES = {
    "da": [*NORDIC_SYLLABLES, "øj"],
    "nb": [*NORDIC_SYLLABLES, "øy"],
    "sv": [*NORDIC_SYLLABLES, "ö"],
    "it": ["zi", "one"],
    "xx": ["山", "水"],
}


def generate_text(language: str, seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(language, n), language)
        for n, language in enumerate(list(SYLLABLES) * 40)
    ]
    edge_case_rows = [
        (900, None, "da"),
        (901, "unlabelled", None),
        (None, "no id", "fi"),
        rows[0],
    ]
    return train_languages(
        with_conflicting_columns(
            make_dataframe(spark, rows + edge_case_rows, LABELLED_DOCS_SCHEMA)
        )
    )


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    ).orderBy("doc_id")
    return predictions_df.select("lang_pred", "score").collect()


def test_distinguishes_languages_within_same_family(spark, model):
    assert model.families.classes.tolist() == ["germanic", "romance", "xx"]
    assert model.languages["germanic"].weights.shape[1] == 3
    languages = list(SYLLABLES) * 10
    predictions = predict_languages(
        spark,
        model,
        [generate_text(language, 1000 + n) for n, language in enumerate(languages)],
    )
    assert [language for language, _ in predictions] == languages and all(
        0.25 < score <= 1 for _, score in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " 12 ?! ́ ½"]) == [("und", 0.0)] * 3
    )
    assert (
        predict_languages(spark, model, ["ж"])[0].lang_pred in SYLLABLES
        and predict_languages(spark, model, []) == []
    )


def test_classifies_long_text_without_truncation(spark, model):
    assert (
        predict_languages(
            spark,
            model,
            [f"{generate_text('da', 1, 10_000)} {generate_text('it', 2, 150_000)}"],
        )[0].lang_pred
        == "it"
    )


def test_features_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array([generate_text("da", 1), None, "", generate_text("xx", 2)])
    expected = extract_text_features(texts)
    monkeypatch.setattr("swelter.llm.languages._STRETCH_CHARS", 7)
    assert (extract_text_features(texts) == expected).all()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "ciao", "it")], ("it", 1.0))]
)
def test_trains_on_empty_or_single_language_data(spark, rows, expected):
    assert predict_languages(
        spark,
        train_languages(make_dataframe(spark, rows, LABELLED_DOCS_SCHEMA)),
        ["text"],
    ) == [expected]


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 5)).astype(np.float32)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    labels = np.sign(features[:, 0] + rng.normal(0, 0.2, 200))

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + (np.maximum(0, 1 - labels * (features @ weights)) ** 2).sum()
        )

    fitted_weights = fit_svm(features, labels, np.arange(200))
    assert all(
        loss(fitted_weights) < loss(fitted_weights + step)
        for step in 0.05 * np.vstack([np.eye(5), -np.eye(5)])
    )


def test_held_out_accuracy(spark, medium_warehouse):
    predictions_df = document_languages(spark, medium_warehouse).join(
        read_corpus(spark, medium_warehouse), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang == row.lang_pred
                for row in predictions_df.filter("held_out").collect()
            ]
        )
        > 0.98
    )
