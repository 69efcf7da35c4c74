"""Toxicity classifier tests. Made-up words are used in place of real insults."""

import random

import pytest

from swelter.llm.examples import sample_examples
from swelter.llm.queries import read_corpus, toxicity_scores
from swelter.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, documents, prose, with_conflicting_columns
from tests.rows import make_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorgsnatch", "vexmuggle", "quazzfink"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(30, n, vocabulary=300)} {' '.join(rng.choices(INSULTS, k=2)) * (n % 5 == 0)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (400, 1),
        (401, None),
        (999, 0),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, [*texts, None, "x"])),
        make_dataframe(spark, labels, LABELS_SCHEMA),
    )


def predict_toxicity(spark, model, texts) -> list[int]:
    return [
        row.predicted
        for row in score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_ngrams_detect_unseen_misspellings(spark, model):
    suffixes = ["BLORGSNATCHHH!! vexmugle", "quazfink, blorgsnatsh", "harmless words"]
    assert predict_toxicity(
        spark,
        model,
        [f"{prose(15, 1, vocabulary=300)} {suffix}" for suffix in suffixes],
    ) == [1, 1, 0]


def test_scores_long_text_without_truncation(spark, model):
    clean_text = prose(400_000, 1, vocabulary=300)
    assert predict_toxicity(
        spark, model, [clean_text, clean_text + " vexmuggle" * 40_000]
    ) == [0, 1]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = [(1, None), (2, ""), (3, " \n"), (None, "w1 w2"), (4, "?!"), (4, "?!")]
    docs = with_conflicting_columns(
        make_dataframe(spark, [*clean_rows, (5, "vexmuggle")], DOCS_SCHEMA)
    )
    assert [
        row.score for row in score_toxicity(docs, model).filter("doc_id < 4").collect()
    ] == [0.0] * 3
    assert_same_rows(
        drop_toxic(docs, model).collect(),
        with_conflicting_columns(
            make_dataframe(spark, clean_rows, DOCS_SCHEMA)
        ).collect(),
    )
    assert predict_toxicity(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_trains_on_empty_or_single_class_labels(spark, labels, predicted):
    trained_model = train_toxicity(
        documents(spark, ["a b"]), make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert predict_toxicity(spark, trained_model, ["c d"]) == [predicted]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = documents(spark, [prose(5, n) for n in range(3000)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS label")
    sample = sample_examples(docs, labels, max_examples=200, max_chars=10**6)
    assert len(sample.texts) == 200 and 70 < sample.labels.sum() < 130
    assert (
        sample.texts
        == sample_examples(docs.repartition(7), labels.repartition(3), 200, 10**6).texts
    )
    assert (
        900
        < sum(
            map(
                len,
                sample_examples(docs, labels, 200, max_chars=1000).texts.to_pylist(),
            )
        )
        <= 1000
    )


def test_held_out_precision_and_recall(spark, large_warehouse):
    scores_df = toxicity_scores(spark, large_warehouse).join(
        read_corpus(spark, large_warehouse, "labels"), "doc_id"
    )
    rows = scores_df.filter("held_out").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives > 0.85 * sum(
        row.toxic for row in rows
    ) and true_positives > 0.85 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_scores(spark, small_warehouse, tmp_path):
    read_corpus(spark, small_warehouse).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels = read_corpus(spark, small_warehouse, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)).collect(),
        toxicity_scores(spark, small_warehouse).collect(),
    )
