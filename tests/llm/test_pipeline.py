from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from swelter.llm.frames import with_prefix_sums
from swelter.llm.packing import VOCABULARY
from swelter.llm.queries import read_corpus
from swelter.llm.sql import EXACT_DUPLICATES, NEAR_DUPLICATE_COMPONENTS
from swelter.llm.vocabularies import read_vocabulary
from swelter.scratch import workspace
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import prose, with_conflicting_columns
from tests.losses import losing_shuffle_output
from tests.rows import make_dataframe
from tests.settings import sql_settings


def ids(query: str, data_dir) -> Counter:
    return Counter(run_sql(query, data_dir)["doc_id"].to_pylist())


def test_each_stage_processes_full_output_of_previous_stage(
    spark, medium_warehouse, tmp_path
):
    docs = source_df = read_corpus(spark, medium_warehouse)
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.schema == source_df.schema
            and docs.distinct().exceptAll(source_df).isEmpty()
        )
        stage(spark, docs, medium_warehouse).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        docs = read_corpus(spark, f"{tmp_path}/{name}")
    clean_dir, exact_dedup_dir, near_dedup_dir, mixed_dir, packed_dir = (
        tmp_path / name for name, _ in corpus_pipeline.STAGES
    )

    toxic_ids, non_toxic_ids = (
        ids(f"FROM labels WHERE toxic = {label}", medium_warehouse) for label in (1, 0)
    )
    retained_ids = ids("FROM documents", clean_dir)
    assert len(toxic_ids & retained_ids) < 0.1 * len(toxic_ids) and len(
        non_toxic_ids & retained_ids
    ) > 0.98 * len(non_toxic_ids)
    assert ids("FROM documents", exact_dedup_dir) == ids(
        f"FROM ({EXACT_DUPLICATES}) WHERE kept", clean_dir
    )
    assert ids("FROM documents", near_dedup_dir) == ids(
        f"FROM ({NEAR_DUPLICATE_COMPONENTS}) WHERE doc_id = component_id",
        exact_dedup_dir,
    )
    assert set(ids("FROM documents", mixed_dir).values()) == {1, 2}
    assert ids("FROM documents WHERE piece = 0", packed_dir) == ids(
        "FROM documents", mixed_dir
    )
    assert_same_rows(
        corpus_pipeline.run(spark, medium_warehouse).collect(), docs.collect()
    )
    long_doc_ids = [
        row.doc_id
        for row in docs.filter("piece = 0 AND length = 2048")
        .orderBy("sequence_id")
        .collect()
    ]
    curriculum = run_sql("FROM documents", mixed_dir)["doc_id"].to_pylist()
    assert long_doc_ids and long_doc_ids == [
        doc_id for doc_id in curriculum if doc_id in long_doc_ids
    ]


def test_sequences_are_unchanged_after_shuffle_output_loss(spark, small_warehouse):
    with losing_shuffle_output(spark, losses=100):
        recovered_rows = corpus_pipeline.run(spark, small_warehouse).collect()
    assert_same_rows(
        recovered_rows, corpus_pipeline.run(spark, small_warehouse).collect()
    )


def test_training_sequences_contain_tokens_of_retained_documents(spark, tmp_path):
    rows = [
        (1, "warm and humid", "a"),
        (2, "warm  and humid", "a"),
        (3, "cold but dry", "a"),
    ]
    make_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (sequence,) = corpus_pipeline.build_training_sequences(
        spark, str(tmp_path)
    ).collect()
    tokenizer = Tokenizer.from_str(read_vocabulary(VOCABULARY))
    encoded = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text, _ in rows
    }
    assert len(sequence.doc_ids) == 3 and set(sequence.doc_ids) == {1, 3}
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        token for doc_id in sequence.doc_ids for token in encoded[doc_id]
    ]


EDGE_CASE_ROWS = [
    (None, "no id", "a"),
    (1, None, None),
    (2, "", "b"),
    *[(3, "twice", None)] * 2,
    (4, prose(50_000, 1), "c"),
]


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], set()), (EDGE_CASE_ROWS, {None, 3, 4})],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_corpora(spark, tmp_path, rows, packed):
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, "doc_id bigint, text string, source string")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, [(3, None)], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed


def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7)
    with sql_settings(spark, {"adaptive.enabled": "false"}), workspace(
        spark
    ) as scratch:
        sums_df = with_prefix_sums(df, scratch, [F.desc("id")], before=F.col("id"))
        assert sums_df.rdd.getNumPartitions() == 8
        assert dict(sums_df.collect()) == {
            n: sum(range(n + 1, 5000)) for n in range(5000)
        }
