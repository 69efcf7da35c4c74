import hashlib
import re

import pytest

from swelter.llm.dedup import DigestIndex, drop_exact_duplicates
from swelter.llm.queries import exact_copies
from swelter.llm.sql import EXACT_DUPLICATES
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpus import DOCS_SCHEMA, documents, prose, with_conflicting_columns
from tests.rows import make_dataframe


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, f"{tmp_path}/it's an index", buckets=4)


def collect_dedup_decisions(index: DigestIndex, rows) -> list[tuple]:
    decisions_df = index.admit(make_dataframe(index.spark, rows, DOCS_SCHEMA))
    return decisions_df.select("doc_id", "keep_id", "group_size", "kept").collect()


def test_exact_duplicates_query_matches_reference_sql(spark, medium_warehouse):
    assert_same_table(
        exact_copies(spark, medium_warehouse),
        run_sql(EXACT_DUPLICATES, medium_warehouse),
    )


def test_normalises_only_ascii_whitespace_runs(spark, index):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        " a b",
        "a\xa0b",
        "A b",
        "a\x1cb",
        "\n",
        "  ",
        prose(300_000, 1),
    ]
    actual = dict(
        index.admit(documents(spark, texts)).select("doc_id", "digest").collect()
    )
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", text).encode() for text in texts]
    assert actual == {
        n: hashlib.sha256(text).digest() for n, text in enumerate(normalised)
    }


def test_handles_nulls_and_duplicate_rows(index):
    rows = [(1, None), (2, ""), (None, ""), (None, "alone"), (5, "twice"), (5, "twice")]
    expected = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (None, 1, 3, False),
        (None, None, 1, True),
        *[(5, 5, 2, True)] * 2,
    ]
    assert_same_rows(collect_dedup_decisions(index, rows), expected)


def test_earlier_batch_takes_precedence_and_replay_is_idempotent(spark, index):
    assert collect_dedup_decisions(index, []) == []
    collect_dedup_decisions(index, [(10, "old")])
    reopened_index = DigestIndex(spark, index.folder, buckets=99)
    for _ in range(2):
        actual = collect_dedup_decisions(
            reopened_index, [(1, "old"), (2, "new"), (3, "new")]
        )
        assert_same_rows(actual, [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)])
    assert reopened_index.buckets == 4 and spark.read.parquet(index.folder).count() == 2


def test_bucketed_join_does_not_shuffle_index(spark, index, capsys):
    digests_df = index.admit(documents(spark, ["a", "b"])).select("digest")
    with index.as_table() as table_name:
        index.merge(digests_df, table_name, "left_anti").explain()
    plan = capsys.readouterr().out
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_with_all_columns(spark, index):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c"), (4, None), (5, "")]
    docs_df = with_conflicting_columns(make_dataframe(spark, rows, DOCS_SCHEMA))
    expected_df = with_conflicting_columns(
        make_dataframe(spark, [(1, "a"), (2, "b"), (None, "c"), (4, None)], DOCS_SCHEMA)
    )
    deduplicated_df = drop_exact_duplicates(docs_df, index)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.collect(), expected_df.collect())
