import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swelter.llm.canopies import assign_canopies
from swelter.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from swelter.llm.queries import near_copy_components
from swelter.llm.signature_tree import Traversal, build_tree, build_leaves
from swelter.llm.sql import NEAR_DUPLICATE_COMPONENTS
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.rows import make_dataframe


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_clusters(sets: list[set], threshold: Fraction) -> list[int]:
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def run_traversal(
    sets: list[set], threshold: Fraction, traversal_cls: type[Traversal] = Traversal
) -> Traversal:
    traversal = traversal_cls(list(range(len(sets))), threshold)
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    if leaves := list(build_leaves(tokens, np.array(list(map(len, sets))))):
        traversal.within(build_tree(leaves))
    return traversal


def make_near_duplicate_texts() -> list[str | None]:
    """Generate edit chains, near-duplicate clusters, and variants of one passage above and below the threshold."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "É",
        "é",
        "a b c d e",
        "A b c d\te ",
    ]
    edited_words = words(120, 1)
    for step in range(40):
        edited_words[rng.randrange(120)] = f"edit{step}"
        texts.append(" ".join(edited_words))
    for base_words in (words(70, 2), words(70, 2)[:55] + words(15, 3)):
        for _ in range(70):
            positions = rng.sample(range(70), rng.choice([0, 1, 1, 1, 2]))
            texts.append(
                " ".join(
                    f"x{rng.randrange(3)}" if i in positions else word
                    for i, word in enumerate(base_words)
                )
            )
    texts += [
        f"{prose(60, 4)} {prose(rng.randrange(4, 20), 100 + n)}" for n in range(80)
    ]
    texts += [prose(rng.randrange(5, 40), 200 + n, vocabulary=2) for n in range(80)]
    texts += [prose(14, 5), " ".join(words(14, 5)[:12]), " ".join(words(14, 5)[3:])]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(3, 10),
)
def test_traversal_matches_brute_force_components(sets, tenths):
    links = dict(run_traversal(sets, Fraction(tenths, 10)).links())
    assert [links.get(n, n) for n in range(len(sets))] == brute_force_clusters(
        sets, Fraction(tenths, 10)
    )


@pytest.mark.parametrize(("own", "n_links"), [(3, 1999), (30, 0)])
def test_traversal_is_linear_when_all_pairs_match_or_narrowly_miss(own, n_links):
    class CountingTraversal(Traversal):
        steps = 0

        def across(self, left, right):
            self.steps += 1
            super().across(left, right)

    sets = [
        {*range(100), *range(1000 + own * n, 1000 + own * (n + 1))} for n in range(2000)
    ]
    traversal = run_traversal(sets, Fraction(4, 5), CountingTraversal)
    assert len(traversal.links()) == n_links and traversal.steps < 10 * len(sets)


@pytest.mark.parametrize(
    ("width", "tenths", "tree_shingles"),
    [(5, 8, 100_000), (5, 8, 1_500), (2, 6, 3_000)],
)
def test_groups_match_brute_force_regardless_of_tree_size(
    spark, width, tenths, tree_shingles
):
    texts = make_near_duplicate_texts()
    sets = [shingles_of(text, width) for text in texts]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts).repartition(5), width, tenths / 10, tree_shingles
    )
    expected = zip(
        range(len(sets)),
        map(len, sets),
        brute_force_clusters(sets, Fraction(tenths, 10)),
    )
    assert_same_rows(groups_df.drop("key").collect(), expected)


def test_canopy_assignment_requires_enough_shared_shingles_across_partitions(spark):
    texts = [f"{prose(60, n // 3)} {prose(n, 100 + n)}" for n in range(1, 30)]
    canopies_df = assign_canopies(
        documents(spark, texts).repartition(4), 5, Fraction(4, 5)
    )
    sets, expected = list(map(shingles_of, texts)), {}
    for n, shingles in enumerate(sets):
        n_shared = len(shingles) - len(shingles.difference(*sets[:n], *sets[n + 1 :]))
        expected[n] = n_shared if 5 * n_shared >= 4 * len(shingles) else None
    assert (
        dict(
            canopies_df.selectExpr("key.doc_id", "array_max(canopies.reach)").collect()
        )
        == expected
    )


def test_preserves_all_rows_of_identical_partitions(spark):
    docs = documents(spark, [prose(100, 1), prose(101, 1), "other"])
    groups_df = find_near_duplicate_groups(docs.union(docs).union(docs)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df.collect(), [(0, 0), (1, 0), (2, 2)] * 3)


def test_near_duplicate_query_matches_reference_sql(spark, medium_warehouse):
    assert_same_table(
        near_copy_components(spark, medium_warehouse),
        run_sql(NEAR_DUPLICATE_COMPONENTS, medium_warehouse),
    )


def test_deduplication_keeps_one_row_per_group_and_compares_full_text(spark):
    long_text = prose(150_000, 1)
    expected = [
        (1, long_text),
        (3, f"{long_text} {prose(60_000, 2)}"),
        (4, None),
        (5, None),
        (6, ""),
        (None, "no id"),
        (7, "twice"),
    ]
    duplicates = [(2, f"{long_text} more"), (None, "TWICE"), (7, "twice")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_dataframe(spark, expected + duplicates, DOCS_SCHEMA)
        )
    )
    assert_same_rows(
        deduplicated_df.collect(),
        with_conflicting_columns(
            make_dataframe(spark, expected, DOCS_SCHEMA)
        ).collect(),
    )


@pytest.mark.parametrize("texts", [[], [None], ["nothing links to this"]])
def test_handles_input_without_near_duplicates(spark, texts):
    assert [
        row.component_id
        for row in find_near_duplicate_groups(documents(spark, texts)).collect()
    ] == [0] * len(texts)
