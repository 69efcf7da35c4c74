import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from swelter.llm.mixing import Recipe, mix_documents, plan_curriculum, constant_schedule
from swelter.llm.queries import read_corpus, source_mix
from tests.llm.corpus import prose, with_conflicting_columns
from tests.rows import make_dataframe

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes: dict, budget: float = 1.5) -> dict:
    """Allocate the budget by weight, cap sources at twice their size, and reallocate until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / max(
            sum(weights.values()), 1
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "B", "", "é", "Ａ", "\U0001f321", None]
    rows = [
        (n, prose(rng.randrange(1, 30), n), rng.choice(sources)) for n in range(900)
    ]
    return rows + [
        (900, None, "empty"),
        (901, " \n", "a"),
        (None, "no id", "a"),
        *[(902, "same row", "B")] * 2,
    ]


@pytest.mark.parametrize("budget", [0.3, 1.5, 5.0])
def test_targets_match_water_filling_and_are_met_within_half_a_document(spark, budget):
    rows, sizes = make_skewed_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    plan = plan_curriculum(
        make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA), Recipe(budget=budget)
    ).collect()
    targets = compute_expected_targets(sizes, budget)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    sampled = sorted(
        (row for row in plan if row.epoch is not None), key=lambda row: row.position
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.size for row in sampled if row.source == source) - target) <= 15
        )
    assert (
        len({row.number for row in plan}) == len(rows)
        and max(Counter(row.number for row in sampled).values()) <= 2
    )
    assert [row.position for row in sampled] == [
        0,
        *accumulate(row.size for row in sampled[:-1]),
    ]
    assert [row.progress for row in sampled] == sorted(row.progress for row in sampled)


def test_positions_follow_schedule_integral(spark):
    def schedule(source, abundance):
        return F.when(source == "late", F.lit([0.0, 0.0, 3.0])).otherwise(
            constant_schedule(source, abundance)
        )

    docs = make_dataframe(
        spark,
        [(n, "word", "late" if n % 2 else "even") for n in range(2000)],
        SOURCED_DOCS_SCHEMA,
    )
    plan = plan_curriculum(
        docs, Recipe({"late": 1, "even": 1}, budget=1.0, schedule=schedule)
    ).collect()
    for cutoff, n_late in [(0.5, 0), (0.75, 250), (0.9, 640), (1.0, 1000)]:
        assert Counter(row.source for row in plan if row.progress <= cutoff) == Counter(
            even=1000 * cutoff, late=n_late
        )


def test_mixing_order_is_independent_of_partitioning_and_rows_are_unmodified(spark):
    docs = with_conflicting_columns(
        make_dataframe(
            spark,
            [*make_skewed_rows(), (903, prose(100_000, 1), "long")],
            SOURCED_DOCS_SCHEMA,
        )
    )
    mixed_rows = mix_documents(docs).collect()
    assert mixed_rows == mix_documents(docs.repartition(7)).collect() and set(
        mixed_rows
    ) <= set(docs.collect())
    plan_df = plan_curriculum(docs).filter("position IS NOT NULL").orderBy("position")
    assert [row.doc_id for row in mixed_rows] == [
        row.doc_id for row in plan_df.collect()
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_returns_no_rows(spark, rows):
    assert (
        mix_documents(make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)).collect() == []
    )


def test_rejects_invalid_recipes(spark):
    with pytest.raises(ValueError):
        Recipe(weights=(1, -1))
    with pytest.raises(Exception, match="a schedule needs"):
        plan_curriculum(
            make_dataframe(spark, [(1, "a", "b")], SOURCED_DOCS_SCHEMA),
            Recipe(schedule=lambda *_: F.lit([0.0, 0.0])),
        )


def test_source_mix_returns_one_row_per_document(spark, medium_warehouse):
    docs = {row.doc_id: row for row in read_corpus(spark, medium_warehouse).collect()}
    rows = source_mix(spark, medium_warehouse).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert row.size == len(
            docs[row.doc_id].text.encode().split()
        ) and row.taken in (0, row.size, 2 * row.size)
        sizes[docs[row.doc_id].source] += row.size
        sampled_sizes[docs[row.doc_id].source] += row.taken
    assert (
        len(rows) == len(docs)
        and {docs[row.doc_id].source: row.source_size for row in rows} == sizes
    )
    assert sampled_sizes == pytest.approx(
        compute_expected_targets(sizes), abs=max(row.size for row in rows) / 2
    )
