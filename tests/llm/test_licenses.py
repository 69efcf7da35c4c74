import math
import random
import re

import pytest

from swelter.llm.licenses import NOTICES, PHRASES, Template, scan_licenses
from swelter.llm.queries import license_report, read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, documents, prose, with_conflicting_columns
from tests.rows import make_dataframe


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = words_of(text)
    phrases = [(phrase.words, phrase.label) for phrase in PHRASES]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def collect_license_results(spark, texts, **options) -> list:
    return scan_licenses(documents(spark, texts), **options).orderBy("doc_id").collect()


def test_phrases_match_once_regardless_of_block_boundaries(spark):
    texts = [
        f"{prose(offset, 1)} GNU General-Public\nLICENSE{suffix}"
        for offset in range(200)
        for suffix in ("", " x")
    ]
    texts += [
        None,
        "",
        "...",
        "cc by cc by-cc",
        "by cc",
        "MİT license",
        "mit\xa0license",
        "mit_license",
    ]
    texts += ["é mit licenses", f"{prose(200_000, 2)} Apache License"]
    for text, row in zip(texts, collect_license_results(spark, texts), strict=True):
        assert row.n_words == len(words_of(text))
        assert [
            (match.start, match.label) for match in row.matches if match.phrase
        ] == find_phrase_positions(text)


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_filters_retain_all_blocks_meeting_threshold(spark, threshold):
    rng = random.Random(3)
    templates = [
        Template(f"t{n}", prose(rng.randrange(2, 30), n, vocabulary=120))
        for n in range(25)
    ]
    texts = [
        prose(rng.randrange(300), 100 + n, vocabulary=rng.choice([60, 120, 200]))
        for n in range(60)
    ]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(0, max(len(words) - 64, 1), 64):
            for template in templates:
                overlap = len({*template.words} & {*words[start : start + 128]})
                size = len({*template.words})
                expected += [(doc_id, start, template.label, overlap / size)] * (
                    overlap >= math.ceil(threshold * size)
                )
    rows = collect_license_results(
        spark, texts, templates=templates, threshold=threshold
    )
    assert_same_rows(
        [(row.doc_id, *match[:3]) for row in rows for match in row.matches], expected
    )
    assert expected


def test_reworded_notices_are_not_mislabelled_as_similar_licenses(spark):
    notices = {notice.label: notice.text for notice in NOTICES}
    reworded = notices["mit"].replace("hereby", "herewith").replace(" of ", "\n * of ")
    texts = [
        f"{prose(100, 1)} {reworded}",
        notices["gpl"],
        notices["lgpl"],
        "You may copy this file, the software.",
    ]
    labels = [
        {match.label for match in row.matches}
        for row in collect_license_results(spark, texts)
    ]
    assert labels == [{"mit"}, {"gpl"}, {"gpl", "lgpl"}, set()]


def test_handles_null_ids_duplicates_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_dataframe(
            spark, [(None, "CC BY"), (1, "a b"), (1, "a b"), (1, "c")], DOCS_SCHEMA
        )
    )
    actual = [
        (row.doc_id, row.n_words, len(row.matches))
        for row in scan_licenses(docs).collect()
    ]
    assert_same_rows(actual, [(None, 2, 1), (1, 2, 0), (1, 1, 0)])
    assert collect_license_results(spark, []) == []


def test_license_report_matches_brute_force_and_tokenizes_once(
    spark, medium_warehouse, capsys
):
    expected = []
    for doc in read_corpus(spark, medium_warehouse).collect():
        starts, labels = list(zip(*find_phrase_positions(doc.text))) or ((), ())
        bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc.doc_id,
                len(words_of(doc.text)),
                len(starts),
                *bounds,
                ",".join(sorted(set(labels))),
            )
        )
    report_df = license_report(spark, medium_warehouse)
    report_df.explain()
    plan = capsys.readouterr().out
    rows = report_df.collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        label in row.labels.split(",")
        for row in rows
        for label in filter(None, row.base_labels.split(","))
    )
    assert plan.count("split(") == 1 and not re.search("Python|Arrow|ExistingRDD", plan)
