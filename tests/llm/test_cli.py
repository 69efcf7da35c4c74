"""Tests for the LLM data CLI. All pages, texts and chat turns are synthetic."""

import pytest

from swelter.llm.cli import main
from tests.llm.corpus import prose
from tests.rows import make_dataframe


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name: str, *options: str) -> str:
        main([name, *options, "--save", f"{tmp_path}/{name}"], spark)
        return f"{tmp_path}/{name}"

    return run_command


def test_commands_chain_from_pages_to_packed_sequences(spark, tmp_path, run):
    texts = [prose(50, 1), prose(50, 1), prose(51, 1), "Under the MIT License."]
    pages = [
        (n, "http://example.org/", f"<nav>Home</nav><p>{text}", "en", "web", 0)
        for n, text in enumerate(texts)
    ]
    schema = (
        "doc_id bigint, url string, html string, lang string, source string, toxic int"
    )
    make_dataframe(spark, pages, schema).write.parquet(f"{tmp_path}/pages")
    docs_path = run("extract", "--pages", f"{tmp_path}/pages")
    assert (
        spark.read.parquet(run("licenses", "--docs", docs_path))
        .filter("size(matches) > 0")
        .first()
        .doc_id
        == 3
    )
    docs_path = run("languages", "--docs", docs_path, "--labelled", docs_path)
    docs_path = run("detox", "--docs", docs_path, "--labels", docs_path)
    docs_path = run("dedup", "--docs", docs_path, "--index", f"{tmp_path}/index")
    docs_path = run("near_dedup", "--docs", docs_path)
    docs_path = run(
        "mix", "--docs", docs_path, "--weights", '{"web": 1}', "--budget", "2"
    )
    (sequence,) = spark.read.parquet(
        run("pack", "--docs", docs_path, "--capacity", "1000")
    ).collect()
    assert sorted(sequence.doc_ids) == [0, 0, 3, 3]


def test_chat_and_neighbours_commands(spark, tmp_path, run):
    df = spark.range(3).selectExpr(
        "id AS vec_id", "array(id * id + 1D) AS embedding", "id AS conv_id", "0 AS turn"
    )
    df.selectExpr("*", "'assistant' AS role", "'yes' AS text").write.parquet(
        path := f"{tmp_path}/rows"
    )
    assert spark.read.parquet(
        run("chat", "--turns", path, "--learn-to-stop")
    ).first().loss_mask[-2:] == [True, True]
    neighbours_df = spark.read.parquet(
        run("neighbours", "--vectors", path, "--queries", path, "--k", "1")
    )
    assert dict(neighbours_df.select("query_id", "vec_id").collect()) == {
        0: 1,
        1: 0,
        2: 1,
    }
