"""Article extraction tests. Pages and hosts are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swelter.llm.extraction import extract_articles, learn_templates
from swelter.llm.html_pages import parse_page
from swelter.llm.html_templates import extract
from swelter.llm.queries import page_articles, read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.rows import make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"


def article(page_id: int) -> list[str]:
    shared_quote = ["A line that many articles quote."] * (page_id % 3 == 0)
    return [
        f"Title {page_id}",
        *(prose(40, 10 * page_id + n) for n in range(1 + page_id % 3)),
        *shared_quote,
    ]


def make_unmarked_page(page_id: int) -> str:
    """Build a page without semantic tags or class names, so only a learned template can locate the article."""
    title, *paragraphs = article(page_id)
    return (
        f"<div><a href=/>Home</a> <a href=/x>News</a></div><div>Buy {prose(8, -page_id)} today</div>"
        f"<div><h1>{title}</h1><div>Reading this means that you agree to our terms.</div><p>{'<p>'.join(paragraphs)}"
        f"<p>Thank you for reading.</p><ul><li><a href=/{page_id}>{prose(5, 999 + page_id)}</a></ul></div>"
        f"<div>{f'<p>A reader says {prose(9, 500 + page_id)}' * (page_id % 4)}</div><div>{prose(300, 7777)}</div>"
    )


def texts(spark, rows, templates=None) -> list[str]:
    articles_df = extract_articles(
        with_conflicting_columns(make_dataframe(spark, rows, PAGES_SCHEMA)).repartition(
            3
        ),
        templates,
    )
    return [row.text for row in articles_df.orderBy("page_id").collect()]


def test_template_removes_boilerplate_missed_by_single_page_extraction(spark):
    rows = [
        (n, f"https://News.example.org:8080/{n}", make_unmarked_page(n))
        for n in range(30)
    ]
    assert texts(spark, rows) == ["\n\n".join(article(n)) for n in range(30)]
    assert "agree to our terms" in extract(parse_page(make_unmarked_page(0)), None)
    templates = learn_templates(make_dataframe(spark, rows, PAGES_SCHEMA))
    assert texts(
        spark, [(0, "http://news.example.org/new", make_unmarked_page(99))], templates
    ) == ["\n\n".join(article(99))]


LAYOUTS = [
    "<div><header><h1><a href=/>Site</a></h1>{menu}</header><main><article><header>{h1}</header>{body}</article>",
    "<table><tr><td colspan=2>Site</td></tr><tr><td>{menu}</td><td>{h1}{body}</td></tr><tr><td>{other}</table>",
    "<div><h1>Site</h1>{menu}</div><div class=post><h2>{title}</h2>{body}</div><div class=talk><p>{other}</div>",
    "<main>{h1}<article>{body}</article><section><p>{other}</section></main>",
    "<article>{h1}<div class=adBox>{other}</div>{body}<h3>3 Comments</h3><div><b>reader</b><p>{other}</div></article>",
    "<article>{h1}{body}</article><article><h2><a href=/next>Next</a></h2><p>{other}</article>",
    "<div class=a1>{menu}</div><div class=a2>{other}</div><div class=a3>{h1}{body}</div>",
    '<div class="box story">{h1}{body}</div><div class="box extra"><p>{other}</div>',
    '<form><div class="page sidebar-right"><div>{h1}{body}</div><div class=sidebar>{other}</div></div></form>',
    "<header>{menu}</header><div class=post><header>{h1}</header>{body}</div><footer>{other}</footer>",
    "<div>{menu}</div><div>{h1}{body}</div>",
    "<div>{menu}</div><div>{other}</div><div>{h1}{body}</div>",
]


@pytest.mark.parametrize(
    "host", ["layout{layout}", "page{number}", "all", "pair{pair}"]
)
def test_extracts_articles_from_single_and_mixed_layout_hosts(spark, host):
    rows = []
    for page_id, layout in enumerate(
        n for n in range(len(LAYOUTS)) for _ in range(10 + n)
    ):
        title, *paragraphs = article(page_id)
        parts = {
            "title": title,
            "h1": f"<h1>{title}</h1>",
            "body": "".join(f"<p>{text}</p>" for text in paragraphs),
        }
        page = LAYOUTS[layout].format(
            menu="<a href=/>Home</a> <a href=/x>News</a>",
            other=prose(12, -page_id),
            **parts,
        )
        subdomain = host.format(layout=layout, number=page_id, pair=layout // 2)
        rows.append(
            (
                page_id,
                f"http://{subdomain}.example.org/",
                f"<title>{title}</title>{page}",
            )
        )
    assert texts(spark, rows) == [
        "\n\n".join(article(page_id)) for page_id in range(len(rows))
    ]


def test_preserves_full_text_of_exact_and_near_duplicates_on_same_host(spark):
    body = prose(50, 1)
    bodies = {
        "a": [["Title", "Same", body]] * 10,
        "b": [["Title", f"Edit {n}", body] for n in range(10)],
    }
    pages = [(host, blocks) for host in bodies for blocks in bodies[host]]
    layout = "<div class=ad>Ad {}</div><article><h1>{}</h1><p>{}<p>{}</article>"
    rows = [
        (n, f"http://{host}.example.org/", layout.format(n, *blocks))
        for n, (host, blocks) in enumerate(pages)
    ]
    assert texts(spark, rows) == ["\n\n".join(blocks) for _, blocks in pages]


def test_preserves_elements_unique_to_heavily_duplicated_article(spark):
    articles = [[f"Title {n}", prose(40, n)] for n in range(20)] + [
        ["Copied", prose(40, 99), "A quotation."]
    ] * 10
    pages = [
        "<article><h1>{}</h1><p>{}".format(*blocks)
        + f"<blockquote>{blocks[-1]}" * (len(blocks) > 2)
        for blocks in articles
    ]
    rows = [(n, "http://example.org/", page) for n, page in enumerate(pages)]
    assert texts(spark, rows) == ["\n\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a &amp;lt; &eacute;&#x21; <b>b</B>c\n\t d<br>e < f<p> <p>g",
            "a &lt; é! bc d e < f\n\ng",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a</article><footer>f",
            "T\n\na",
        ),
        (
            "<nav>n</nav><aside>s</aside><div id=cookie-notice>c</div><form>f</form><p hidden>h<p>a",
            "a",
        ),
        (
            "<article><h1>T</h1><p>a<section class=comments><article><p>a long comment</article></section>",
            "T\n\na",
        ),
        (
            '<form><div class="layout sidebar-left"><main><p>a<span class=ad>b<span>c</span>d</span>e</main>',
            "ae",
        ),
        (
            "<article><ul><li><a href=x>one</a><li>two</ul><table><tr><td>c<td>d</table>",
            "one\n\ntwo\n\nc\n\nd",
        ),
        ("just text <!-- never closed", "just text"),
        ("<div>" * 50_000 + "deep", "deep"),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65; &#0; &#xD800;", "\ufffd A \ufffd \ufffd"),
    ],
    ids=range(10),
)
def test_extracts_single_page_without_template(source, expected):
    assert extract(parse_page(source), None) == expected


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p div li a button main h1 = \" ' x &amp ; <!-- script".split()
            + [" "]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract(parse_page("".join(fragments)), None)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_preserves_all_blocks_when_host_pages_have_unclosed_tags(spark):
    articles = [
        [f"Line {n} of page {page_id}" for n in range(5000)] for page_id in range(3)
    ]
    rows = [
        (n, "http://example.org/", "<article><div>" + "<div>".join(blocks))
        for n, blocks in enumerate(articles)
    ]
    assert texts(spark, rows) == ["\n\n".join(blocks) for blocks in articles]


def test_handles_null_empty_duplicate_and_large_pages(spark):
    long_text = prose(300_000, 1)
    rows = [
        (None, None, "<p>a"),
        (1, "http://x/", None),
        (2, "no url", ""),
        *[(3, "http://x/", f"<p>{long_text}")] * 2,
    ]
    assert (
        texts(spark, rows) == ["a", "", "", long_text, long_text]
        and texts(spark, []) == []
    )


def test_page_articles_query_matches_article_tag_content(spark, medium_warehouse):
    expected = []
    for page in read_corpus(spark, medium_warehouse, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text_blocks = [
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        ]
        expected.append(
            (
                page.page_id,
                page.url,
                text := "\n\n".join(filter(None, text_blocks)),
                len(text),
            )
        )
    assert_same_rows(page_articles(spark, medium_warehouse).collect(), expected)
