"""Extract the main text of web pages by inferring each host's template from all of its pages."""

import json
from collections.abc import Iterator
from dataclasses import asdict, fields
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from swelter.llm.arrays import Batches, slice_batches
from swelter.llm.html_pages import parse_page
from swelter.llm.html_templates import (
    ROOT,
    Template,
    Token,
    infer_template,
    extract,
    extract_page_tokens,
)
from swelter.operators.lookup import join_lookup
from swelter.scratch import materialize, workspace

_TOKEN_FIELDS = [field.name for field in fields(Token)]
_TOKEN_KEYS = _TOKEN_FIELDS[:3]
_TOKEN_SUMS = _TOKEN_FIELDS[3:]


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1)
        ),
        F.lit(""),
    )


def learn_templates(
    pages: DataFrame, min_pages: int = 3, min_support: float = 0.2
) -> DataFrame:
    """Infer a JSON ``template`` per ``host`` from each page's ``url`` and ``html``, omitting hosts without one.

    A token is frequent if it appears on at least ``min_pages`` pages and a ``min_support`` fraction of its
    host's pages. Occurrence vectors are compared by fingerprints that can be summed in any order, so a
    host's pages never need to be shuffled to a single task. Only its frequent tokens are, and their
    number is bounded by the token count of 1 / ``min_support`` average pages.
    """
    valid_pages = pages.select(extract_host("url").alias("host"), "html").filter(
        F.isnotnull("host") & (F.col("html") != "")
    )
    schema = ", ".join(
        f"{name} {'string' if name in ('host', 'tag') else 'long'}"
        for name in ["host", *_TOKEN_FIELDS]
    )
    token_stats = valid_pages.mapInArrow(_extract_token_batches, schema).groupBy(
        "host", *_TOKEN_KEYS
    )
    token_stats = token_stats.agg(*[F.sum(name).alias(name) for name in _TOKEN_SUMS])
    with workspace(pages.sparkSession) as scratch:
        tokens = scratch.materialize(token_stats.filter(F.col("pages") >= min_pages))
        page_counts = tokens.filter(F.col("token") == ROOT).select(
            "host", F.col("pages").alias("host_pages")
        )
        frequent = join_lookup(tokens, page_counts, ["host"]).filter(
            F.col("pages") >= min_support * F.col("host_pages")
        )
        tokens_by_host = frequent.groupBy("host").agg(
            F.collect_list(F.struct(*_TOKEN_FIELDS)).alias("tokens")
        )
        templates = tokens_by_host.select(
            "host",
            F.arrow_udf(_infer_template_batch, "string")("tokens").alias("template"),
        )
        return materialize(templates).filter(F.isnotnull("template"))


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Replace each page's ``html`` with its article ``text``, overwriting any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    separated by a blank line. Null or empty HTML produces empty text. Extraction falls back to the page's
    own structure if its URL is null or its host's pages are too few or too similar to infer a template.
    ``templates`` from :func:`learn_templates` can be reused from an earlier crawl.
    """
    templates = learn_templates(pages) if templates is None else templates
    keyed_pages = pages.drop("text").select(
        extract_host("url").alias("host"), F.struct("*").alias("page")
    )
    text = F.arrow_udf(_extract_article_batch, "string")("page.html", "template").alias(
        "text"
    )
    return (
        join_lookup(keyed_pages, templates, ["host"], "left")
        .select("page.*", text)
        .drop("html")
    )


def _extract_token_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    get_field_values = attrgetter(*_TOKEN_FIELDS)
    for batch in slice_batches(batches, "html"):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            # Use a pseudorandom odd weight per page: equal vectors have equal weighted sums, and collisions are rare.
            weight = xxh3_64_intdigest(html.encode()) | 1
            for token in extract_page_tokens(parse_page(html)).values():
                token.vector = weight * token.occurrences % 2**28
                rows.append((host, *get_field_values(token)))
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), names=["host", *_TOKEN_FIELDS]
        )


def _infer_template_batch(hosts_tokens: pa.Array) -> pa.Array:
    templates = (
        infer_template(Token(**token) for token in tokens.as_py())
        for tokens in hosts_tokens
    )
    return pa.array(
        [template and json.dumps(asdict(template)) for template in templates],
        pa.string(),
    )


def _extract_article_batch(sources: pa.Array, templates: pa.Array) -> pa.Array:
    parsed_templates = {
        raw: Template(**json.loads(raw))
        for raw in templates.unique().drop_null().to_pylist()
    }
    pages = (parse_page(html.as_py() or "") for html in sources)
    return pa.array(
        [
            extract(page, parsed_templates.get(raw))
            for page, raw in zip(pages, templates.to_pylist())
        ],
        pa.string(),
    )
