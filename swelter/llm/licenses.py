"""Detect license notices with an exact set-containment join, using only built-in Spark functions.

Each text is split into overlapping blocks of words, so that any notice fits entirely within one block. A
block matches a template if it contains at least the threshold fraction of the template's distinct words.
With words sorted by ascending corpus frequency, a matching pair must share a word in both prefixes
(prefix filter), and the block must have enough words both in total (length filter) and from the shared
word onward (positional filter). Overlap is only computed for candidates that pass these filters.
"""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.frames import row_key

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MIN_STRIDE = 64


@dataclass(frozen=True)
class Template:
    """Reference text used to detect a license.

    A ``phrase`` template only matches where its words appear consecutively. Other templates also match
    slightly reworded notices, provided they contain the ``keyword`` that distinguishes the license from
    related ones.
    """

    label: str
    text: str
    phrase: bool = False
    keyword: str | None = None

    @property
    def words(self) -> list[str]:
        return [word for word in re.split(_SEPARATORS, self.text.lower()) if word]


# The names of common licenses.
PHRASES = (
    Template("gpl", "GNU General Public License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("cc-by", "CC BY", phrase=True),
    Template("mit", "MIT License", phrase=True),
)

# The opening words of the standard notices of common licenses.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation"
)
NOTICES = (
    Template("agpl", _GNU_NOTICE.format("Affero "), keyword="affero"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        keyword="apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("gpl", _GNU_NOTICE.format("")),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", _GNU_NOTICE.format("Lesser "), keyword="lesser"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        keyword="mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_POSTINGS_SCHEMA = "array<struct<token string, label string, needed int, wanted array<string>, keyword string, phrase array<string>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and case-insensitive license ``matches``.

    Each match has a zero-based word offset (``start``), a ``label``, the template's ``containment`` score and
    a ``phrase`` flag. A phrase matches once per occurrence; a notice matches once per block that contains it,
    at the block's start offset. Null and empty texts have no words and no matches. Rows are deduplicated by
    id and text. Document text is never shuffled, and only the templates are broadcast.
    """
    if (
        not 0 < threshold <= 1
        or not templates
        or not all(template.words for template in templates)
    ):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and every template must have words"
        )
    stride = max(MIN_STRIDE, *(len(template.words) for template in templates))
    words = F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), _SEPARATORS), ""
    )
    tokenized = docs.select(row_key(), words.alias("all_words"))
    word_order = _sort_words_by_frequency(
        tokenized, {word for template in templates for word in template.words}
    )
    postings = _build_prefix_postings(
        templates, word_order, Fraction(threshold).limit_denominator(1_000_000)
    )
    index = docs.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(postings)), _POSTINGS_SCHEMA))
    )

    min_overlap = min(posting["needed"] for posting in postings)
    # array_intersect preserves the order of its first argument.
    blocks = _build_overlapping_blocks(tokenized, stride).withColumn(
        "tokens", F.array_intersect(F.lit(word_order), "words")
    )
    prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0))
    )
    # Append an empty sentinel token, which matches no template, so documents without candidates keep a row.
    probes = blocks.select(
        "*", F.posexplode(F.array_append(prefix, "")).alias("place", "token")
    )
    length_filter = F.size("tokens") >= F.col("needed")
    position_filter = F.size("tokens") - F.col("place") >= F.col("needed")
    candidates = probes.join(
        F.broadcast(index),
        (probes.token == index.token) & length_filter & position_filter,
        "left",
    )
    candidates = candidates.filter(
        F.isnotnull("label") | ((F.col("start") == 0) & (F.col("place") == 0))
    )
    matches = candidates.select(
        "key", "n_words", F.explode_outer(_verified_matches()).alias("match")
    )
    doc_matches = matches.groupBy("key", "n_words").agg(
        F.array_sort(F.collect_set("match")).alias("matches")
    )
    return doc_matches.select("key.doc_id", F.col("n_words").cast("bigint"), "matches")


def _build_overlapping_blocks(tokenized: DataFrame, stride: int) -> DataFrame:
    """Split texts into blocks of ``2 * stride`` words, ``stride`` words apart. An empty text gives one empty block."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("all_words") - stride - 1, F.lit(0)), F.lit(stride)
    )

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("start"),
            F.slice("all_words", start + 1, 2 * stride).alias("words"),
        )

    chunked = tokenized.select(
        "key",
        F.size("all_words").alias("n_words"),
        F.transform(starts, build_block).alias("blocks"),
    )
    return chunked.select("key", "n_words", F.inline_outer("blocks"))


def _sort_words_by_frequency(tokenized: DataFrame, vocabulary: set[str]) -> list[str]:
    """Return the template vocabulary sorted by ascending corpus frequency."""
    words = tokenized.select(F.explode_outer("all_words").alias("word")).filter(
        F.col("word").isin(vocabulary)
    )
    counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_postings(
    templates: Sequence[Template], word_order: list[str], threshold: Fraction
) -> list[dict]:
    """Index each template by its ``k + 1`` rarest words, where a matching block may be missing up to ``k`` words."""
    postings = []
    for template in templates:
        tokens = sorted(set(template.words), key=word_order.index)
        min_overlap = (
            len(tokens) if template.phrase else math.ceil(threshold * len(tokens))
        )
        entry = {
            "label": template.label,
            "needed": min_overlap,
            "wanted": tokens,
            "keyword": template.keyword,
        }
        entry["phrase"] = template.words if template.phrase else None
        postings += [
            entry | {"token": token}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return postings


def _verified_matches() -> Column:
    """Return a candidate's matches, or null if its overlap is too small or a required keyword is missing."""
    overlap = F.size(F.array_intersect("wanted", "tokens"))
    has_keyword = F.isnull("keyword") | F.array_contains("tokens", F.col("keyword"))
    phrase_offsets = F.expr(
        "filter(sequence(0, size(words) - 1), at -> slice(words, at + 1, size(phrase)) = phrase)"
    )

    def build_match(offset: Column) -> Column:
        containment = (overlap / F.size("wanted")).alias("containment")
        start = (F.col("start") + offset).cast("bigint").alias("start")
        return F.struct(
            start, "label", containment, F.isnotnull("phrase").alias("phrase")
        )

    offsets = F.when(F.isnull("phrase"), F.array(F.lit(0))).otherwise(phrase_offsets)
    return F.when(
        (overlap >= F.col("needed")) & has_keyword, F.transform(offsets, build_match)
    )
