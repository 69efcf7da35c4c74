"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.scratch import workspace

MAX_LABELS = 1_000


class LabeledExamples(NamedTuple):
    """Untruncated texts and their labels."""

    texts: pa.Array
    labels: np.ndarray


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_chars: int
) -> LabeledExamples:
    """Sample up to ``max_examples`` texts from ``docs``, balanced across ``label`` values as far as ``labels`` allows.

    Rows are sampled by a hash of ``doc_id``, so the result doesn't depend on partitioning. If the total
    length exceeds ``max_chars``, the longest texts are dropped, never truncated. Only the sampled ids
    are broadcast and selection uses text lengths, so no text is transferred until both limits are met.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    if not label_counts:
        return LabeledExamples(pa.array([], pa.string()), np.array([], int))

    class_size = F.map_from_arrays(
        F.lit(list(label_counts)), F.lit(list(label_counts.values()))
    )[F.col("label")]
    # Approximate each row's rank within its label under a random ordering.
    approx_rank = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * class_size
    ranked = labels.withColumn("draw", approx_rank).filter(F.col("draw") < max_examples)
    sampled_ids = ranked.orderBy("draw", "doc_id", "label").limit(max_examples)
    texts = (
        docs.select("doc_id", "text")
        .filter(F.length("text") > 0)
        .join(F.broadcast(sampled_ids), "doc_id")
    )
    with workspace(docs.sparkSession) as scratch:
        texts = scratch.materialize(
            texts.withColumn("row", F.monotonically_increasing_id())
        )
        selected = texts.join(
            F.broadcast(_select_shortest_texts(texts, max_examples, max_chars)), "row"
        )
        sample = selected.select("text", "label", "chars").toArrow().sort_by("chars")
    return LabeledExamples(sample["text"].combine_chunks(), sample["label"].to_numpy())


def _select_shortest_texts(
    texts: DataFrame, max_examples: int, max_chars: int
) -> DataFrame:
    """Return the ``row`` id and cumulative length (``chars``) of the shortest texts that fit within both limits."""
    sort_columns = ["length", "doc_id", "content", "label"]
    lengths = texts.selectExpr(
        "row", "length(text) AS length", "doc_id", "xxhash64(text) AS content", "label"
    )
    cumulative_chars = (
        F.sum("length").over(Window.orderBy(*sort_columns, "row")).alias("chars")
    )
    return (
        lengths.orderBy(sort_columns)
        .limit(max_examples)
        .select("row", cumulative_chars)
        .filter(F.col("chars") <= max_chars)
    )
