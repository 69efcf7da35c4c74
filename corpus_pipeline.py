"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized to Parquet.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input schema, and all of them handle null values,
empty or duplicate rows, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from swelter.llm.dedup import DigestIndex, drop_exact_duplicates
from swelter.llm.frames import stored_order
from swelter.llm.jaccard import drop_near_duplicates
from swelter.llm.mixing import mix_documents
from swelter.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from swelter.llm.queries import packing_manifest, read_corpus, toxicity_model
from swelter.llm.toxicity import drop_toxic
from swelter.scratch import Workspace, materialize, make_scratch_path, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, make_scratch_path(spark, "digests"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, in training order. Texts with no words are excluded."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences that follow the row order. Duplicate rows are packed separately."""
    return packing_manifest(docs, stored_order(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. Intermediate tables are deleted on completion."""
    with workspace(spark) as scratch:
        return materialize(
            STAGES[-1][1](spark, _run_upstream_stages(scratch, sf_dir), sf_dir)
        )


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but return the assembled sequences with their token ids, in training order."""
    with workspace(spark) as scratch:
        docs = _run_upstream_stages(scratch, sf_dir)
        return assemble_sequences(
            pack_chunks(tokenize_and_chunk(docs, position=stored_order(docs)))
        )


def _run_upstream_stages(scratch: Workspace, sf_dir: str) -> DataFrame:
    docs = read_corpus(scratch.spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = scratch.materialize(stage(scratch.spark, docs, sf_dir))
    return docs
