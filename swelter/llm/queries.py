"""Queries that run each operator with its production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.dedup import DigestIndex
from swelter.llm.extraction import extract_articles
from swelter.llm.jaccard import find_near_duplicate_groups
from swelter.llm.languages import identify_languages, train_languages
from swelter.llm.licenses import scan_licenses
from swelter.llm.mixing import plan_curriculum
from swelter.llm.neighbours import find_nearest_neighbours
from swelter.llm.packing import tokenize_and_chunk, pack_chunks
from swelter.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from swelter.scratch import make_scratch_path


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold`` out of ``n_folds``, based on the CRC-32 of its ``doc_id`` as a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, with its length in characters."""
    articles = extract_articles(
        read_corpus(spark, corpus_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a quarter for testing."""
    return train_toxicity(
        read_corpus(spark, corpus_dir),
        read_corpus(spark, corpus_dir, "labels").filter(~in_fold(2, 4)),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scored = score_toxicity(
        read_corpus(spark, corpus_dir), toxicity_model(spark, corpus_dir)
    )
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def near_copy_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(read_corpus(spark, corpus_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's license name matches (``base``), all matched labels and highest containment score."""

    def join_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_corpus(spark, corpus_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["phrase"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_corpus(spark, corpus_dir)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, train_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packing_manifest(docs: DataFrame, position: Column | None = None) -> DataFrame:
    """Return each chunk's placement in 2,048-token sequences, with a checksum instead of its token ids."""
    chunks = (
        tokenize_and_chunk(docs, position=position)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_chunks(chunks).drop("position")


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_corpus(spark, corpus_dir))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the curriculum, and its first position."""
    grouped = plan_curriculum(read_corpus(spark, corpus_dir)).groupBy(
        "number", "doc_id", "size", "source_size", "target"
    )
    scheduled_words = (F.count("position") * F.col("size")).alias("taken")
    return grouped.agg(scheduled_words, F.min("position").alias("first_position")).drop(
        "number"
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group by adding all documents to a new digest index."""
    results = DigestIndex(spark, make_scratch_path(spark, "digests")).admit(
        read_corpus(spark, corpus_dir)
    )
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
