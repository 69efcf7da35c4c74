"""Exact deduplication against a persistent digest index, using only built-in Spark functions."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.frames import select_rows_by_key, row_key
from swelter.operators.lookup import join_lookup
from swelter.scratch import materialize, workspace
from swelter.session import get_shuffle_partitions
from swelter.sources.files import FileSystem


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 of ``text`` with ASCII whitespace runs collapsed to one space. Null is treated as empty."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\t-\r]", " ")
    return F.unhex(F.sha2(normalized, 256))


class DigestIndex:
    """Persistent index mapping each ingested text's ``digest`` to the ``keep_id`` of its first occurrence.

    The index is a Parquet table in ``folder``, bucketed and sorted by digest. Each incoming batch is shuffled
    into the same buckets for a sort-merge join, so the index itself is never shuffled or rewritten.
    The number of ``buckets`` is fixed when the folder is first used. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        fs = FileSystem(spark, folder)
        self.folder = fs.qualified(folder)
        self.buckets = int(
            fs.remember(
                f"{self.folder}/_buckets", str(buckets or get_shuffle_partitions(spark))
            )
        )

    def admit(self, docs: DataFrame) -> DataFrame:
        """Append new digests to the index and return a ``kept`` flag for every row of ``docs``.

        The result also has ``key``, ``doc_id``, ``digest``, ``keep_id`` and ``group_size``, the number of
        rows in this batch with the same digest. Earlier batches take precedence. Within a batch the
        smallest id is kept, with null ids ranked last. Identical rows get the same result.
        Idempotent: rerunning a batch, even after a crash, adds no duplicates and returns the same result.
        """
        with workspace(self.spark) as scratch, self.as_table() as index_table:
            digests = scratch.materialize(
                docs.select(row_key(), "doc_id", text_digest("text").alias("digest"))
            )
            groups = digests.groupBy("digest").agg(
                F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
            groups = scratch.materialize(groups)
            new_digests = self.merge(
                groups.select("digest", "keep_id"), index_table, "left_anti"
            )
            new_digests.repartition(self.buckets, "digest").write.insertInto(
                index_table
            )
            keep_ids = scratch.materialize(
                self.merge(groups.drop("keep_id"), index_table, "inner")
            )
            joined = join_lookup(digests, keep_ids, ["digest"])
            return materialize(
                joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            )

    def merge(self, digests: DataFrame, index_table: str, how: str) -> DataFrame:
        """Sort-merge join ``digests`` to the index on ``digest``, using the table name from :meth:`as_table`."""
        return digests.join(self.spark.table(index_table).hint("merge"), "digest", how)

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name. Spark only tracks bucketing in the catalog."""
        table_name = f"digest_index_{uuid4().hex}"
        bucket_spec = (
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )
        ddl = f"CREATE EXTERNAL TABLE {table_name} (digest binary, keep_id bigint) USING parquet {bucket_spec} LOCATION :at"
        self.spark.sql(ddl, args={"at": self.folder})
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Deduplicate with :meth:`DigestIndex.admit`, returning one unchanged row for each text new to the index."""
    return select_rows_by_key(docs, index.admit(docs).filter("kept"))
