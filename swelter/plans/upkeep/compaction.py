"""Compact the loader's small files into a few large files per date partition."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from swelter.scratch import materialize, make_scratch_path
from swelter.session import get_shuffle_partitions
from swelter.sources.tables import Table
from swelter.sources.warehouse import Source, read_facts_with_all_columns

MIN_FACTS_PER_FILE = 100_000
MAX_FACTS_PER_FILE = 20_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted files don't match the original facts, or the table was modified concurrently."""


def compact(facts: DataFrame, target: str, facts_per_file: int | None = None) -> Table:
    """Overwrite the table at ``target`` with ``facts``, partitioned by date.

    Each date gets one file per ``facts_per_file`` rows, by default a quarter of one task's share of the
    table. A small partition therefore has a single file, while a large one is written by many tasks. Files
    are sorted by location so that single-location reports can skip most of each file.

    Compaction never changes a table's contents: if ``target`` exists, ``facts`` must match its rows.
    The new files are committed only after they are read back and verified by row count and a checksum of
    all columns, and only if there was no concurrent append. Until then, readers see the old files.
    """
    table = Table(facts.sparkSession, target, partition_by=["date_id"])
    shuffle_partitions = get_shuffle_partitions(facts.sparkSession)
    snapshot = table.note()
    expected = _compute_fingerprint(table.read() if snapshot.version else facts)
    counts_by_date = facts.groupBy(F.col("date_id").alias("planned_date")).agg(
        F.count("*").alias("facts")
    )
    partition_sizes = materialize(counts_by_date)
    total_facts = expected.facts
    facts_per_file = facts_per_file or min(
        max(total_facts // (4 * shuffle_partitions), MIN_FACTS_PER_FILE),
        MAX_FACTS_PER_FILE,
    )

    def validate_rewrite(written_facts: DataFrame) -> None:
        if (actual := _compute_fingerprint(written_facts)) != expected:
            raise CompactionError(
                f"the {actual.facts} facts written differ from the {total_facts} that they would replace"
            )
        if table.note().version != snapshot.version:
            raise CompactionError(
                f"{target} was written to meanwhile: stop the loader, and compact again"
            )

    file_counts = partition_sizes.select(
        "planned_date", F.ceil(F.col("facts") / facts_per_file).alias("files")
    )
    with_file_counts = facts.join(
        file_counts.filter("files > 1"), F.equal_null("date_id", "planned_date"), "left"
    )
    num_tasks = max(shuffle_partitions, total_facts // facts_per_file + 1)
    file_number = F.coalesce(F.pmod(F.xxhash64("id"), "files"), F.lit(0))
    repartitioned = with_file_counts.repartitionById(
        num_tasks, F.pmod(F.hash("date_id") + file_number, F.lit(num_tasks)).cast("int")
    )
    table.rewrite(
        repartitioned.select(facts.columns).sortWithinPartitions(
            "date_id", "location_id", "id"
        ),
        snapshot,
        validate_rewrite,
    )
    return table


def _compute_fingerprint(facts: DataFrame) -> Row:
    checksum = F.bit_xor(F.xxhash64(*sorted(facts.columns)))
    return facts.agg(F.count("*").alias("facts"), checksum.alias("checksum")).first()


def describe_layout(table: Table) -> DataFrame:
    """Return the fact count, distinct location id count, id range and file count for each date in a fact table."""
    facts = table.read().withColumn("file", F.input_file_name())
    partial_stats = facts.groupBy("date_id", "location_id", "file").agg(
        F.count("*").alias("facts"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return partial_stats.groupBy("date_id").agg(
        F.sum("facts").alias("facts"),
        F.count_distinct("location_id").alias("locations"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.count_distinct("file").alias("files"),
    )


def compact_fact_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    facts_per_file: int | None = None,
) -> DataFrame:
    """Compact the warehouse's facts into a date-partitioned table and return a summary of its layout."""
    target = output or make_scratch_path(spark, "compact")
    return describe_layout(
        compact(read_facts_with_all_columns(spark, source), target, facts_per_file)
    )
