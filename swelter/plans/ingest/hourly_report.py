"""End-to-end batch pipeline: parse sensor payloads, build facts, join dimensions and compute hourly means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators import means, messages
from swelter.operators.enrichment import to_fact_rows, parse_and_enrich_payloads
from swelter.operators.fact_ids import MESSAGE_KEY, IdBlock
from swelter.operators.star import Star
from swelter.scratch import make_scratch_path, workspace
from swelter.sources.fact_stores import FolderFacts
from swelter.sources.tables import Table
from swelter.sources.warehouse import Source, read_star, read_table


def rebuild_facts(
    payloads: DataFrame, fact_table: Table, quarantine_table: Table
) -> None:
    """Overwrite the fact and quarantine tables. Each payload produces one row in exactly one of them."""
    with workspace(payloads.sparkSession) as work:
        enriched = work.materialize(
            parse_and_enrich_payloads(messages.payloads_to_messages(payloads))
        )
        quarantine_table.replace(messages.rejected(enriched, F.col("stage")))
        fact_rows = to_fact_rows(messages.filter_accepted(enriched), keep=MESSAGE_KEY)
        fact_table.replace(
            IdBlock.reserve(fact_rows, after=0)
            .assign(fact_rows)
            .hint("rebalance", "date_id")
        )


def compute_hourly_means(star: Star) -> DataFrame:
    """Return the count and means of complete rows per location name, date and hour."""
    keys = ["location_name", "date_id", "hour"]
    sums = (
        means.sum_by_location_name(star, keys[1:]).groupBy(*keys).agg(*means.sum_aggs())
    )
    return means.to_means(sums, *keys, "facts")


def payloads_to_hourly_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a fact table under ``output`` from the raw payloads and return its hourly means."""
    output = output or make_scratch_path(spark, "hourly-report")
    fact_store = FolderFacts(spark, f"{output}/weather_data")
    quarantine_table = Table(spark, f"{output}/quarantine", messages.QUARANTINE_SCHEMA)
    rebuild_facts(
        read_table(spark, source, "sensor_payloads"), fact_store.table, quarantine_table
    )
    return compute_hourly_means(read_star(spark, source, fact_store.read()))
