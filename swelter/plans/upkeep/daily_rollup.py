"""A persisted daily rollup, updated incrementally from new messages without rescanning the facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import month_label
from swelter.operators.enrichment import to_fact_rows
from swelter.operators.facts import daily_sums
from swelter.operators.means import SUMS_SCHEMA, sum_aggs, means_from_sums
from swelter.operators.messages import ENRICHED_FIELDS, filter_accepted, decode
from swelter.scratch import make_scratch_path
from swelter.sources.ledger import iter_new_message_batches
from swelter.sources.tables import SEGMENT_COLUMN, Batch, UpsertTable
from swelter.sources.warehouse import Source, read_facts, read_table

DAILY_SUMS_SCHEMA = f"location_id string, date_id date, {SUMS_SCHEMA}, first_delivery bigint, last_delivery bigint"


class DailyRollup:
    """Sums per location id and date. ``delivery`` is an increasing batch id, and replayed batches are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, DAILY_SUMS_SCHEMA)

    def add_facts(self, facts: DataFrame, delivery: int) -> None:
        """Upsert the daily sums of ``facts``, rewriting only the affected months."""
        batch_id = F.lit(delivery).cast("bigint")
        metadata_columns = {
            "first_delivery": batch_id,
            "last_delivery": batch_id,
            SEGMENT_COLUMN: month_label("date_id"),
        }
        self.table.upsert(
            daily_sums(facts).withColumns(metadata_columns),
            _merge_sums,
            Batch("deliveries", delivery),
        )

    def add_messages(self, messages: DataFrame, delivery: int) -> None:
        """Merge the loadable enriched messages into the rollup, using the date in each payload."""
        self.add_facts(
            to_fact_rows(filter_accepted(decode(messages, ENRICHED_FIELDS))), delivery
        )

    def means(self, since: int) -> DataFrame:
        """Return each row's means, with an ``action`` showing how batches from id ``since`` onward changed it."""
        action = (
            F.when(F.col("last_delivery") < since, "kept")
            .when(F.col("first_delivery") >= since, "insert")
            .otherwise("update")
        )
        return self.table.read().select(
            "location_id",
            "date_id",
            "facts",
            *means_from_sums(),
            action.alias("action"),
        )


def _merge_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(SEGMENT_COLUMN, "location_id", "date_id").agg(
        *sum_aggs(),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )


def merge_daily_rollup(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge new enriched messages into the daily rollup, bootstrapping it from the facts if it doesn't exist."""
    rollup = DailyRollup(spark, output or make_scratch_path(spark, "daily-rollup"))
    if not rollup.table.exists():
        rollup.add_facts(read_facts(spark, source), delivery=0)
    for new_messages, batch in iter_new_message_batches(
        read_table(spark, source, "enriched_messages"), f"{rollup.table.path}/_offsets"
    ):
        rollup.add_messages(new_messages, batch.number)
    return rollup.means(since=1)
