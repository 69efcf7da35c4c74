"""Batch backfill of archived sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import is_finite, all_not_null
from swelter.operators.enrichment import to_fact_rows, enrich
from swelter.operators.fact_ids import highest_id
from swelter.operators.ordered import Slices
from swelter.schemas import FACTS_SCHEMA, READINGS_SCHEMA
from swelter.scratch import make_scratch_path
from swelter.sources.tables import Table
from swelter.sources.warehouse import Source, read_facts, read_table

BACKFILLED_FACTS_SCHEMA = f"reading_id bigint, {FACTS_SCHEMA}"
REJECTED_READINGS_SCHEMA = f"{READINGS_SCHEMA}, reason string"


def backfill(
    readings: DataFrame, facts: Table, quarantine: Table, id_offset: int
) -> None:
    """Append valid readings to ``facts`` and invalid ones to ``quarantine``, skipping duplicates and existing rows.

    New facts get consecutive ids in ``reading_id`` order, starting after the table's maximum id
    or ``id_offset``, whichever is higher.
    """
    reason = F.when(
        ~all_not_null("read_at", "location", "temperature", "humidity"), "missing_field"
    ).when(~is_finite("temperature", "humidity"), "bad_value")
    validated = readings.withColumn("reason", reason)
    quarantine.append(
        _find_new_readings(quarantine, validated.filter(F.isnotnull("reason")))
    )

    if facts.exists():
        id_offset = (
            facts.read().agg(F.greatest(F.max("id"), F.lit(id_offset))).first()[0]
        )
    valid_readings = _find_new_readings(facts, readings.filter(F.isnull(reason)))
    ranked = Slices.of(readings, [], ["reading_id"]).with_row_number(
        valid_readings, "rank"
    )
    with_ids = ranked.withColumn("id", F.col("rank") + id_offset)
    facts.append(
        to_fact_rows(enrich(with_ids, "read_at"), keep=["reading_id", "id"]).hint(
            "rebalance", "date_id"
        )
    )


def _find_new_readings(table: Table, readings: DataFrame) -> DataFrame:
    """Deduplicate readings and drop those already in ``table``. Duplicates are identical in all columns."""
    deduplicated = readings.distinct()
    return (
        deduplicated.join(table.read(), "reading_id", "left_anti")
        if table.exists()
        else deduplicated
    )


def backfill_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Enrich the archive into a new fact table and return its rows. Ids start after the warehouse's maximum id."""
    output = output or make_scratch_path(spark, "backfill")
    facts = Table(
        spark,
        f"{output}/weather_data",
        BACKFILLED_FACTS_SCHEMA,
        partition_by=["date_id"],
    )
    quarantine = Table(spark, f"{output}/quarantine", REJECTED_READINGS_SCHEMA)
    backfill(
        read_table(spark, source, "sensor_readings"),
        facts,
        quarantine,
        highest_id(read_facts(spark, source)),
    )
    return facts.read()
