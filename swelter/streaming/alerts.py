"""Streaming alerts for warning level changes and temperature anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.columns import is_finite
from swelter.functions.heat import is_valid_level
from swelter.operators.latest import keep_highest_id
from swelter.operators.lookup import join_lookup
from swelter.operators.ordered import Slices
from swelter.plans.climate.normals import compute_monthly_normals
from swelter.schemas import column_names
from swelter.scratch import make_scratch_path
from swelter.sources.tables import (
    SEGMENT_COLUMN,
    Batch,
    Table,
    UpsertTable,
    hash_segment,
)
from swelter.sources.topics import BATCH_LIMIT_OPTIONS, stream_table
from swelter.sources.warehouse import Source, read_facts
from swelter.streaming.runner import Run

LEVEL_CHANGES_SCHEMA = (
    "id bigint, location_id string, date_id date, time_id string, "
    "previous_level bigint, warning_level bigint, direction string"
)
LAST_LEVELS_SCHEMA = "location_id string, id bigint, warning_level bigint"
NORMALS_SCHEMA = (
    "location_id string, month int, normal_temperature double, normal_sd double"
)
ANOMALIES_SCHEMA = (
    "reading_id bigint, location string, read_at timestamp_ntz, temperature double, "
    "normal_temperature double, normal_sd double"
)


def detect_level_changes(facts: DataFrame, last_levels: DataFrame) -> DataFrame:
    """Return the facts whose warning level differs from their location's previous one, by ID. The initial level is 0.

    ``last_levels`` holds each location's latest fact from earlier batches. It is unioned with the
    new facts and ordered in slices, so that a skewed location isn't processed by a single task.
    """
    combined_df = facts.withColumn("new", F.lit(True)).unionByName(
        last_levels, allowMissingColumns=True
    )
    lagged_df = Slices.of(combined_df, ["location_id"], ["id"]).with_previous(
        combined_df, "warning_level", "previous_level"
    )
    changed_df = lagged_df.fillna(0, ["previous_level"]).filter(
        "new AND warning_level <> previous_level"
    )
    direction = F.when(
        F.col("warning_level") > F.col("previous_level"), "up"
    ).otherwise("down")
    return changed_df.withColumn("direction", direction).select(
        *column_names(LEVEL_CHANGES_SCHEMA)
    )


def start_level_alerts(
    facts: DataFrame, alerts_table: Table, runner: Run
) -> StreamingQuery:
    """Append an alert for every warning level change. Facts must arrive in ID order across batches."""
    levels_table = UpsertTable(
        facts.sparkSession, f"{runner.progress}/levels", LAST_LEVELS_SCHEMA
    )

    def get_latest_per_location(df: DataFrame) -> DataFrame:
        return keep_highest_id(df, "location_id")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Commit the alerts first: once the levels are upserted, a replay can no longer derive them.
        alerts_table.append(
            detect_level_changes(batch_df, levels_table.read().drop(SEGMENT_COLUMN)),
            batch,
        )
        latest_df = get_latest_per_location(
            batch_df.select(*column_names(LAST_LEVELS_SCHEMA))
        ).withColumn(SEGMENT_COLUMN, hash_segment("location_id"))
        levels_table.upsert(latest_df, get_latest_per_location, batch)

    valid_df = facts.filter(F.isnotnull("location_id") & is_valid_level())
    return runner.in_steps(
        valid_df.select("id", "location_id", "date_id", "time_id", "warning_level"),
        "id",
        process_batch,
    )


def stream_warning_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a location's warning level changes, and return all alerts."""
    output = output or make_scratch_path(spark, "level-alerts")
    alerts_table = Table(spark, f"{output}/alerts", LEVEL_CHANGES_SCHEMA)
    runner = Run(f"{output}/progress", every)
    start_level_alerts(
        stream_table(spark, source, "weather_data", runner.progress),
        alerts_table,
        runner,
    ).awaitTermination()
    return alerts_table.read()


def detect_anomalies(
    readings: DataFrame, normals: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Return the readings more than ``deviations`` standard deviations from their location's monthly normal."""
    valid_df = readings.filter(is_finite("temperature")).withColumn(
        "month", F.month("read_at")
    )
    joined_df = join_lookup(
        valid_df,
        normals.withColumnRenamed("location_id", "location"),
        ["location", "month"],
    )
    is_anomaly = F.abs(
        F.col("temperature") - F.col("normal_temperature")
    ) > deviations * F.col("normal_sd")
    return joined_df.filter(is_anomaly).select(*column_names(ANOMALIES_SCHEMA))


def start_anomaly_detection(
    readings: DataFrame,
    normals: DataFrame,
    anomalies_table: Table,
    runner: Run,
    deviations: float = 3.0,
) -> StreamingQuery:
    """Append each anomalous reading exactly once. The job is stateless, so arrival order doesn't matter."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        anomalies_table.append(detect_anomalies(batch_df, normals, deviations), batch)

    return runner.for_each_batch(readings, process_batch)


def load_or_compute_normals(
    spark: SparkSession, source: Source, path: str
) -> DataFrame:
    """Load the monthly normals from ``path``, computing them on first use so that all batches and restarts share them."""
    normals_table = Table(spark, path, NORMALS_SCHEMA)
    if not normals_table.exists():
        normals_table.replace(compute_monthly_normals(read_facts(spark, source)))
    return normals_table.read()


def stream_unusual_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag readings that are outliers against their location's monthly normal, and return all anomalies."""
    output = output or make_scratch_path(spark, "unusual")
    normals = load_or_compute_normals(spark, source, f"{output}/normals")
    anomalies_table = Table(spark, f"{output}/flagged", ANOMALIES_SCHEMA)
    runner = Run(f"{output}/progress", every)
    readings = stream_table(
        spark, source, "sensor_readings", runner.progress, BATCH_LIMIT_OPTIONS
    )
    start_anomaly_detection(
        readings, normals, anomalies_table, runner, deviations
    ).awaitTermination()
    return anomalies_table.read()
