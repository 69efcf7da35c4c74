"""Fact table retention: archive old facts and keep their daily sums to preserve long-term means."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import month_label
from swelter.functions.columns import finite_or_null
from swelter.operators.means import (
    LENIENT_COLUMNS,
    LENIENT_SUMS_SCHEMA,
    sum_aggs,
    lenient_means,
    lenient_sum_aggs,
)
from swelter.plans.defaults import TODAY
from swelter.schemas import MEASURES
from swelter.sources.ledger import WriteAheadLog
from swelter.sources.tables import SEGMENT_COLUMN, VERSION_COLUMN, Table, UpsertTable
from swelter.sources.warehouse import table_path

EXPIRED_SUMS_SCHEMA = (
    f"location_id string, date_id date, facts bigint, {LENIENT_SUMS_SCHEMA}"
)


class RetentionManager:
    """Manages a fact table, the ``archive`` of its expired facts and their ``summary`` per location and date."""

    def __init__(self, spark: SparkSession, facts: str, archive: str, summary: str):
        self.facts = Table(spark, facts, partition_by=["date_id"])
        self.archive = Table(spark, archive, partition_by=["date_id"])
        self.summary = UpsertTable(spark, summary, EXPIRED_SUMS_SCHEMA)
        self._ledger = WriteAheadLog(
            spark, f"{archive}/_runs", writer=f"expiry into {self.archive.path}"
        )
        if not self.facts.exists():
            raise FileNotFoundError(
                f"{facts} is no written table: compact_fact_table makes one of any facts"
            )

    def expire(self, before: date) -> None:
        """Archive facts dated earlier than ``before``. Only their date partitions are read or rewritten.

        Each run is recorded in the write-ahead log first, and all three writes carry its batch number.
        The next call therefore resumes an interrupted run, even after later appends or compactions.
        """

        def plan_steps(_: dict) -> list[dict]:
            version = self.facts.note().version
            date_predicate = f"date_id < DATE '{before.isoformat()}'"
            max_id = (
                self.facts.read(f"{date_predicate} AND {VERSION_COLUMN} <= {version}")
                .agg(F.max("id"))
                .first()[0]
            )
            return (
                []
                if max_id is None
                else [
                    {
                        "facts": f"{date_predicate} AND id <= {max_id}",
                        "version": version,
                    }
                ]
            )

        for run, batch in self._ledger.steps(plan_steps):
            # If the table was compacted after the run was planned, its facts are now in the first live version.
            predicate = f"{run['facts']} AND {VERSION_COLUMN} <= {max(run['version'], self.facts.note().first_live)}"
            expired_df = self.facts.read(predicate)
            self.archive.append(expired_df.hint("rebalance", "date_id"), batch)
            self.summary.upsert(
                _compute_daily_sums(expired_df).withColumn(
                    SEGMENT_COLUMN, month_label("date_id")
                ),
                _merge_sums,
                batch,
            )
            self.facts.delete(predicate, batch)

    def monthly_means(self) -> DataFrame:
        """Return retained and expired fact counts per location and month, with means over the finite values of both."""
        retained_df = _compute_daily_sums(self.facts.read()).withColumnRenamed(
            "facts", "kept_facts"
        )
        expired_df = self.summary.read().withColumnRenamed("facts", "expired_facts")
        count_columns = ["kept_facts", "expired_facts"]
        daily_df = retained_df.unionByName(expired_df, allowMissingColumns=True).fillna(
            0, count_columns
        )
        by_month = daily_df.groupBy(
            "location_id", F.trunc("date_id", "month").alias("month_start")
        )
        monthly_df = by_month.agg(*sum_aggs([*count_columns, *LENIENT_COLUMNS]))
        return monthly_df.select(
            "location_id", "month_start", *count_columns, *lenient_means()
        )


def _compute_daily_sums(facts: DataFrame) -> DataFrame:
    finite_df = facts.withColumns(
        {measure: finite_or_null(measure) for measure in MEASURES}
    )
    return finite_df.groupBy("location_id", "date_id").agg(
        F.count("*").alias("facts"), *lenient_sum_aggs()
    )


def _merge_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(SEGMENT_COLUMN, "location_id", "date_id").agg(
        *sum_aggs(["facts", *LENIENT_COLUMNS])
    )


def expire_facts(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    days_kept: int = 365,
    archive: str | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Archive the warehouse's facts older than ``days_kept`` days and return all monthly means.

    The archive and the summary default to ``expired_facts`` and ``expired_sums`` in the warehouse.
    """
    facts_path = table_path(spark, source, "weather_data")
    retention = RetentionManager(
        spark,
        facts_path,
        archive or f"{source}/expired_facts",
        summary or f"{source}/expired_sums",
    )
    retention.expire(before=today - timedelta(days=days_kept))
    return retention.monthly_means()
