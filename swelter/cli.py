"""Command-line interface for the four streaming services and all jobs."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from swelter.jobs import Job, find_jobs, summary
from swelter.operators.fact_ids import highest_id
from swelter.operators.messages import QUARANTINE_SCHEMA
from swelter.plans.defaults import TODAY
from swelter.session import build_session
from swelter.sources.database import (
    DEFAULT_INSERT_BATCH_SIZE,
    Database,
    is_database_url,
)
from swelter.sources.fact_stores import DatabaseFacts, FactStore, FolderFacts
from swelter.sources.tables import Table
from swelter.sources.topics import (
    ENRICHED_TOPIC,
    RAW_TOPIC,
    is_kafka_address,
    open_topic,
    subscribe_payloads,
)
from swelter.sources.warehouse import read_facts
from swelter.streaming.enrich import start_enrichment
from swelter.streaming.load import start_ingest, start_load
from swelter.streaming.relay import start_relay
from swelter.streaming.runner import Run

Service = Callable[[SparkSession, Namespace, Table, Run], StreamingQuery]


def relay(
    spark: SparkSession, args: Namespace, quarantine: Table, run: Run
) -> StreamingQuery:
    """Forward valid JSON payloads from the landing zone to the raw topic."""
    payloads = subscribe_payloads(spark, args.source, run.progress, args.source_options)
    return start_relay(
        payloads,
        open_topic(args.target, RAW_TOPIC, args.target_options),
        quarantine,
        run,
    )


def enrich(
    spark: SparkSession, args: Namespace, quarantine: Table, run: Run
) -> StreamingQuery:
    """Publish the raw topic's readings, with their derived values, to the enriched topic."""
    raw = open_topic(args.source, RAW_TOPIC, args.source_options).subscribe(
        spark, run.progress
    )
    target = open_topic(args.target, ENRICHED_TOPIC, args.target_options)
    return start_enrichment(
        raw, target, quarantine, run, args.processing_clock, args.zone
    )


def load(
    spark: SparkSession, args: Namespace, quarantine: Table, run: Run
) -> StreamingQuery:
    """Append the enriched topic's messages to the fact table."""
    enriched = open_topic(args.source, ENRICHED_TOPIC, args.source_options).subscribe(
        spark, run.progress
    )
    after_id = highest_id(read_facts(spark, args.ids_after)) if args.ids_after else 0
    return start_load(
        enriched, _create_fact_store(spark, args), quarantine, run, after_id
    )


def ingest(
    spark: SparkSession, args: Namespace, quarantine: Table, run: Run
) -> StreamingQuery:
    """Relay, enrich and load in one job, from the landing zone to the fact table."""
    payloads = subscribe_payloads(spark, args.source, run.progress, args.source_options)
    return start_ingest(
        payloads, _create_fact_store(spark, args), quarantine, run, args.zone
    )


def _create_fact_store(spark: SparkSession, args: Namespace) -> FactStore:
    if not is_database_url(args.target):
        return FolderFacts(spark, args.target)
    database = Database(args.target, args.target_options)
    return DatabaseFacts(
        spark, database, f"{args.progress}/ledger", args.table, args.batch_size
    )


def _run_service(service: Service, spark: SparkSession, args: Namespace) -> None:
    quarantine = Table(
        spark, args.quarantine or f"{args.progress}/quarantine", QUARANTINE_SCHEMA
    )
    run = Run(args.progress, args.every, bounded_source=is_kafka_address(args.source))
    service(spark, args, quarantine, run).awaitTermination()


def _run_job(job: Job, spark: SparkSession, args: Namespace) -> None:
    def resolve_argument(value: object) -> object:
        if isinstance(value, str) and is_database_url(value):
            return Database(
                value, args.database_options, settle_seconds=args.settle_seconds
            )
        return value

    parameters = list(inspect.signature(job).parameters)[1:]
    result = job(
        spark, **{name: resolve_argument(getattr(args, name)) for name in parameters}
    )
    if args.save:
        result.write.save(args.save, args.format, mode="errorifexists", header=True)
    else:
        result.show(args.show, truncate=False)


def _add_service_options(parser: ArgumentParser, service: Service) -> None:
    parser.set_defaults(run=partial(_run_service, service))
    parser.add_argument(
        "--source", required=True, help="a folder, or kafka://host:port[/name]"
    )
    parser.add_argument(
        "--target",
        required=True,
        help="a folder; or kafka://… for a topic, jdbc:… for facts",
    )
    parser.add_argument(
        "--progress", required=True, help="the folder from which a restart resumes"
    )
    parser.add_argument(
        "--quarantine",
        help="the table for rejected messages (default: inside the progress folder)",
    )
    parser.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute" (default: drain and stop)',
    )
    for endpoint in ("source", "target"):
        parser.add_argument(
            f"--{endpoint}-options", **_options_file_kwargs(f"the {endpoint}")
        )
    if service is enrich:
        parser.add_argument(
            "--processing-clock",
            action="store_true",
            help="date readings by when they are processed",
        )
    if service in (enrich, ingest):
        parser.add_argument(
            "--zone", default="UTC", help="the time zone of the calendar keys"
        )
    if service is load:
        parser.add_argument(
            "--ids-after",
            metavar="WAREHOUSE",
            help="continue the ids of this warehouse's facts",
        )
    if service in (load, ingest):
        parser.add_argument(
            "--table",
            default="weather_data",
            help="the fact table's name in a database",
        )
        parser.add_argument(
            "--batch-size",
            type=int,
            default=DEFAULT_INSERT_BATCH_SIZE,
            help="rows per database insert",
        )


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter. The fixed ``TODAY`` default is replaced with the current date."""
    parser.set_defaults(run=partial(_run_job, job))
    parser.add_argument(
        "--source", required=True, help="the warehouse: a folder or a JDBC URL"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        default = date.today() if parameter.default is TODAY else parameter.default
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            default=default,
            help=f"(default: {default})",
            **_option_type_kwargs(parameter),
        )
    parser.add_argument("--database-options", **_options_file_kwargs("a database"))
    parser.add_argument(
        "--settle-seconds",
        type=float,
        default=60.0,
        help="the wait for a followed database's open transactions",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="the file format for --save (default: parquet)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=200,
        metavar="ROWS",
        help="how many rows to print (default: 200)",
    )


def _option_type_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if isinstance(parameter.default, tuple):
        return {"nargs": "*"}
    if parameter.annotation in (date, date | None):
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "type": parameter.annotation if parameter.annotation in (int, float) else str
    }


def _options_file_kwargs(subject: str) -> dict:
    """Return argparse kwargs for a JSON options file. Using a file keeps passwords off the command line."""
    return {
        "type": lambda path: json.loads(Path(path).read_text()),
        "default": {},
        "metavar": "FILE",
        "help": f"a JSON object of Spark options for {subject}",
    }


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subcommand for each service and job."""
    parser = ArgumentParser(
        prog="swelter",
        description="Heat analytics for temperature and humidity sensors.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for service in (relay, enrich, load, ingest):
        _add_service_options(
            subparsers.add_parser(service.__name__, help=summary(service)), service
        )
    for name, job in find_jobs().items():
        _add_job_options(
            subparsers.add_parser(
                name, help=summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swelter").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
