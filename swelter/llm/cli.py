"""Command-line interface. Each command reads Parquet tables, runs an operator and writes a new Parquet table."""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swelter.llm.chat import ChatTemplate, format_chats
from swelter.llm.dedup import DigestIndex, drop_exact_duplicates
from swelter.llm.extraction import extract_articles
from swelter.llm.frames import stored_order
from swelter.llm.jaccard import drop_near_duplicates
from swelter.llm.languages import identify_languages, train_languages
from swelter.llm.licenses import scan_licenses
from swelter.llm.mixing import Recipe, mix_documents
from swelter.llm.neighbours import Search, find_nearest_neighbours
from swelter.llm.packing import (
    CAPACITY,
    VOCABULARY,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from swelter.llm.toxicity import THRESHOLD, drop_toxic, train_toxicity
from swelter.session import build_session


def extract(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with its extracted article text."""
    return extract_articles(pages)


def detox(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep all documents scoring below the threshold."""
    return drop_toxic(docs, train_toxicity(docs, labels), threshold)


def dedup(docs: DataFrame, index: str) -> DataFrame:
    """Drop exact duplicates within the input and against the index in the given folder, and index the new texts."""
    return drop_exact_duplicates(docs, DigestIndex(docs.sparkSession, index))


def near_dedup(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, width, threshold)


def neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = Search.k,
    recall: float = Search.recall,
) -> DataFrame:
    """Find the k nearest neighbours of each query vector."""
    return find_nearest_neighbours(vectors, queries, Search(k=k, recall=recall))


def chat(turns: DataFrame, learn_to_stop: bool = False) -> DataFrame:
    """Tokenize conversations and build their loss masks."""
    return format_chats(turns, ChatTemplate.from_file(learn_to_stop=learn_to_stop))


def licenses(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """List the license names and notices in each document."""
    return scan_licenses(docs, threshold=threshold)


def languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Train a language classifier on the labelled documents and add each document's predicted language."""
    return identify_languages(docs, train_languages(labelled))


def mix(
    docs: DataFrame,
    weights: dict,
    budget: float = Recipe.budget,
    epochs: int = Recipe.max_epochs,
) -> DataFrame:
    """Mix documents into training order, using source weights given as a JSON object."""
    return mix_documents(docs, Recipe(weights, budget, epochs))


def pack(
    docs: DataFrame,
    vocabulary: str = VOCABULARY,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents into token sequences that follow the documents' storage order."""
    chunks = tokenize_and_chunk(docs, vocabulary, capacity, end_id, stored_order(docs))
    return assemble_sequences(pack_chunks(chunks, capacity))


COMMANDS = (
    extract,
    languages,
    licenses,
    detox,
    dedup,
    near_dedup,
    mix,
    pack,
    chat,
    neighbours,
)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per operator and one option per parameter."""
    parser = ArgumentParser(
        prog="swelter.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_kwargs(parameter)
            )
        subparser.add_argument(
            "--save",
            required=True,
            metavar="FOLDER",
            help="the new folder for the result",
        )
    return parser


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is DataFrame:
        return {"required": True, "metavar": "PARQUET"}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {
            "required": True,
            "type": (
                json.loads if parameter.annotation is dict else parameter.annotation
            ),
        }
    return {
        "default": parameter.default,
        "type": parameter.annotation,
        "help": f"(default: {parameter.default})",
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a SparkSession if none is given."""
    args = vars(build_parser().parse_args(argv))
    spark, command, output_path = (
        spark or build_session("swelter-llm"),
        args.pop("command"),
        args.pop("save"),
    )
    tables = {
        name: spark.read.parquet(args[name])
        for name in args
        if command.__annotations__[name] is DataFrame
    }
    command(**args | tables).write.parquet(output_path)
