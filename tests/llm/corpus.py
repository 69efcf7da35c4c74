"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row number digest size count score predicted position piece length offset rank host template page label "
    "draw start token words node lang_pred block kept _range _salt"
).split()


def words(count: int, seed: int, vocabulary: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(count: int, seed: int, vocabulary: int = 1_000_000) -> str:
    return " ".join(words(count, seed, vocabulary))


def documents(spark: SparkSession, texts) -> DataFrame:
    return make_dataframe(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )
