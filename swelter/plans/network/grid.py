"""Daily means on a latitude/longitude grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.geo import has_valid_coordinates
from swelter.operators.facts import daily_sums
from swelter.operators.means import means_from_sums
from swelter.schemas import MEASURES
from swelter.sources.warehouse import Source, read_facts, read_locations


def compute_cell_means(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Average the locations' daily means per one-degree cell and date, weighting each location equally."""
    cells = locations.filter(has_valid_coordinates()).select(
        "location_id",
        F.floor("latitude").cast("int").alias("cell_latitude"),
        ((F.floor("longitude") + 180) % 360 - 180).cast("int").alias("cell_longitude"),
    )
    daily = daily_sums(facts).select(
        "location_id", "date_id", "facts", *means_from_sums()
    )
    by_cell = daily.join(cells, "location_id").groupBy(
        "cell_latitude", "cell_longitude", "date_id"
    )
    averages = [F.avg(measure).alias(measure) for measure in MEASURES]
    return by_cell.agg(
        F.count("*").alias("locations"), F.sum("facts").alias("facts"), *averages
    )


def grid_cell_means(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily means on a one-degree map grid, without bias toward locations that report more often."""
    return compute_cell_means(read_facts(spark, source), read_locations(spark, source))
