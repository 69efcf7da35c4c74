"""Mixing sources to target weights along a curriculum, in built-in functions only.

Each source gets a target number of words and a schedule: its relative weight at evenly spaced
moments of training, linear in between. The integral of the schedule is the source's cumulative
demand for words. Its documents queue in a fixed random order, epoch after epoch, and each is due
at the moment when the demand reaches its middle. Sorting by that moment gives the training order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.frames import deduplicate_by_row_key, row_key, with_prefix_sums
from swelter.operators.lookup import join_lookup
from swelter.scratch import Workspace, materialize, workspace

# From a source's name and its share of the corpus over its share of the mix, to two or more weights.
Schedule = Callable[[Column, Column], Column]


def constant_schedule(source: Column, abundance: Column) -> Column:
    """The schedule that keeps the same mix throughout."""
    return F.array(F.lit(1.0), F.lit(1.0))


def natural_first(source: Column, abundance: Column) -> Column:
    """The schedule that starts near the corpus's own proportions, and makes up for it towards the end."""
    start = F.least(F.greatest(abundance, F.lit(0.5)), F.lit(1.5))
    return F.array(start, 2 - start)


@dataclass(frozen=True)
class Recipe:
    """What to mix.

    ``weights`` names each source, where others get nothing, or is a list that is dealt out in turn
    to the sources in code point order, null last. The sources share ``budget`` times the corpus's
    words. None is read more than ``max_epochs`` times; the excess goes to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    schedule: Schedule = natural_first
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget that aren't negative, and at least one epoch"
            )

    def weight(self, source: Column, number: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            return F.lit([float(weight) for weight in self.weights])[
                (number % len(self.weights)).cast("int")
            ]
        named = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*named, F.lit(0.0))


def word_count(text: Column | str) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def plan_curriculum(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """One row for each time that a document is read, and one with null ``epoch`` for each that is never read.

    Columns: ``key``, ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` in words,
    ``number`` (one per input row), ``epoch``, ``progress`` (0 to 1) and ``position`` (words before it).
    Documents are taken whole, so a source misses its target by at most half a document. Texts that
    are null or have no words are never read, null is a source like any other, and repeated rows
    count separately. The result doesn't depend on partitioning.
    """
    with workspace(docs.sparkSession) as work:
        sizes = docs.select(
            row_key("source"), "doc_id", "source", word_count("text").alias("size")
        )
        sizes = work.materialize(sizes.withColumn("origin", F.struct("source")))
        sources = work.materialize(
            _with_demand(_compute_source_targets(sizes, recipe, work), recipe).drop(
                "source"
            )
        )
        shuffled = [
            F.asc_nulls_last("source"),
            F.xxhash64("key", F.lit(recipe.seed)),
            "key",
        ]
        queued = with_prefix_sums(
            sizes, work, shuffled, number=F.lit(1), start=F.col("size")
        )
        readings = _expand_epochs(join_lookup(queued, sources, ["origin"]))
        columns = [
            "key",
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "number",
            "epoch",
            "progress",
        ]
        is_read = F.isnotnull("epoch")
        words = F.when(is_read, F.col("size")).otherwise(0)
        placed = with_prefix_sums(
            readings.select(columns),
            work,
            ["progress", "number", "epoch"],
            position=words,
        )
        return materialize(
            placed.withColumn("position", F.when(is_read, F.col("position")))
        )


def mix_documents(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """The rows of ``docs``, unchanged, as often as the curriculum reads them and range-sorted into its order."""
    readings = (
        plan_curriculum(docs, recipe)
        .filter(F.isnotnull("position"))
        .select("key", "position")
    )
    return (
        deduplicate_by_row_key(docs, "source")
        .join(readings, "key")
        .orderBy("position")
        .select("row.*")
    )


def _compute_source_targets(
    sizes: DataFrame, recipe: Recipe, work: Workspace
) -> DataFrame:
    """Each source's ``target``, by water-filling. The sources are never collected, so they may be many."""
    sources = sizes.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    by_name = [F.asc_nulls_last("source")]
    sources = with_prefix_sums(
        sources, work, by_name, turn=F.lit(1), source_start=F.col("source_size")
    )
    cap = (F.col("source_size") * recipe.max_epochs).cast("double")
    weight = F.col("weight")
    sources, total = work.materialize_measured(
        sources.withColumn("weight", recipe.weight(F.col("source"), F.col("turn"))),
        size=F.coalesce(F.sum("source_size"), F.lit(0)),
        weight=F.coalesce(F.sum("weight"), F.lit(0.0)),
    )
    budget = float(recipe.budget * total["size"])
    # Sources fill up in order of cap over weight. Taking the first few as full gives a level of words
    # per weight that is never too high, and exact for the right few.
    filling = with_prefix_sums(
        sources.filter(weight > 0), work, [cap / weight, "turn"], held=cap, spent=weight
    )
    level = filling.agg(
        F.max(F.try_divide(budget - F.col("held"), total["weight"] - F.col("spent")))
    ).first()[0]
    targeted = sources.withColumn("target", F.least(cap, weight * (level or 0.0)))
    return targeted.withColumn(
        "abundance", F.try_divide(F.col("source_size") * recipe.budget, "target")
    )


def _with_demand(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add the schedule as ``rates``, and its integral up to each of its moments as ``demands``."""
    rates = recipe.schedule(F.col("source"), F.col("abundance")).cast("array<double>")
    is_valid = (
        (F.size(rates) > 1)
        & F.forall(rates, lambda rate: rate >= 0)
        & (F.array_max(rates) > 0)
    )
    refusal = F.raise_error(
        F.lit("a schedule needs two or more weights, none negative and not all zero")
    )
    return sources.withColumn(
        "rates", F.when(is_valid, rates).otherwise(refusal)
    ).withColumn(
        "demands",
        F.expr(
            "aggregate(sequence(1, size(rates) - 1), array(0D),"
            " (sums, i) -> array_append(sums, sums[i - 1] + (rates[i - 1] + rates[i]) / 2))"
        ),
    )


def _expand_epochs(queued: DataFrame) -> DataFrame:
    """Add each ``epoch`` in which a document is read, and the ``progress`` of training at which it is due."""
    middle = F.col("start") - F.col("source_start") + F.col("size") / 2
    epochs = F.ceil(F.try_divide(F.col("target") - middle, "source_size")).cast("int")
    read_in = F.when(
        (F.col("size") > 0) & (epochs > 0), F.sequence(F.lit(0), epochs - 1)
    )
    share = F.try_divide(middle + F.col("epoch") * F.col("source_size"), "target")
    due = (
        queued.withColumn("epoch", F.explode_outer(read_in))
        .withColumn("demand", share * F.element_at("demands", -1))
        .withColumn(
            "segment",
            F.expr(
                "size(filter(slice(demands, 2, size(demands) - 2), sum -> sum <= demand))"
            ),
        )
    )
    segment = F.col("segment")
    rest = F.col("demand") - F.col("demands")[segment]
    first = F.col("rates")[segment]
    last = F.col("rates")[segment + 1]
    # The root of first * x + (last - first) * x^2 / 2 = rest, in the form that also holds for a flat segment.
    rate_then = F.sqrt(
        F.greatest(first * first + 2 * (last - first) * rest, F.lit(0.0))
    )
    within = F.when(rest == 0, 0.0).otherwise(F.try_divide(2 * rest, first + rate_then))
    return due.withColumn("progress", (segment + within) / (F.size("rates") - 1))
