"""Approximate nearest neighbour search with shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

All vectors are range-sorted along each of several Hilbert curves. A query's candidates are the vectors
in a window around its position on each curve; these are merged and ranked by exact distance. The required
window size depends on the data, so it is calibrated against brute-force search on a sample of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.columns import is_finite
from swelter.llm.arrays import Batches, groups
from swelter.llm.frames import with_prefix_sums
from swelter.llm.hilbert import Curves
from swelter.operators.lookup import join_lookup
from swelter.scratch import Workspace, materialize, workspace

MIN_CELL_ROWS, MAX_CELL_ROWS = 64, 4096
QUERIES_PER_STEP = 256

_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Search:
    """Configuration for nearest neighbour search.

    The projections for the ``curves`` are fitted on at most ``sample`` vectors. ``window`` is the number of
    rows searched on each side of a query. If unset, it is the smallest window that achieves the target
    ``recall`` on a sample of ``probes`` queries.
    """

    k: int = 10
    curves: int = 8
    window: int | None = None
    recall: float = 0.95
    probes: int = 200
    sample: int = 10_000


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: Search = Search()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the Euclidean distance
    in double precision, with ties broken by the smaller id. A query never matches its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if the id is
    null, or the vector is null, all zeros, has a non-finite value or is not of the most common dimension.
    For duplicate ids, the smallest vector is kept. If either input is empty, so is the result. Identical
    queries are deduplicated before the search, so many copies can't overload a single window.
    """
    spark, k = vectors.sparkSession, config.k
    with workspace(spark) as work:
        valid_queries = work.materialize(_clean_vectors(queries))
        distinct = (
            valid_queries.groupBy("embedding")
            .agg(F.min("vec_id").alias("vec_id"))
            .withColumn("is_query", F.lit(True))
        )
        points = work.materialize(
            _clean_vectors(vectors)
            .withColumn("is_query", F.lit(False))
            .unionByName(distinct)
        )
        modal_dimension = points.filter("NOT is_query").agg(
            F.mode(F.size("embedding"), True)
        )
        points = points.filter(F.size("embedding") == (modal_dimension.first()[0] or 0))
        sample = _sample_points(points.filter("NOT is_query"), config.sample)
        probes = _sample_points(points.filter("is_query"), config.probes)
        if not len(probes):
            return _top_k_pairs(spark.createDataFrame([], _PAIRS_SCHEMA), k)
        positions = _compute_curve_positions(
            points, Curves.fit(_to_embedding_matrix(sample), config.curves), work
        )
        window = max(
            config.window or _calibrate_window(points, probes, positions, config), k + 1
        )
        # Fetch k + 1 neighbours, since one may be a self-match for some of the duplicate queries.
        neighbours = work.materialize(
            _top_k_pairs(_search_windows(points, positions, window, k + 1), k + 1)
        )
        return materialize(
            _top_k_excluding_self(
                _expand_to_duplicate_queries(
                    valid_queries, points.filter("is_query"), neighbours
                ),
                k,
            )
        )


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.RecordBatch, k: int
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of a small set of queries by brute force, one vector batch at a time."""

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _find_nearest_candidates(queries, batch, k + 1)

    return _top_k_excluding_self(
        vectors.select("vec_id", "embedding").mapInArrow(
            search_partition, _PAIRS_SCHEMA
        ),
        k,
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.forall("embedding", lambda value: is_finite(value)) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.isnotnull("vec_id") & is_valid
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _expand_to_duplicate_queries(
    queries: DataFrame, distinct_queries: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Join each query to the neighbours found for the deduplicated query with the same embedding."""
    representatives = distinct_queries.selectExpr("embedding", "vec_id AS stand_in")
    mapping = join_lookup(
        queries.withColumnRenamed("vec_id", "query_id"), representatives, ["embedding"]
    )
    return join_lookup(
        mapping.drop("embedding"),
        neighbours.withColumnRenamed("query_id", "stand_in"),
        ["stand_in"],
    )


def _sample_points(points: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect a deterministic sample. Pre-filtering stops every task from sending its own ``limit`` rows."""
    uniform_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) / (1 << 52)
    candidates = points.filter(uniform_hash * points.count() <= 2 * limit + 20)
    table = (
        candidates.orderBy(uniform_hash, "vec_id")
        .limit(limit)
        .select("vec_id", "embedding")
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _compute_curve_positions(
    points: DataFrame, curves: Curves, work: Workspace
) -> DataFrame:
    """Compute each point's position (``place``) on each ``curve``.

    The position is the number of preceding non-query vectors, with the curves concatenated. Ties on the
    key are ordered by id, so duplicate vectors are distributed like any others. A query sorts before the
    vectors with the same key, next to the smallest ids, which win distance ties.
    """

    def compute_keys(embeddings: pa.Array) -> pa.Array:
        keys = curves.keys(
            _to_embedding_matrix(pa.record_batch({"embedding": embeddings}))
        )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    curve_keys = F.posexplode(
        F.arrow_udf(compute_keys, "array<bigint>")("embedding")
    ).alias("curve", "key")
    order = ["curve", "key", F.desc("is_query"), "vec_id"]
    keyed = work.materialize(points.select("vec_id", "is_query", curve_keys))
    return work.materialize(
        with_prefix_sums(
            keyed, work, order, place=(~F.col("is_query")).cast("int")
        ).drop("key")
    )


def _calibrate_window(
    points: DataFrame, probes: pa.RecordBatch, positions: DataFrame, config: Search
) -> int:
    """Return the window size that achieves the target recall on the probes, counting a hit on any curve."""
    ground_truth = find_exact_neighbours(
        points.filter("NOT is_query"), probes, config.k
    ).select("query_id", "vec_id")
    query_positions = positions.filter("is_query").selectExpr(
        "vec_id AS query_id", "curve", "place AS origin"
    )
    # Both broadcast tables have at most probes x k x curves rows.
    probe_pairs = query_positions.join(F.broadcast(ground_truth), "query_id")
    joined = positions.filter("NOT is_query").join(
        F.broadcast(probe_pairs), ["vec_id", "curve"]
    )
    gaps = joined.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("place") - F.col("origin"))).alias("gap")
    )
    return math.ceil(gaps.agg(F.percentile("gap", config.recall)).first()[0] or 0)


def _search_windows(
    points: DataFrame, positions: DataFrame, window: int, k: int
) -> DataFrame:
    """Split the curves into equal-sized cells and find each query's top ``k`` in every cell its window overlaps."""
    cell_rows = min(max(window // 2, MIN_CELL_ROWS), MAX_CELL_ROWS)

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, ["cell"]):
            candidates = []
            for batch in cell:
                n_candidates = len(batch) - batch["is_query"].true_count
                candidates += [batch[:n_candidates]] if n_candidates else []
                if candidates and n_candidates < len(batch):
                    yield from _find_nearest_candidates(
                        batch[n_candidates:],
                        _deduplicate_vectors(pa.concat_batches(candidates)),
                        k,
                    )

    radius = f"if(is_query, {window}, 0)"
    cells = F.expr(
        f"sequence(greatest(place - {radius}, 0) DIV {cell_rows}, (place + {radius}) DIV {cell_rows})"
    )
    positioned = points.join(positions, ["vec_id", "is_query"])
    exploded = positioned.select(
        "vec_id", "is_query", "embedding", F.explode(cells).alias("cell")
    )
    return (
        exploded.repartition("cell")
        .sortWithinPartitions("cell", "is_query")
        .mapInArrow(search_partition, _PAIRS_SCHEMA)
    )


def _deduplicate_vectors(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate by ``vec_id``. A cell spanning curves can repeat a vector, displacing another from the top k."""
    return vectors.take(np.unique(vectors["vec_id"].to_numpy(), return_index=True)[1])


def _find_nearest_candidates(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest candidates, shortlisted by a matrix product with a rounding tolerance."""
    vectors = _to_embedding_matrix(candidates)
    vector_ids = candidates["vec_id"].to_numpy()
    sq_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(vectors)) - 1
    for start in range(0, len(queries), QUERIES_PER_STEP):
        batch = queries.slice(start, QUERIES_PER_STEP)
        query_matrix = _to_embedding_matrix(batch)
        results = []
        scores = sq_norms - 2 * query_matrix @ vectors.T
        cutoffs = np.partition(scores, kth, axis=1)[:, kth] + 1e-11 * (
            sq_norms.max() + (query_matrix**2).sum(axis=1)
        )
        for query_id, query, above_cutoff in zip(
            batch["vec_id"].to_numpy(), query_matrix, scores > cutoffs[:, None]
        ):
            shortlist = np.flatnonzero(~above_cutoff)
            distances = np.sqrt(((vectors[shortlist] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((vector_ids[shortlist], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    vector_ids[shortlist[top_k]],
                    distances[top_k],
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results))),
            names=["query_id", "vec_id", "score"],
        )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct pairs per query. Duplicates across curves share a score, and so a dense rank."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _top_k_excluding_self(pairs: DataFrame, k: int) -> DataFrame:
    return _top_k_pairs(pairs.filter("query_id != vec_id"), k)


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
