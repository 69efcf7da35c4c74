"""Near-duplicate detection by an exact Jaccard self-join of word shingle sets, using signature trees.

A single tree over the whole corpus would have saturated bitmaps, so Spark first partitions the sets
into many small trees without losing any matches:

1. Assign each text to a few canopies, keyed by its rarest shared shingles (:mod:`swelter.llm.canopies`).
   Most texts get no canopy and need no further work, and identical sets are deduplicated.
2. Build one tree per canopy. Large canopies get several, which overlap so that near duplicates connect early.
3. If a large canopy still has multiple components, compare the trees of different components pairwise.

Pairs within a component are never enumerated, so a group of n near duplicates costs about n comparisons.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.llm.arrays import Batches, groups, unpack_arrays
from swelter.llm.canopies import assign_canopies
from swelter.llm.frames import (
    repartition_round_robin,
    deduplicate_by_row_key,
    prefilter_by_key_bitmap,
    select_rows_by_key,
)
from swelter.llm.shingles import packed_shingles
from swelter.llm.signature_tree import Traversal, build_tree, build_leaves
from swelter.operators.components import connected_components
from swelter.operators.lookup import join_lookup
from swelter.scratch import Workspace, materialize, workspace
from swelter.session import get_shuffle_partitions

# Target number of shingles per tree. Each set adds a fixed overhead to account for its tree nodes.
TREE_SHINGLES = 100_000
SET_OVERHEAD = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    shingles_per_tree: int = TREE_SHINGLES,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest id).

    Two texts match if the Jaccard similarity of their ``shingle_size``-word shingle sets is at least
    ``threshold``. Shingles are compared by 64-bit hash. Texts that are null or have no words never match.
    Rows with null or duplicate ids are processed like any other; ``component_id`` is null only if every id
    in the component is. ``shingles_per_tree`` controls how work is partitioned and doesn't affect the result.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    with workspace(docs.sparkSession) as work:
        join = _SimilarityJoin(
            work, Fraction(threshold).limit_denominator(1_000_000), shingles_per_tree
        )
        doc_canopies = work.materialize(
            assign_canopies(docs, shingle_size, join.threshold)
        )
        grouped_by_set = doc_canopies.filter(F.size("canopies") > 0).groupBy(
            "set_id", "size", "canopies"
        )
        nodes = grouped_by_set.agg(
            F.min("key.doc_id").alias("first_id"), F.min("key").alias("key")
        )
        nodes = work.materialize(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )
        component_ids = work.materialize(
            _assign_component_ids(
                nodes, join.components(nodes, docs, shingle_size), work
            )
        )
        labeled_docs = join_lookup(
            doc_canopies.drop("canopies"), component_ids, ["set_id"], "left"
        )
        component_id = F.coalesce("component_id", "key.doc_id").alias("component_id")
        return materialize(
            labeled_docs.select(
                "key", "key.doc_id", F.col("size").alias("n_shingles"), component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    The row is returned unchanged, and only once if it has exact duplicates.
    """
    return select_rows_by_key(
        docs,
        find_near_duplicate_groups(docs, shingle_size, threshold).filter(
            "doc_id <=> component_id"
        ),
    )


class _SimilarityJoin:
    """The stages of a similarity self-join. Each distinct candidate set is a ``node`` in the similarity graph."""

    def __init__(self, work: Workspace, threshold: Fraction, shingles_per_tree: int):
        self.work = work
        self.threshold = threshold
        self.tree_shingles = shingles_per_tree

    def components(
        self, nodes: DataFrame, docs: DataFrame, shingle_size: int
    ) -> DataFrame:
        """Return the ``root`` of every ``node`` except the smallest in each connected component."""
        members = nodes.select("node", "key", "size", F.inline("canopies"))
        canopies = members.groupBy("canopy").agg(
            self._trees_needed(), F.count("*").alias("members")
        )
        canopies, canopy_stats = self.work.materialize_measured(
            canopies.filter("members > 1"), trees=F.max("trees")
        )
        members = self.work.materialize(
            join_lookup(members, canopies.drop("members"), ["canopy"])
        )
        sets = self.work.materialize(self._seated_sets(members, docs, shingle_size))
        assignments = sets.selectExpr(
            "explode(meetings) AS meeting", "0 AS side", "node AS class", "shingles"
        )
        roots = connected_components(self._links(assignments), self.work)
        if (canopy_stats["trees"] or 1) == 1:
            return roots
        labeled = (
            members.filter("trees > 1").drop("trees", "key").join(roots, "node", "left")
        )
        labeled = self.work.materialize(
            labeled.withColumn("class", F.coalesce("root", "node"))
        )
        new_edges, edge_stats = self.work.materialize_measured(
            self._links(self._meetings(labeled, sets)), links=F.count("*")
        )
        return (
            connected_components(new_edges.union(roots), self.work)
            if edge_stats["links"]
            else roots
        )

    def _seated_sets(
        self, members: DataFrame, docs: DataFrame, shingle_size: int
    ) -> DataFrame:
        """Return the ``shingles`` and comparison group ids (``meetings``) of each node that shares a canopy.

        Large canopies are split into many half-full trees. Each member is assigned to two, so the trees overlap.
        """
        split_members = members.withColumn(
            "trees", F.when(F.col("trees") > 1, 4 * F.col("trees")).otherwise(1)
        )
        tree_ids = F.array(
            *[
                F.shiftright(F.xxhash64("canopy"), 1) + _assign_tree(seed)
                for seed in (0, 1)
            ]
        )
        group_ids = F.array_distinct(F.flatten(F.collect_list(tree_ids))).alias(
            "meetings"
        )
        nodes, stats = self.work.materialize_measured(
            split_members.groupBy("node", "key").agg(group_ids), nodes=F.count("*")
        )
        texts = deduplicate_by_row_key(
            prefilter_by_key_bitmap(
                docs.select("doc_id", "text"), nodes, stats["nodes"]
            )
        ).join(nodes, "key")
        return texts.select(
            "node",
            "meetings",
            packed_shingles("row.text", shingle_size).alias("shingles"),
        )

    def _meetings(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Assign sets to two-tree comparison groups that cover all unconnected candidate pairs in large canopies.

        This is the top level of the dual-tree traversal. Canopy members are bucketed (``lot``): one bucket per
        large component, and the rest by ``size`` and ``reach``. Bucket pairs that can't match are pruned before
        any set is shuffled.
        """
        large_components = self.work.materialize(
            members.groupBy("canopy", "class")
            .agg(self._trees_needed())
            .filter("trees > 1")
        )
        members = join_lookup(members, large_components, ["canopy", "class"], "left")
        can_match_same_size = self._reaches(
            F.col("reach"), 2 * F.col("size") - F.col("reach")
        )
        size_band = F.xxhash64(F.floor(F.log2("size") * 4), can_match_same_size)
        bucket_id = F.xxhash64(
            "canopy", F.when(F.isnull("trees"), size_band).otherwise(F.col("class"))
        )
        members = members.withColumn("lot", bucket_id).drop("trees")
        agg_exprs = [
            "min(size) AS size",
            "max(reach) AS reach",
            "if(min(class) = max(class), min(class), NULL) AS class",
        ]
        buckets = members.groupBy("canopy", "lot").agg(
            self._trees_needed(), *map(F.expr, agg_exprs)
        )
        buckets = self.work.materialize(buckets).select(
            "canopy", F.struct("*").alias("one")
        )

        max_overlap = F.least("one.reach", "other.reach")
        min_union = (
            F.greatest("one.size", max_overlap)
            + F.greatest("other.size", max_overlap)
            - max_overlap
        )
        pairs = buckets.join(
            buckets.withColumnRenamed("one", "other"), "canopy"
        ).filter(self._reaches(max_overlap, min_union))
        pairs = pairs.filter("(one.class = other.class) IS NOT TRUE").selectExpr(
            "one.lot",
            "one.trees",
            "other.lot AS other_lot",
            "other.trees AS other_trees",
        )
        paired = join_lookup(members, self.work.materialize(pairs), ["lot"]).join(
            sets.drop("meetings"), "node"
        )
        paired = paired.withColumn(
            "other_tree", F.explode(F.sequence(F.lit(0), F.col("other_trees") - 1))
        )
        tree = F.xxhash64("lot", _assign_tree(0))
        other_tree = F.xxhash64("other_lot", "other_tree")
        group_id = F.xxhash64(F.least(tree, other_tree), F.greatest(tree, other_tree))
        return paired.withColumns(
            {
                "meeting": group_id,
                "side": (tree > other_tree).cast("int")
                - (tree < other_tree).cast("int"),
            }
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Find the similarity edges in each comparison group: side 0 against itself, or side -1 against side 1."""
        threshold = self.threshold

        def traverse(batches: Batches) -> Iterator[pa.RecordBatch]:
            group_batches = map(pa.concat_batches, groups(batches, ["meeting"]))
            for edges in batched(
                (
                    edge
                    for group in group_batches
                    for edge in _find_similarity_edges(group, threshold)
                ),
                10_000,
            ):
                yield pa.record_batch(
                    list(map(pa.array, zip(*edges))), names=["node", "other"]
                )

        assignments = assignments.select("meeting", "side", "class", "shingles")
        partitioned = repartition_round_robin(
            assignments, "meeting", get_shuffle_partitions(self.work.spark)
        ).sortWithinPartitions("meeting")
        return partitioned.mapInArrow(traverse, "node bigint, other bigint")

    def _trees_needed(self) -> Column:
        return F.least(
            F.ceil(F.sum(F.col("size") + SET_OVERHEAD) / self.tree_shingles),
            F.count("*"),
        ).alias("trees")

    def _reaches(self, overlap: Column, union: Column) -> Column:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def _find_similarity_edges(
    group: pa.RecordBatch, threshold: Fraction
) -> list[tuple[int, int]]:
    if len(group) < 2:
        return []
    sides = group["side"].to_numpy()
    leaves_by_side = {}
    for leaf in build_leaves(*unpack_arrays(group["shingles"], "<u8")):
        leaves_by_side.setdefault(sides[leaf.member], []).append(leaf)
    traversal = Traversal(group["class"].to_numpy().tolist(), threshold)
    if 0 in leaves_by_side:
        traversal.within(build_tree(leaves_by_side[0]))
    elif len(leaves_by_side) == 2:
        traversal.across(*map(build_tree, leaves_by_side.values()))
    return traversal.links()


def _assign_tree(seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col("trees"))


def _assign_component_ids(
    nodes: DataFrame, roots: DataFrame, work: Workspace
) -> DataFrame:
    """Map each node's ``set_id`` to its ``component_id``."""
    set_roots = nodes.join(roots, "node", "left").select(
        "set_id", "first_id", F.coalesce("root", "node").alias("root")
    )
    component_ids = work.materialize(
        set_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return join_lookup(set_roots, component_ids, ["root"]).select(
        "set_id", "component_id"
    )
