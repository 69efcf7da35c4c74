"""Signature trees and a dual-tree traversal that links similar sets within one tree or across two.

A node stores the bitwise OR of its sets' token bitmaps and their size range. The number of bits two
nodes share is an upper bound on the overlap of any pair of sets below them, so most pairs of subtrees
are pruned. Each token that occurs at least twice in the input sets gets its own bit, which makes the
bound exact at the leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from swelter.llm.arrays import parent_indices, runs


@dataclass
class Node:
    bitmap: int
    smallest: int
    largest: int
    most_bits: int
    member: int
    count: int = 1
    children: tuple["Node", ...] = ()
    is_connected: bool = True

    def joined_with(self, other: "Node") -> "Node":
        size_range = min(self.smallest, other.smallest), max(
            self.largest, other.largest
        )
        max_bits = max(self.most_bits, other.most_bits)
        count = self.count + other.count
        return Node(
            self.bitmap | other.bitmap,
            *size_range,
            max_bits,
            self.member,
            count,
            (self, other),
            False
        )


def build_leaves(tokens: np.ndarray, sizes: np.ndarray) -> Iterator[Node]:
    """Yield a leaf for each set that shares a token with another set. ``tokens`` holds the sets concatenated."""
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    # Give the most frequent tokens the highest bits, so that sorting by bitmap makes similar sets adjacent.
    bits = (
        np.argsort(np.argsort(counts, kind="stable")) - np.count_nonzero(counts == 1)
    )[inverse]
    set_ids = parent_indices(sizes)[bits >= 0]
    bits = bits[bits >= 0]
    for start, end in runs(set_ids):
        flags = np.zeros(bits[start:end].max() + 1, bool)
        flags[bits[start:end]] = True
        set_id = int(set_ids[start])
        bitmap = int.from_bytes(np.packbits(flags, bitorder="little"), "little")
        yield Node(bitmap, int(sizes[set_id]), int(sizes[set_id]), end - start, set_id)


def build_tree(nodes: list[Node]) -> Node:
    """Build a balanced tree from one or more leaves and return its root."""
    level = sorted(nodes, key=lambda node: (node.bitmap, node.smallest))
    while len(level) > 1:
        parents = [
            left.joined_with(right) for left, right in zip(level[::2], level[1::2])
        ]
        level = parents + level[2 * len(parents) :]
    return level[0]


class Traversal:
    """Connects sets with Jaccard similarity of at least ``threshold``, using union-find over ``component_ids``.

    Pairs of subtrees already in the same component are skipped, so n near-duplicates take about n steps.
    """

    def __init__(self, component_ids: list[int], threshold: Fraction):
        self._classes = component_ids
        self._parents = {component: component for component in component_ids}
        self._numerator, self._denominator = threshold.as_integer_ratio()

    def links(self) -> list[tuple[int, int]]:
        """Return each merged component's id, paired with the lowest component id it is now connected to."""
        return [
            (component, self._find(component))
            for component, parent in list(self._parents.items())
            if component != parent
        ]

    def within(self, node: Node) -> None:
        """Connect all similar pairs within a subtree."""
        if node.children:
            for child in node.children:
                self.within(child)
            self.across(*node.children)
            node.is_connected = self._are_one_class(*node.children)

    def across(self, left: Node, right: Node) -> None:
        """Connect all similar pairs that have one set in each subtree."""
        if self._are_one_class(left, right) or not self._may_link(left, right):
            return
        if left.count < right.count:
            left, right = right, left
        if left.children:
            for child in left.children:
                self.across(child, right)
            left.is_connected = self._are_one_class(*left.children)
        else:
            low_root, high_root = sorted((self._class_of(left), self._class_of(right)))
            self._parents[high_root] = low_root

    def _may_link(self, left: Node, right: Node) -> bool:
        if (
            min(left.largest, right.largest) * self._denominator
            < max(left.smallest, right.smallest) * self._numerator
        ):
            return False
        max_overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.most_bits, right.most_bits
        )
        min_union = (
            max(left.smallest, max_overlap)
            + max(right.smallest, max_overlap)
            - max_overlap
        )
        return max_overlap * self._denominator >= min_union * self._numerator

    def _are_one_class(self, left: Node, right: Node) -> bool:
        return (
            left.is_connected
            and right.is_connected
            and self._class_of(left) == self._class_of(right)
        )

    def _class_of(self, node: Node) -> int:
        return self._find(self._classes[node.member])

    def _find(self, component: int) -> int:
        parents = self._parents
        while parents[component] != component:
            parents[component] = parents[parents[component]]
            component = parents[component]
        return component
