"""Verify pairs of set families, deriving each set's overlaps from those of a highly similar set.

The overlaps between a pivot set and all indexed sets are counted once from the inverted index. For
a set close to the pivot, only the posting lists of the added and removed shingles are read.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lobbycard.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    lengths_to_run_ids,
    concat_ranges,
)

_NO_NODE = -1
_TILES_PER_BATCH = 256


class SetFamily:
    """A group of sorted shingle sets, each a node representing ``weight`` documents."""

    def __init__(self, members: pa.StructArray):
        nodes, weights, shingles = members.flatten()
        self.nodes = nodes.to_numpy()
        self.weights = weights.to_numpy()
        self.sizes = list_lengths(shingles)
        self.shingles = shingles.flatten().to_numpy()

    def sets(self) -> list[np.ndarray]:
        """Return the shingles of each member."""
        return np.split(self.shingles, lengths_to_offsets(self.sizes)[1:-1])


class InvertedIndex:
    """Maps each shingle in a family to the members that contain it."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._holders = lengths_to_run_ids(sizes)[order]
        self._count = len(sizes)

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many of the given distinct shingles each member contains."""
        starts = self._shingles.searchsorted(shingles)
        lengths = self._shingles.searchsorted(shingles, "right") - starts
        return np.bincount(
            self._holders[concat_ranges(starts, lengths)], minlength=self._count
        )


def _set_difference(shingles: np.ndarray, others: np.ndarray) -> np.ndarray:
    return shingles[others.take(others.searchsorted(shingles), mode="clip") != shingles]


def incremental_overlaps(
    sets: Iterable[np.ndarray], index: InvertedIndex
) -> Iterator[np.ndarray]:
    """Yield each set's overlap counts. A set becomes the pivot if counting directly is cheaper."""
    pivot = pivot_overlaps = None
    for shingles in sets:
        if pivot is not None:
            added = _set_difference(shingles, pivot)
            removed = _set_difference(pivot, shingles)
            if len(added) + len(removed) < len(shingles):
                yield pivot_overlaps + index.overlaps(added) - index.overlaps(removed)
                continue
        pivot = shingles
        pivot_overlaps = index.overlaps(shingles)
        yield pivot_overlaps


def _iter_link_results(
    probing: SetFamily, indexed: SetFamily, threshold: Fraction
) -> Iterator[tuple]:
    """Yield (node, links, other) rows, totalling at most one count and one edge per member."""
    index = InvertedIndex(indexed.shingles, indexed.sizes)
    numerator = threshold.numerator
    denominator = threshold.denominator
    roots = np.arange(len(indexed.nodes))
    link_counts = np.zeros_like(indexed.weights)
    overlaps_per_set = incremental_overlaps(probing.sets(), index)
    for node, weight, size, overlaps in zip(
        probing.nodes, probing.weights, probing.sizes, overlaps_per_set
    ):
        is_linked = denominator * overlaps >= numerator * (
            size + indexed.sizes - overlaps
        )
        if probing is indexed:
            is_linked &= indexed.nodes < node
        if not is_linked.any():
            continue
        yield node, indexed.weights[is_linked].sum(), _NO_NODE
        link_counts[is_linked] += weight
        # Emit one edge to each spanning tree that this set links to, then union those trees.
        is_linked_root = np.zeros(len(roots), bool)
        is_linked_root[roots[is_linked]] = True
        yield from ((node, 0, root) for root in indexed.nodes[is_linked_root])
        roots[is_linked_root[roots]] = is_linked_root.argmax()
    for member in np.flatnonzero(link_counts):
        yield indexed.nodes[member], link_counts[member], _NO_NODE


def answer_family_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the links in each (probing, indexed) family pair. A null ``probing`` is a self-join."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TILES_PER_BATCH):
            rows = []
            for probing, indexed in zip(*batch.slice(start, _TILES_PER_BATCH).columns):
                indexed_family = SetFamily(indexed.values)
                probing_family = (
                    SetFamily(probing.values) if probing.is_valid else indexed_family
                )
                rows += _iter_link_results(probing_family, indexed_family, threshold)
            node, links, other = np.array(rows, np.int64).reshape(-1, 3).T.copy()
            edges = pa.array(other, mask=other == _NO_NODE)
            yield pa.record_batch({"node": node, "links": links, "other": edges})
