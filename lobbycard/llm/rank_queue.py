"""Byte-pair merging using a bucket queue, one bucket per rank, indexed by a hierarchical bitmap.

The symbols of many pre-tokens form one doubly linked list. Every mergeable pair is queued in the
bucket for its rank. Find-first-set on the bitmap gives the lowest occupied rank, and all its pairs
are merged at once. Deletion is lazy: entries invalidated by a merge are skipped when their bucket
is popped. No step rescans a pre-token, so one of a million bytes costs no more than many short ones.
"""

from collections.abc import Callable, Iterator

import numpy as np

from lobbycard.llm.arrays import mark_run_starts

NO_RANK = np.iinfo(np.int32).max
PairRanks = Callable[[np.ndarray, np.ndarray], np.ndarray]


class RankQueue:
    """Bucket queue of positions, keyed by rank.

    Each bit in the bitmap marks a non-empty bucket, or a non-zero word in the level below.
    """

    def __init__(self, size: int):
        self._heads: list[tuple | None] = [None] * size
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + 63) >> 6
            self._levels.append([0] * size)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK``."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks != NO_RANK)]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            old_head = self._heads[rank]
            self._heads[rank] = positions[start:stop], old_head
            if old_head is None:
                self._flip(rank)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest-ranked bucket until none remain. Pushing during iteration is allowed."""
        while self._levels[-1][0]:
            rank = 0
            for level in reversed(self._levels):
                word = level[rank]
                rank = rank << 6 | (word & -word).bit_length() - 1
            node, self._heads[rank], chunks = self._heads[rank], None, []
            self._flip(rank)
            while node:
                chunk, node = node
                chunks.append(chunk)
            yield rank, np.concatenate(chunks)

    def _flip(self, bit: int) -> None:
        for level in self._levels:
            old_word = level[bit >> 6]
            new_word = level[bit >> 6] = old_word ^ 1 << (bit & 63)
            if old_word and new_word:
                return
            bit >>= 6


class SymbolChain:
    """Linked list of the symbols of non-empty pre-tokens, each delimited by a shared sentinel.

    A pair's rank, as returned by ``pair_ranks``, is also the id of the merged symbol.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        pair_ranks: PairRanks,
        num_ranks: int,
    ):
        sentinel = len(symbols)
        self._bounds = bounds
        self._pair_ranks = pair_ranks
        self._symbols = np.append(symbols, np.int32(NO_RANK))
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[bounds[1:] - 1] = self._next[sentinel] = self._previous[
            bounds[:-1]
        ] = sentinel
        self._rank_at = np.empty_like(self._symbols)
        self._queue = RankQueue(num_ranks)
        self._offer(positions)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs by rank, leftmost first, and return the token ids and pre-token bounds."""
        for rank, entries in self._queue.drain():
            candidates = np.sort(entries[self._rank_at[entries] == rank])
            if len(candidates):
                disjoint = self._without_overlaps(candidates)
                mergeable = self._before_any_lower_rank(disjoint, rank)
                self._merge(mergeable, rank)
                if len(mergeable) < len(disjoint):
                    self._offer(candidates[self._rank_at[candidates] == rank])
        remaining = np.flatnonzero(self._symbols != NO_RANK)
        return self._symbols[remaining], np.searchsorted(remaining, self._bounds)

    def _offer(self, positions: np.ndarray) -> None:
        ranks = self._pair_ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        self._queue.push(ranks, positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair from the left in a run like "aaaa"."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(indices * np.append(True, ~overlaps))
        return positions[(indices - run_start) % 2 == 0]

    def _before_any_lower_rank(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Keep each pre-token's merges through the first one that creates a lower-ranked pair."""
        starts_pre_token = mark_run_starts(
            np.searchsorted(self._bounds, positions, "right")
        )
        if starts_pre_token.all():
            return positions
        merged = np.full(len(positions), rank)
        successors = self._next[self._next[positions]]
        left = self._symbols[self._previous[positions]]
        left[1:][successors[:-1] == positions[1:]] = rank
        new_ranks = self._pair_ranks(left, merged), self._pair_ranks(
            merged, self._symbols[successors]
        )
        creates_lower_rank = np.minimum(*new_ranks) < rank
        prior_count = np.cumsum(creates_lower_rank) - creates_lower_rank
        return positions[
            prior_count == np.maximum.accumulate(prior_count * starts_pre_token)
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._symbols[positions] = rank
        self._symbols[right_positions] = self._rank_at[right_positions] = NO_RANK
        self._next[positions], self._previous[successors] = successors, positions
        predecessors = self._previous[positions]
        self._offer(
            np.concatenate(
                [
                    positions,
                    predecessors[:1],
                    predecessors[1:][predecessors[1:] != positions[:-1]],
                ]
            )
        )
