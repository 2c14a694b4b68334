"""Text fingerprinting and comparison using polynomial prefix hashes (Karp and Rabin, 1987).

The modular prefix sums of a text are computed in one pass. Hashing a span or comparing two spans
then takes constant time, and the longest common extension can be found by binary search.

Positions are zero-based, positions and lengths are in code points, and null text is treated as
empty. Every function is a row-level column expression, so duplicate rows, extra columns and empty
tables need no special handling. The hashes resist accidental collisions, but are not secure against
an attacker who knows the bases.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from lobbycard.llm.arrays import to_code_points, to_struct_array
from lobbycard.llm.frames import map_slabs_to_column

# Four primes below 2^31, each with an arbitrary base, give a 124-bit hash.
_MODULI = np.array([[2147483647], [2147483629], [2147483587], [2147483579]])
_BASES = np.array([[1540483477], [1103515245], [1812433253], [1664525017]])
_COMPARISON_SCHEMA = (
    "fingerprint string, other_fingerprint string, "
    "common_prefix long, common_suffix long, likeness double"
)


def _mod_in_place(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` in place. NumPy divides by a constant much faster than ``%``."""
    values -= values // modulus * modulus
    return values


class PowerTable:
    """Cached powers of the bases. The table doubles in size as a task processes longer slabs."""

    def __init__(self):
        self._powers = np.ones_like(_BASES, np.int32)

    def first(self, count: int) -> np.ndarray:
        """Return the powers from 0 to ``count`` - 1, one row per modulus."""
        while self._powers.shape[1] < count:
            multiplier = self._powers[:, -1:] * _BASES % _MODULI
            next_powers = (self._powers * multiplier % _MODULI).astype(np.int32)
            self._powers = np.hstack([self._powers, next_powers])
        return self._powers[:, :count]


class PrefixHashes:
    """Prefix hash arrays for a slab of texts. Position arguments hold one value per text."""

    def __init__(self, texts: pa.Array, table: PowerTable):
        code_points, offsets = to_code_points(texts)
        self.lengths = np.diff(offsets)
        self._origins = offsets[:-1]
        self._powers = table.first(self.lengths.max(initial=0) + 1)
        self._sums = np.zeros((len(_MODULI), len(code_points) + 1), np.int32)
        for sums, powers, modulus in zip(
            self._sums, self._powers, _MODULI.ravel().tolist()
        ):
            terms = np.concatenate(
                [powers[:size] for size in (0, *self.lengths)], dtype=np.int64
            )
            terms *= code_points + 1
            sums[1:] = _mod_in_place(
                np.cumsum(_mod_in_place(terms, modulus), out=terms), modulus
            )

    def _span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the hash of a span, scaled by the base raised to the power of ``start``."""
        offset = self._origins + start
        return (self._sums[:, offset + length] - self._sums[:, offset]) % _MODULI

    def fingerprints(self) -> pa.Array:
        """Return the hashes of each full text as 32 hexadecimal digits."""
        hashes = self._span(0, self.lengths).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in hashes], pa.string())

    def equal(self, start, other: "PrefixHashes", other_start, length) -> np.ndarray:
        """Check whether two spans are equal. Both must lie within their texts."""
        left_hash = self._span(start, length) * other._powers[:, other_start]
        right_hash = other._span(other_start, length) * self._powers[:, start]
        return ((left_hash - right_hash) % _MODULI == 0).all(axis=0)

    def extension(self, start, other: "PrefixHashes", other_start) -> np.ndarray:
        """Return the longest common extension from the given positions, in code points."""
        max_length = np.minimum(self.lengths - start, other.lengths - other_start)
        return _find_longest_match(
            lambda length: self.equal(start, other, other_start, length), max_length
        )

    def common_suffix(
        self, other: "PrefixHashes", max_length: np.ndarray
    ) -> np.ndarray:
        """Return the common suffix length in code points, capped at ``max_length``."""
        return _find_longest_match(
            lambda length: self.equal(
                self.lengths - length, other, other.lengths - length, length
            ),
            max_length,
        )


def _find_longest_match(
    is_match: Callable[[np.ndarray], np.ndarray], max_length: np.ndarray
) -> np.ndarray:
    """Find the longest matching length for each row using a vectorised binary search."""
    low, high = np.zeros_like(max_length), max_length
    while (low < high).any():
        middle = (low + high + 1) // 2
        matched = is_match(middle)
        low = np.where(matched, middle, low)
        high = np.where(matched, high, middle - 1)
    return low


def fingerprint(text: Column | str) -> Column:
    """Return a 32-digit hexadecimal fingerprint. Equal texts have equal fingerprints."""
    table = PowerTable()
    return map_slabs_to_column(
        lambda texts: PrefixHashes(texts, table).fingerprints(), "string", text
    )


def longest_common_extension(
    text: Column, start: Column, other: Column, other_start: Column
) -> Column:
    """Return the match length from two positions, or null if either is null or out of bounds."""
    table = PowerTable()

    def compute_extensions(texts, starts, other_texts, other_starts) -> pa.Array:
        left = PrefixHashes(texts, table)
        right = PrefixHashes(other_texts, table)
        left_pos = starts.fill_null(-1).to_numpy()
        right_pos = other_starts.fill_null(-1).to_numpy()
        in_bounds = (
            (0 <= left_pos)
            & (left_pos <= left.lengths)
            & (0 <= right_pos)
            & (right_pos <= right.lengths)
        )
        return pa.array(
            left.extension(left_pos * in_bounds, right, right_pos * in_bounds),
            mask=~in_bounds,
        )

    inputs = text, start.cast("long"), other, other_start.cast("long")
    return map_slabs_to_column(compute_extensions, "long", *inputs)


def spans_equal(
    text: Column, start: Column, other: Column, other_start: Column, length: Column
) -> Column:
    """Check two spans for equality; false if one is out of bounds or a start or length is null."""
    match_length = longest_common_extension(text, start, other, other_start)
    return coalesce(length.between(0, match_length), lit(False))


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Compare ``text`` with each of ``others``, returning an array with one struct per comparison.

    Each struct holds both fingerprints, the lengths of the ``common_prefix`` and the non-overlapping
    ``common_suffix``, and ``likeness``: the fraction of the longer text that they cover together.
    ``likeness`` is 1 only for equal texts, and measures how localised a single edit was.
    """
    table = PowerTable()

    def compute_comparisons(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts, table)
        comparisons = [
            _build_comparison(hashes, PrefixHashes(column, table))
            for column in other_texts
        ]
        row_major_indices = (
            np.arange(len(comparisons) * len(texts))
            .reshape(len(comparisons), -1)
            .T.ravel()
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(comparisons)
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(comparisons).take(row_major_indices)
        )

    return map_slabs_to_column(
        compute_comparisons, f"array<struct<{_COMPARISON_SCHEMA}>>", text, *others
    )


def _build_comparison(left: PrefixHashes, right: PrefixHashes) -> pa.StructArray:
    start = np.zeros_like(left.lengths)
    prefix = left.extension(start, right, start)
    suffix = left.common_suffix(right, np.minimum(left.lengths, right.lengths) - prefix)
    max_lengths = np.maximum(left.lengths, right.lengths)
    return to_struct_array(
        fingerprint=left.fingerprints(),
        other_fingerprint=right.fingerprints(),
        common_prefix=prefix,
        common_suffix=suffix,
        likeness=np.divide(
            prefix + suffix,
            max_lengths,
            out=np.ones(len(max_lengths)),
            where=max_lengths > 0,
        ),
    )
