"""A static binary fuse filter (Graf and Lemire, "Binary Fuse Filters", 2022).

Each key maps to three slots in consecutive segments, whose bytes XOR to its fingerprint. The filter
uses about nine bits per key, with no false negatives and a false positive rate of 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from lobbycard.llm.arrays import mix64


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter for unsigned 64-bit keys."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        # Sizing rules from the paper for three slots per key.
        segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 16)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        segment_count = max(math.ceil(len(keys) * size_factor / segment_length), 3)
        for seed in count():
            slots = np.zeros((segment_count + seed // 4) * segment_length, np.uint8)
            candidate = cls(seed, segment_length, slots)
            if candidate._assign(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask, with occasional false positives but no false negatives."""
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys + np.uint64(self.seed))
        first_segment = mix64(hashes) % (len(self.slots) // self.segment_length - 2)
        slot_indices = [
            (first_segment + step) * self.segment_length
            + ((hashes >> 16 * step) & (self.segment_length - 1))
            for step in range(3)
        ]
        return np.array(slot_indices, np.int64), (hashes >> 56).astype(np.uint8)

    def _assign(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then fill those slots in reverse. Return True on success."""
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        # When a slot has one key left, its sum of key indices is the index of that key.
        index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(index_sums, slot_indices.ravel(), np.tile(np.arange(len(keys)), 3))
        layers = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                index_sums[singleton_slots], return_index=True
            )
            layers.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(index_sums, affected_slots, np.tile(peeled, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(layers):
            other_slots_xor = np.bitwise_xor.reduce(self.slots[slot_indices[:, peeled]])
            self.slots[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return True
