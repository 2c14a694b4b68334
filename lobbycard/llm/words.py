"""ASCII whitespace tokenization and 64-bit rolling hashes of word n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from lobbycard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    to_utf8_bytes,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_BASE = int(GOLDEN_GAMMA)
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class WordIndex:
    """Index of the words in a batch of texts, numbered consecutively. A null text has no words.

    ``starts`` and ``ends`` are the byte offsets of each word in ``data``, ``text_bounds`` holds the
    byte offsets of each text, and ``bounds`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        raw = to_utf8_bytes(texts)
        self.data = b" ".join(map(bytes.lower, raw) if lower_ascii else raw) + b" " * 8
        self.text_bounds = lengths_to_offsets([len(text) + 1 for text in raw])
        byte_values = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = find_true_runs(
            (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = concat_ranges(self.starts, chunk_counts, step=8)
        remaining_bytes = np.repeat(self.ends, chunk_counts) - chunk_offsets
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = (
            unaligned[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        prefix_sums = np.cumsum(
            mix64(chunks ^ (remaining_bytes.view(np.uint64) * GOLDEN_GAMMA))
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the word hashes times powers of the base, and the inverse powers."""
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * np.cumprod(np.full(n_words, _BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(n_words, _INVERSE_BASE, np.uint64))

    def hashes(self, ngram_starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the signed hash of the ``length`` words starting at each given word index."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[ngram_starts + length] - prefix_sums[ngram_starts])
            * inverse_powers[ngram_starts]
        ).view(np.int64)

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of sliding windows of ``length`` words in each text."""
        return np.maximum(self.counts - length + 1, 0)
