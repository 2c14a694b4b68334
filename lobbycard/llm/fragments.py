"""Helpers for encoding each distinct word in a slab only once.

The split pattern always starts a pre-token at a space followed by a non-whitespace character. Texts
can therefore be split into fragments or concatenated at these points without changing any token id.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lobbycard.llm.arrays import lengths_to_offsets, to_list_array

# Larger slabs contain more duplicate fragments, so deduplication saves more work.
ENCODING_SLAB_BYTES = 8 << 20
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
_NON_WHITESPACE_MASK = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into a byte array and offsets, treating nulls as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    joined = pc.binary_join(to_list_array(values, [0, len(values)]), b"")[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(values)
    )


def split_into_fragments(texts: pa.Array) -> pa.ListArray:
    """Split each text into fragments at spaces that are guaranteed to start a pre-token."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces] = _NON_WHITESPACE_MASK[data[1:][spaces]]
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(fragment_offsets), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.binary(), len(fragment_offsets) - 1, buffers)
    return to_list_array(
        fragments, np.searchsorted(fragment_offsets, offsets.astype(np.int32))
    )


def concat_fragments(fragments: pa.Array) -> list[str]:
    """Concatenate valid UTF-8 fragments, in order, into the fewest texts with the same token ids."""
    data, offsets = to_bytes_and_offsets(fragments)
    starts, ends = offsets[:-1], offsets[1:]
    can_append = (data[starts] == 0x20) & _NON_WHITESPACE_MASK[
        data[np.minimum(starts + 1, ends - 1)]
    ]
    text_offsets = [0, *starts[~can_append], len(data)]
    return [
        data[start:stop].tobytes().decode() for start, stop in pairwise(text_offsets)
    ]


def group_by_fragment(
    parts: np.ndarray | pa.Array, byte_lengths, fragments: pa.Array
) -> pa.ListArray:
    """Group consecutive parts of ``concat_fragments`` output by fragment, using their byte lengths."""
    fragment_offsets = lengths_to_offsets(pc.binary_length(fragments))
    return to_list_array(
        parts, np.searchsorted(lengths_to_offsets(byte_lengths), fragment_offsets)
    )


def encode_distinct(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated ids for each list of parts, calling ``encode`` on distinct parts only."""
    dict_encoded = parts.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(ids.values, ids.offsets.take(parts.offsets))
