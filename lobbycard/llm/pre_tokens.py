"""Split text into pre-tokens using the split pattern, with the same boundaries as tiktoken.

Which characters count as letters depends on the Unicode version, and ``regex`` may support a newer
one than tiktoken. Letters and digits added between those versions are therefore matched as
symbols, which is how tiktoken classifies them.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from lobbycard.llm.arrays import lengths_to_offsets
from lobbycard.llm.fragments import (
    group_by_fragment,
    to_bytes_and_offsets,
    concat_fragments,
)
from lobbycard.llm.vocabularies import SPLIT_PATTERN

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# One placeholder symbol for each multi-byte UTF-8 length.
_SYMBOLS_BY_BYTE_LENGTH = {2: "§", 3: "€", 4: "𝄞"}


@cache
def _stand_ins() -> dict[int, str]:
    """Map each letter or digit unknown to tiktoken to a placeholder symbol of equal byte length."""
    letters = regex.findall(
        _LETTER_OR_DIGIT, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    letter_encoding = tiktoken.Encoding(
        "letters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unknown = set(letters).difference(
        letter_encoding.decode(letter_encoding.encode_ordinary("".join(letters)))
    )
    return {
        ord(letter): _SYMBOLS_BY_BYTE_LENGTH[len(letter.encode())] for letter in unknown
    }


class PreTokenizer:
    """Applies the split pattern, using placeholder symbols computed on the driver."""

    def __init__(self):
        self._stand_ins = _stand_ins()

    def split(self, fragments: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each fragment. Fragments must be valid UTF-8."""
        find_all = regex.compile(SPLIT_PATTERN).findall
        chunk_matches = (
            find_all(chunk.translate(self._stand_ins))
            for chunk in concat_fragments(fragments)
        )
        sizes = pc.binary_length(
            pa.concat_arrays(
                [pa.array(matches, pa.binary()) for matches in chunk_matches]
            )
        )
        data = to_bytes_and_offsets(fragments)[0]
        offsets = lengths_to_offsets(sizes).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
        return group_by_fragment(pre_tokens, sizes, fragments)
