"""Column expressions for byte-level BPE encoding (using the rank queue) and decoding."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from lobbycard.llm.arrays import lengths_to_offsets, list_lengths, to_list_array
from lobbycard.llm.fragments import (
    ENCODING_SLAB_BYTES,
    to_bytes_and_offsets,
    split_into_fragments,
    encode_distinct,
)
from lobbycard.llm.frames import map_slabs_to_column
from lobbycard.llm.pre_tokens import PreTokenizer
from lobbycard.llm.rank_queue import NO_RANK, SymbolChain

# Larger than any token id, and irregular so that pair keys distribute well in a hash table.
_PAIR_STRIDE = 2654435761


class BytePairCodec:
    """BPE encoder and decoder defined by a rank table, which must contain all 256 single bytes.

    Two tokens can merge if their concatenation is in the vocabulary. A pre-token already in the
    vocabulary is encoded as a single token. Special token strings are treated as ordinary text.
    Encoding and decoding are row-wise, so duplicate rows, extra columns and empty tables need no
    special handling.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * _PAIR_STRIDE + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._splitter = PreTokenizer()
        self._pairs = pd.Index(merges, np.int64)
        self._merged_ids = np.array([*merges.values(), NO_RANK], np.int32)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids.

        Null or empty text yields an empty array. Invalid UTF-8 is replaced with U+FFFD.
        """
        valid_text = make_valid_utf8(text)
        return map_slabs_to_column(
            self.encode_texts, "array<int>", valid_text, slab_bytes=ENCODING_SLAB_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains an unknown id."""
        return map_slabs_to_column(self.decode_ids, "binary", ids)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow batch of valid UTF-8 texts. Used by ``encode``."""
        return encode_distinct(split_into_fragments(texts), self._encode_fragments)

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode an Arrow batch of token id lists. Used by ``decode``."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(list_lengths(ids))), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        return encode_distinct(self._splitter.split(fragments), self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes_and_offsets(pre_tokens)
        chain = SymbolChain(
            self._byte_ids[data], offsets, self._pair_ranks, len(self._tokens)
        )
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        single_token_ids = to_list_array(vocab_ids, np.arange(len(vocab_ids) + 1))
        return pc.if_else(
            vocab_ids.is_valid(), single_token_ids, to_list_array(*chain.merged())
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * _PAIR_STRIDE + right
        return self._merged_ids[self._pairs.get_indexer(keys)]
