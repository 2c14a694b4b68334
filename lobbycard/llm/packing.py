"""Pack tokenised documents into training sequences with little padding and no unnecessary splits.

Bin packing is planned globally, but only a histogram of at most ``capacity`` lengths is collected
to the driver. ``bin_plan`` turns it into placements for the first, second, ... piece of each
length, and each piece is joined to its placement by its row number within that length.
"""

from collections import Counter
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from lobbycard.llm.bin_plan import plan_bins
from lobbycard.llm.fragments import (
    ENCODING_SLAB_BYTES,
    group_by_fragment,
    split_into_fragments,
    encode_distinct,
    concat_fragments,
)
from lobbycard.llm.frames import (
    STEP_SETTINGS,
    select_id_and_text,
    literal_array,
    get_shuffle_partitions,
    map_slabs_to_column,
    unnest_columns,
    nest_columns,
)
from lobbycard.llm.vocabularies import SPLIT_PATTERN
from lobbycard.operators.measured import stash
from lobbycard.operators.rows import create_literal_df
from lobbycard.schemas import LONG, build_schema
from lobbycard.session import using_settings

# Equivalent to SPLIT_PATTERN, but matches whitespace runs in atomic chunks. Keeping a backtracking
# point for each of a million characters would overflow the stack of tiktoken's regex engine.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?>\s{1,1000}(?!\S))+")
_PLACEMENT_SCHEMA = build_schema(
    planned=LONG,
    first=LONG,
    stop=LONG,
    first_sequence=LONG,
    times=LONG,
    first_offset=LONG,
)


class _DocumentSplitter:
    """Tokenises a batch and splits each document into pieces. Builds the encoder once per task."""

    def __init__(self, ranks: Mapping[bytes, int], capacity: int, end_id: int):
        self._ranks = dict(ranks)
        self._capacity = capacity
        self._end = end_id.to_bytes(4, "little")
        self._token_sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_sizes[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_STRIDING_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        encode = self._encoding.encode_to_numpy
        ids = np.concatenate(
            [
                encode(chunk, disallowed_special=())
                for chunk in concat_fragments(fragments)
            ]
        )
        return group_by_fragment(ids, self._token_sizes[ids], fragments)

    def _pieces(self, ids: np.ndarray) -> list[bytes]:
        data = ids.astype("<u4").tobytes() + self._end
        offsets = [0, *reversed(range(len(data), 0, -4 * self._capacity))]
        return [data[start:stop] for start, stop in pairwise(offsets)]

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = encode_distinct(split_into_fragments(texts), self._encode_fragments)
        ids_per_doc = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        return pa.array(map(self._pieces, ids_per_doc), pa.list_(pa.binary()))


def split_into_pieces(
    docs: DataFrame, ranks: Mapping[bytes, int], capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents (doc_id, text), append ``end_id``, and split those over ``capacity``.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, a zero-based
    ``piece``, ``start``, ``length`` and ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Special token strings are
    encoded as ordinary text. Every row is processed, including those with null or duplicate ids.
    """
    splitter = _DocumentSplitter(ranks, capacity, end_id)
    valid_text = make_valid_utf8("text")
    pieces_col = map_slabs_to_column(
        splitter, "array<binary>", valid_text, slab_bytes=ENCODING_SLAB_BYTES
    )
    split_docs = select_id_and_text(docs).select("doc_id", pieces_col.alias("pieces"))
    pieces = split_docs.selectExpr(
        "doc_id",
        "length(pieces[0]) div 4 AS head",
        "posexplode_outer(pieces) AS (piece, ids)",
    )
    start_expr = f"greatest(head + (piece - 1L) * {capacity}, 0L) AS start"
    return pieces.selectExpr(
        "doc_id", "piece", start_expr, "length(ids) div 4 AS length", "ids"
    )


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> list[tuple]:
    """Return the piece length, row number range and target position of each run in the bin plan."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, pieces_per_bin in bins.runs:
            first_index = assigned_counts[length]
            assigned_counts[length] += pieces_per_bin * bins.count
            placements.append(
                (
                    length,
                    first_index,
                    assigned_counts[length],
                    sequence_id,
                    pieces_per_bin,
                    offset,
                )
            )
            offset += length * pieces_per_bin
        sequence_id += bins.count
    return placements


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequence ids and offsets start at 0 without gaps and replace existing columns of those names.
    Duplicate rows are placed separately, and empty input yields empty output. Raises ValueError if
    a length is null or not between 1 and ``capacity``. Each piece is materialised with a unique id
    (``ticket``) that determines its placement, so task retries after executor loss are
    deterministic.
    """
    row_id = monotonically_increasing_id().alias("ticket")
    with using_settings(pieces.sparkSession, STEP_SETTINGS):
        stashed = stash(nest_columns(pieces, col("length").cast("long"), row_id))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = Counter(dict(stashed.frame.groupBy(valid_length).count().collect()))
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} piece(s) have no length from 1 to {capacity}"
        )

    # Salt frequent lengths (``lane``) to avoid skew, as a third of all pieces may be full length.
    rows_per_salt = stashed.rows // (2 * get_shuffle_partitions(pieces)) + 1
    salts_per_length = literal_array(
        [length_counts[n] // rows_per_salt + 1 for n in range(capacity + 1)], "int"
    )
    salt = pmod(F.hash("ticket"), get(salts_per_length, col("length").cast("int")))
    salted = stashed.frame.withColumn("lane", salt)
    salt_counts = salted.groupBy("length", "lane").count()
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    salt_offsets = salt_counts.select(
        "length", "lane", (running_count - col("count")).alias("shift")
    )
    index_in_salt = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("ticket")) - 1
    )
    numbered = salted.withColumn("number", index_in_salt).join(
        salt_offsets, ["length", "lane"]
    )
    numbered = numbered.withColumn("number", col("number") + col("shift"))

    # The plan is safe to broadcast: its size is bounded by the capacity, not by the corpus.
    placements = create_literal_df(
        pieces.sparkSession,
        _plan_placements(length_counts, capacity),
        _PLACEMENT_SCHEMA,
    )
    join_condition = expr("length = planned AND first <= number AND number < stop")
    return unnest_columns(
        numbered.join(broadcast(placements), join_condition),
        sequence_id=expr("first_sequence + (number - first) div times"),
        offset=expr("first_offset + (number - first) % times * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``offsets`` where attention resets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )
