"""Byte-balanced sharding by histogram sort (Kale and Krishnan, 1993), using the DataFrame API.

Each pass counts the exact bytes below a set of candidate keys. If a target boundary is still too
far from every candidate, the next pass subdivides the histogram cell containing it. Rows are
shuffled only once, after all splitters are known, and the counts also give each range's first slot.
"""

import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    xxhash64,
)

from lobbycard.llm.frames import (
    count_at_most,
    literal_array,
    get_shuffle_partitions,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from lobbycard.operators.measured import stash

# A key is two hex-encoded numbers, so it sorts as a string and can be interpolated numerically.
_KEY_DIGITS = 17
_GROUP_STEP = 16**_KEY_DIGITS
_KEY_UPPER_BOUND = "F" * 2 * _KEY_DIGITS
_PROBES_PER_CELL = 32
# Each shard is sorted as several ranges, one per task. These only need to be roughly balanced.
_RANGE_TOLERANCE = 0.2
# Caps the number of ranges, and so the histogram size, regardless of the shuffle partition count.
_MAX_RANGES = 1 << 14


class Splitter(NamedTuple):
    """The minimum key of a range and the number of rows that sort before it."""

    key: str
    rows_below: int


def _to_sort_key(value: Column) -> Column:
    unsigned_hex = lpad(
        F.hex(value.cast("long").bitwiseXOR(-(2**63))), _KEY_DIGITS - 1, "0"
    )
    return coalesce(concat(lit("1"), unsigned_hex), lit("0" * _KEY_DIGITS))


def _cell_number(keys: list[str]) -> Column:
    return count_at_most(literal_array(keys, "string"), col("key"), len(keys))


def _build_histogram(keyed_df: DataFrame, probes: set[str]) -> list[Row]:
    """Collect the non-empty cells between the probe keys, in order, using map-side aggregation."""
    cells = keyed_df.groupBy(_cell_number(sorted(probes)).alias("cell")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
    )
    return sorted(cells.collect())


def _is_single_group(cell: Row) -> bool:
    return cell.low[:_KEY_DIGITS] == cell.high[:_KEY_DIGITS]


def _generate_cell_probes(cell: Row) -> set[str]:
    """Return evenly spaced keys that split a cell, on group boundaries if it has several groups."""
    step = 1 if _is_single_group(cell) else _GROUP_STEP
    low = int(cell.low, 16) // step
    high = int(cell.high, 16) // step
    split_points = (
        high - (high - low) * i // _PROBES_PER_CELL for i in range(_PROBES_PER_CELL)
    )
    return {f"{point * step:0{2 * _KEY_DIGITS}X}" for point in split_points}


def find_splitters(
    keyed_df: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> list[Splitter]:
    """Find a splitter for every range of (key, size) rows but the first. Empty input gives none."""
    num_ranges = num_shards * ranges_per_shard
    probes: set[str] = set()
    while cells := _build_histogram(keyed_df, probes):
        edges = [*(cell.low for cell in cells), _KEY_UPPER_BOUND]
        bytes_below = list(accumulate((cell.size for cell in cells), initial=0))
        rows_below = list(accumulate((cell.rows for cell in cells), initial=0))
        total_bytes = bytes_below[-1]
        max_row_size = max(cell.largest for cell in cells)
        splitters = []
        probes = set()
        refined_probes = set()
        for range_id in range(1, num_ranges):
            target_bytes = total_bytes * range_id // num_ranges
            cell_index = bisect_right(bytes_below, target_bytes) - 1
            error, edge_index = min(
                (abs(bytes_below[i] - target_bytes), i)
                for i in (cell_index, cell_index + 1)
            )
            splitters.append(Splitter(edges[edge_index], rows_below[edge_index]))
            probes.update(edges[cell_index : cell_index + 2])

            cell = cells[cell_index]
            if range_id % ranges_per_shard:
                max_error = _RANGE_TOLERANCE * total_bytes / num_ranges
            else:
                max_error = max(
                    tolerance * total_bytes / num_shards,
                    max_row_size / 2 * _is_single_group(cell),
                )
            if error > max_error and cell.low != cell.high:
                refined_probes |= _generate_cell_probes(cell)
        if not refined_probes:
            return splitters
        probes |= refined_probes
    return []


def histogram_sort(
    df: DataFrame,
    group_key: Column,
    tiebreaker: Column,
    size: Column,
    num_shards: int,
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort and range-partition rows by two integer keys, adding ``shard`` and a gapless ``slot``.

    ``size`` must be positive. Each boundary is within ``tolerance`` times the shard size of its
    ideal position, or else within half the largest row. Rows with the same ``group_key`` are split
    across shards only when that bound requires it, as for a hot key; rows that also have the same
    ``tiebreaker`` are never split. Nulls sort first. Small inputs can leave some shards empty.
    Existing ``shard`` and ``slot`` columns are replaced. ``df`` is read twice and must return the
    same rows both times.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    key = concat(_to_sort_key(group_key), _to_sort_key(tiebreaker)).alias("key")
    ranges_per_shard = math.ceil(
        min(get_shuffle_partitions(df), _MAX_RANGES) / num_shards
    )
    keyed_df = stash(df.select(key, size.cast("long").alias("size"))).frame
    splitters = find_splitters(keyed_df, num_shards, ranges_per_shard, tolerance)

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        count - rows_below[i - i % ranges_per_shard]
        for i, count in enumerate(rows_below)
    ]
    ranged_df = nest_columns(df, key).withColumn(
        "range", _cell_number([s.key for s in splitters])
    )
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return unnest_columns(
        ranged_df.repartitionById(num_shards * ranges_per_shard, "range"),
        shard=floor(col("range") / ranges_per_shard).cast("int"),
        slot=get(literal_array(first_slots, "long"), "range") + index_in_range,
    )


def document_size() -> Column:
    """Return a document's byte size in a shard: its UTF-8 text, if any, plus one separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Shuffle documents into balanced shards by text hash. See ``histogram_sort`` for guarantees.

    Identical texts are adjacent and ordered by id. Null text is treated as an empty string.
    """
    text_hash = xxhash64(text_or_empty())
    return histogram_sort(
        docs, text_hash, col("doc_id"), document_size(), num_shards, tolerance
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new Parquet directory partitioned by shard, each file sorted by slot."""
    sorted_docs = shard_documents(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
