"""Prefilters that keep most of a large table out of a shuffle join with a much smaller table.

Spark adds runtime Bloom filters to some inner joins, but not to the preserved side of an outer
join, which in a merge is the entire warehouse table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from lobbycard.operators.measured import Measured

# The Bloom filter is a table of 64-bit words, and each key sets two bits in one word. Its size is
# capped because it is broadcast. The false positive rate is about 2% with 4 keys per word and
# about 30% with 24.
_MAX_BLOOM_WORDS = 1 << 20
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 24


def prefilter_by_keys(
    df: DataFrame, lookup: Measured, keys: Sequence[str], also: Column | None = None
) -> DataFrame:
    """Keep rows whose key may be in ``lookup`` or that satisfy ``also``, in one shuffle-free pass.

    ``lookup`` must have one row per key. If it can be broadcast, there are no false positives. If
    it would saturate the Bloom filter, all rows are kept.
    """
    also = lit(False) if also is None else also
    flagged = add_prefilter_flag(df, lookup, keys, "_passes")
    return flagged.filter(col("_passes") | also).drop("_passes")


def add_prefilter_flag(
    df: DataFrame, lookup: Measured, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether ``prefilter_by_keys`` would keep each row."""
    if lookup.broadcastable:
        lookup_keys = broadcast(lookup.frame.select(*keys, lit(True).alias("_listed")))
        joined = df.join(lookup_keys, list(keys), "left")
        return joined.select(*df.columns, isnotnull("_listed").alias(flag_col))
    num_keys = lookup.frame.count()
    if num_keys > _MAX_BLOOM_WORDS * _MAX_KEYS_PER_WORD:
        return df.withColumn(flag_col, lit(True))

    schema = df.schema.toNullable()
    key_hash = xxhash64(*(col(key).cast(schema[key].dataType) for key in keys))
    word_index = pmod(
        shiftright(key_hash, 12),
        min(num_keys // _TARGET_KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS),
    )
    # A 64-bit shift uses only the lowest six bits of the shift amount.
    bit_mask = expr("shiftleft(1L, _low) | shiftleft(1L, shiftright(_low, 6))")
    bloom_cols = {"_word": word_index, "_low": key_hash.bitwiseAND(0xFFF).cast("int")}
    bloom_filter = (
        lookup.frame.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(bit_or(bit_mask).alias("_set"))
    )
    joined = df.withColumns(bloom_cols).join(broadcast(bloom_filter), "_word", "left")
    might_contain = zeroifnull("_set").bitwiseAND(bit_mask) == bit_mask
    return joined.select(*df.columns, might_contain.alias(flag_col))
