"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from lobbycard.operators.measured import Measured
from lobbycard.operators.rows import greatest_per_key, create_literal_df, union_by_name
from lobbycard.operators.sieve import add_prefilter_flag
from lobbycard.operators.sketches import find_heavy_hitters
from lobbycard.schemas import INT, LONG, build_schema

# Minimum fraction of rows for a key to count as hot. This caps the number of hot keys at 2,000;
# adaptive query execution handles skew below the threshold.
_MIN_HOT_KEY_FRACTION = 0.0005
# Number of salts a hot key gets for each shuffle partition it would fill.
_SALTS_PER_PARTITION = 4
_HOT_KEYS_SCHEMA = build_schema(_hash=LONG, _salts=INT)


def lookup_join(
    facts: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    sieved: bool = False,
    one_per: Sequence[str] = (),
) -> DataFrame:
    """Join possibly skewed ``facts`` to a lookup table of known size with few rows per key.

    ``how`` is ``inner``, ``left``, ``full``, ``semi`` or ``anti``, and the result matches a regular
    join. A lookup table within the broadcast threshold is broadcast to avoid shuffling the facts.
    Otherwise both sides are shuffled: fact rows with hot keys are salted, and only the lookup rows
    for those keys are replicated once per salt.

    Detecting hot keys requires a scan of the key columns. If ``facts`` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as ``keys_like``.

    When many fact rows have no match, ``sieved`` prefilters most of them out of the shuffle, at the
    cost of another scan if the join returns them. ``one_per`` lists columns to deduplicate the
    facts on, keeping the greatest row of each group, and must include the join keys. Deduplication
    shares the join's shuffle.
    """
    keys = _validate_join_keys(keys, facts, lookup)
    if sieved and not lookup.broadcastable:
        flagged = add_prefilter_flag(facts, lookup, keys, "_near")
        candidates, unmatched = (
            flagged.filter(condition).drop("_near")
            for condition in ("_near", "NOT _near")
        )
        joined = lookup_join(
            candidates, lookup, keys, how, keys_like=keys_like, one_per=one_per
        )
        return (
            joined
            if how in ("inner", "semi")
            else union_by_name(joined, _deduplicate_facts(unmatched, one_per))
        )
    if not lookup.broadcastable:
        hot_keys = _find_hot_keys(facts if keys_like is None else keys_like, keys)
        if one_per and how != "full":
            return _deduplicate_and_join(
                facts, lookup, keys, how, hot_keys, list(one_per)
            )
        return _shuffle_join(
            _deduplicate_facts(facts, one_per), lookup, keys, how, hot_keys
        )
    facts = _deduplicate_facts(facts, one_per)
    if how != "full":
        return facts.join(broadcast(lookup.frame), keys, how)
    # Spark cannot broadcast a full outer join, so split it into a left join and an anti join.
    return union_by_name(
        facts.join(broadcast(lookup.frame), keys, "left"),
        find_unmatched(lookup, facts, keys),
    )


def fan_out_join(
    facts: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    sieved: bool = False,
    one_per: Sequence[str] = (),
) -> DataFrame:
    """Run a many-to-many ``inner``, ``left`` or ``full`` join where both sides may be skewed.

    Lookup rows with a hot key are salted, and the fact rows for that key are replicated per salt.
    """
    keys = _validate_join_keys(keys, facts, lookup)
    hot_keys = None if lookup.broadcastable else _find_hot_keys(lookup.frame, keys)
    if hot_keys is None:
        return lookup_join(
            facts,
            lookup,
            keys,
            how,
            keys_like=keys_like,
            sieved=sieved,
            one_per=one_per,
        )
    facts = _deduplicate_facts(facts, one_per)
    salted = lookup.reshape(
        _assign_salts(_with_key_hash(lookup.frame, keys), hot_keys, "_piece").drop(
            "_hash"
        )
    )
    replicated = _replicate_per_salt(
        _with_key_hash(facts, keys), hot_keys, "_piece"
    ).drop("_hash", "_salts")
    results = [lookup_join(replicated, salted, [*keys, "_piece"]).drop("_piece")]
    if how != "inner":
        lookup_keys = lookup.derive(lookup.frame.select(keys).distinct())
        results.append(
            lookup_join(facts, lookup_keys, keys, "anti", keys_like=keys_like)
        )
    if how == "full":
        results.append(
            lookup_join(
                lookup.frame,
                lookup.derive(find_shared_keys(facts, lookup, keys)),
                keys,
                "anti",
            )
        )
    return union_by_name(*results)


def find_shared_keys(
    facts: DataFrame, lookup: Measured, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct join keys present on both sides."""
    keys = _validate_join_keys(keys, facts, lookup)
    if lookup.broadcastable:
        lookup_keys = broadcast(lookup.frame.select(keys))
        return facts.select(keys).join(lookup_keys, keys, "semi").distinct()
    fact_keys = _distinct_keys(facts, keys)
    lookup_keys = _distinct_keys(lookup.frame, keys)
    return fact_keys.join(lookup_keys, fact_keys.columns, "semi").drop("_hash")


def find_unmatched(
    lookup: Measured, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``lookup`` rows with no match in ``facts``, deduplicating fact keys before shuffling."""
    keys = _validate_join_keys(keys, facts, lookup)
    if lookup.broadcastable:
        return lookup.frame.join(
            broadcast(find_shared_keys(facts, lookup, keys)), keys, "anti"
        )
    fact_keys = _distinct_keys(facts, keys)
    return (
        _with_key_hash(lookup.frame, keys)
        .join(fact_keys, fact_keys.columns, "anti")
        .drop("_hash")
    )


def pack_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the key columns with a single ``_key`` struct for null-safe joins."""
    return df.withColumn("_key", struct(*keys)).drop(*keys)


def unpack_key(df: DataFrame) -> DataFrame:
    """Expand the ``_key`` struct created by ``pack_key`` back into columns."""
    return df.select("_key.*", "*").drop("_key")


def _validate_join_keys(
    keys: Sequence[str], facts: DataFrame, lookup: Measured
) -> list[str]:
    # Equal values of different types hash differently, which would lose matches only at scale.
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup.frame.dtypes)
    if any(fact_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"the key columns {keys} must have the same types on both sides"
        )
    return list(keys)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return hashes and salt counts of keys that would fill half a shuffle partition, or None."""
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_fraction = max(0.5 / num_partitions, _MIN_HOT_KEY_FRACTION)
    salt_counts = [
        (
            hot_key.item,
            math.ceil(
                _SALTS_PER_PARTITION * num_partitions * hot_key.estimate / hot_key.total
            ),
        )
        for hot_key in find_heavy_hitters(
            df, _key_hash(df, keys), min_fraction
        ).collect()
    ]
    return (
        broadcast(create_literal_df(spark, salt_counts, _HOT_KEYS_SCHEMA))
        if salt_counts
        else None
    )


def _key_hash(df: DataFrame, keys: list[str]) -> Column:
    """Hash the join key. A single bigint is used as is to avoid shuffling incompressible hashes."""
    is_single_bigint = [dict(df.dtypes)[key] for key in keys] == ["bigint"]
    return zeroifnull(keys[0]) if is_single_bigint else xxhash64(*keys)


def _with_key_hash(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_hash``. As the first join key, it lets sorts compare numbers instead of strings."""
    return df.withColumn("_hash", _key_hash(df, keys))


def _distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return _with_key_hash(df.select(keys), keys).distinct()


def _assign_salts(
    hashed_df: DataFrame, hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Assign each row one of its key's salts in ``salt_col``."""
    # The salt is deterministic across task retries, and including the partition ID still spreads
    # exact duplicates across salts.
    salt = pmod(
        F.hash(spark_partition_id(), *hashed_df.columns), coalesce("_salts", lit(1))
    )
    return (
        hashed_df.join(hot_keys, "_hash", "left")
        .withColumn(salt_col, salt)
        .drop("_salts")
    )


def _replicate_per_salt(
    hashed_df: DataFrame, hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt of its key. ``_salts`` is null unless the key is hot."""
    salts = sequence(lit(0), coalesce("_salts", lit(1)) - 1)
    return hashed_df.join(hot_keys, "_hash", "left").withColumn(
        salt_col, explode(salts)
    )


def _deduplicate_facts(facts: DataFrame, one_per: Sequence[str]) -> DataFrame:
    """Deduplicate on ``one_per``, keeping the greatest row as ordered by the remaining columns."""
    if not one_per:
        return facts
    order_by = facts.drop(*one_per).columns
    return greatest_per_key(facts, one_per, order_by) if order_by else facts.distinct()


def _deduplicate_and_join(
    facts: DataFrame,
    lookup: Measured,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
    one_per: list[str],
) -> DataFrame:
    """Deduplicate and join in a single shuffle by giving duplicate fact rows the same salt."""
    hot_groups = None if hot_keys is None else _find_hot_keys(facts, one_per)
    if hot_groups is not None:
        # Salting cannot split a group of duplicates, so deduplicate the largest groups first.
        skewed_facts, other_facts = (
            _with_key_hash(facts, one_per)
            .join(hot_groups, "_hash", join_type)
            .drop("_hash")
            for join_type in ("semi", "anti")
        )
        facts = union_by_name(other_facts, _deduplicate_facts(skewed_facts, one_per))
    right, salt_cols = lookup.frame, []
    if hot_keys is not None:
        salt = pmod(F.hash(*one_per), coalesce("_salts", lit(1)))
        salted = (
            _with_key_hash(facts, keys)
            .join(hot_keys, "_hash", "left")
            .withColumn("_salt", salt)
        )
        facts, salt_cols = salted.drop("_hash", "_salts"), ["_salt"]
        right = _replicate_per_salt(
            _with_key_hash(right, keys), hot_keys, "_salt"
        ).drop("_hash", "_salts")
    left = _deduplicate_facts(
        facts.repartition(*keys, *salt_cols), [*one_per, *salt_cols]
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop("_salt")


def _shuffle_join(
    facts: DataFrame,
    lookup: Measured,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    left = _with_key_hash(facts, keys)
    right = _with_key_hash(lookup.frame, keys)
    if hot_keys is None:
        return left.join(right.hint("merge"), ["_hash", *keys], how).drop("_hash")

    salted = _assign_salts(left, hot_keys, "_salt").withColumn("_fact", lit(True))
    joined = salted.join(
        _replicate_per_salt(right, hot_keys, "_salt").hint("merge"),
        ["_hash", "_salt", *keys],
        how,
    )
    if how == "full":
        # A replicated lookup row can match under one salt but not another, so unmatched rows for
        # hot keys are computed separately from the salted join.
        hot_lookup = lookup.reshape(right.join(hot_keys, "_hash", "semi"))
        unmatched = find_unmatched(
            hot_lookup, left.join(hot_keys, "_hash", "semi"), keys
        )
        joined = union_by_name(
            joined.filter(col("_fact") | col("_salts").isNull()), unmatched
        )
    return joined.drop("_hash", "_salt", "_salts", "_fact")
