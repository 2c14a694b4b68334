"""Null-aware key matching: a null on either side matches any value, as in SQL's ``NOT IN``.

Spark runs ``(a, b) NOT IN (subquery)`` as a nested loop join that broadcasts the whole subquery.
This module uses equi-joins instead, between a lookup side (``wanted``) and a reference side
(``held``). A key's *null mask* is the set of its null columns. A reference key matches a lookup key
if and only if, with the lookup key's null mask applied, it equals the lookup key with zero or more
additional columns set to null. Each reference key therefore emits one *masked key* per possible
null mask, each lookup key emits one *probe* per superset of its null mask, and the two are joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from lobbycard.operators.joins import (
    lookup_join,
    pack_key,
    find_shared_keys,
    unpack_key,
)
from lobbycard.operators.measured import DENSE_CODEC, Measured, stash
from lobbycard.operators.rows import distinct_by_key, union_by_name
from lobbycard.operators.sieve import prefilter_by_keys
from lobbycard.session import using_settings

# Avoids reshuffling a join input that is already partitioned by a subset of the join keys.
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class _NullMasks:
    """Expression builder for a key's null masks, encoded as one bit per nullable column."""

    def __init__(self, keys: Sequence[str], nullable: Sequence[str]):
        self._keys = list(keys)
        self._bits = {column: 1 << index for index, column in enumerate(nullable)}
        self._every = sequence(lit(0), lit(self.sets - 1))
        terms = [
            f"IF(`{column}` IS NULL, {bit}, 0)" for column, bit in self._bits.items()
        ]
        self.own = expr(" + ".join(["0", *terms]))

    @property
    def sets(self) -> int:
        return 1 << len(self._bits)

    def mark(self, lookup_mask: Column, applied_mask: Column) -> Column:
        """Build a key struct with ``applied_mask`` columns nulled, tagged with ``lookup_mask``."""
        columns = [
            when(applied_mask.bitwiseAND(self._bits.get(key, 0)) == 0, col(key)).alias(
                key
            )
            for key in self._keys
        ]
        return struct(lookup_mask.alias("_gaps"), *columns).alias("_mark")

    def blankings(self, df: DataFrame) -> DataFrame:
        """Explode each key into one row per non-zero null mask, stored in ``_blanked``."""
        keys = df.select(*self._keys, explode(self._every).alias("_blanked"))
        return keys.filter(col("_blanked") > 0)

    def probes(self, wanted: DataFrame) -> DataFrame:
        """Pair each lookup key with every masked key (``_mark``) that matches it through a null."""
        applied_mask = col("_blanked")
        supersets = self.blankings(wanted).filter(
            applied_mask.bitwiseAND(self.own) == self.own
        )
        return supersets.select(
            *self._keys, applied_mask, self.mark(self.own, applied_mask)
        )


def _prune_null_masks(
    df: DataFrame, masked_keys: Measured, mask_expr: Column
) -> DataFrame:
    """Drop rows whose mask cannot match any of ``masked_keys``, if the join needs a shuffle."""
    if masked_keys.broadcastable:
        return df
    used_masks = (
        masked_keys.frame.select("_mark.*")
        .select(mask_expr.alias("_blanked"))
        .distinct()
    )
    return df.join(broadcast(used_masks), "_blanked", "semi")


def find_wildcard_matches(
    wanted: Measured, held: DataFrame, keys: Sequence[str], nullable: Sequence[str]
) -> DataFrame:
    """Return the ``wanted`` keys that match a ``held`` key where either key contains a null.

    Only the key columns listed in ``nullable`` may contain nulls. The result may have duplicates.
    Matches between two keys without nulls are left to a regular equi-join.
    """
    masks = _NullMasks(keys, nullable)
    null_key_probes = wanted.derive(
        masks.probes(wanted.frame.filter(masks.own > 0)).select("_mark"),
        growth=masks.sets // 2,
    )
    exploded_keys = _prune_null_masks(
        masks.blankings(held), null_key_probes, col("_gaps")
    )
    masked_keys = exploded_keys.select(masks.mark(col("_blanked"), col("_blanked")))
    null_key_matches = find_shared_keys(masked_keys, null_key_probes, ["_mark"])
    reference_null_keys = (
        held.filter(masks.own > 0).select(masks.mark(lit(0), lit(0))).distinct()
    )
    candidates = stash(null_key_matches.unionByName(reference_null_keys))
    probes = _prune_null_masks(masks.probes(wanted.frame), candidates, masks.own)
    return lookup_join(probes, candidates, ["_mark"], "semi").select(*keys)


def _full_join_masked_keys(
    masked_keys: DataFrame, probes: DataFrame, bundle: Sequence[str]
) -> DataFrame:
    """Deduplicate the masked keys and full outer join the probes, shuffling each side once."""
    partition_columns = [f"_mark.`{name}`" for name in bundle]
    # Any number of masked keys may share a null, so hash those on the whole key to avoid skew.
    all_non_null = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in partition_columns)
    )
    partition_hash = when(all_non_null, F.hash(*partition_columns)).otherwise(
        F.hash("_mark")
    )
    reference = masked_keys.withColumn("_lane", partition_hash).withColumnRenamed(
        "_mark", "_held"
    )
    join_condition = (col("_lane") == partition_hash) & (col("_held") == col("_mark"))
    joined = distinct_by_key(reference, ["_lane"]).join(probes, join_condition, "full")
    return joined.withColumn("_mark", coalesce("_mark", "_held")).drop("_lane", "_held")


def match_keys(
    wanted: Measured,
    held: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str],
    notable: Column,
    bundle: Sequence[str] = (),
) -> tuple[Measured, Measured]:
    """Match ``wanted``, which must have one row per key, against ``held`` in a single scan.

    Returns the unmatched ``wanted`` rows, and the distinct pairs with equal non-null keys that
    satisfy ``notable``. Pairs include the non-key columns of both sides, whose names must differ.
    ``held`` is deduplicated before its shuffle, so duplicate rows do not create a hot key.

    Rows with the same values in the ``bundle`` key columns are co-located, so those values compress
    well in the shuffle and in files. Each such group of rows must be small.
    """
    masks = _NullMasks(keys, nullable)
    applied_mask = col("_blanked")
    lookup_columns, reference_columns = (
        df.drop(*keys).columns for df in (wanted.frame, held)
    )
    used_masks = {
        0,
        *(row[0] for row in wanted.frame.select(masks.own).distinct().collect()),
    }
    is_exact = (applied_mask == 0) & (masks.own == 0)
    masked_keys = held.withColumn("_blanked", explode(lit(sorted(used_masks)))).select(
        masks.mark(applied_mask, applied_mask),
        is_exact.alias("_exact"),
        *(when(is_exact, col(name)).alias(name) for name in reference_columns),
    )
    base_probes = wanted.frame.select(
        masks.mark(masks.own, masks.own), *lookup_columns, lit(True).alias("_own")
    )
    extra_probes = masks.probes(wanted.frame.filter(masks.own > 0)).filter(
        applied_mask != masks.own
    )
    extra_probes = extra_probes.select("_mark", lit(False).alias("_own")).distinct()
    probes = Measured(
        union_by_name(base_probes, extra_probes), wanted.size * max(masks.sets // 2, 1)
    )

    # Keep all reference keys with a null, so that non-null lookup keys need only one probe here.
    reference_has_null = expr("_mark._gaps = 0 AND NOT _exact")
    if len(used_masks) > 1 and not probes.broadcastable:
        # Non-null keys can saturate a prefilter, so use a separate one for lookup keys with nulls.
        lookup_has_null = expr("_mark._gaps > 0")
        masked_keys = prefilter_by_keys(
            masked_keys,
            probes.reshape(probes.frame.filter(lookup_has_null)),
            ["_mark"],
            ~lookup_has_null,
        )
    joined = _full_join_masked_keys(
        prefilter_by_keys(masked_keys, probes, ["_mark"], reference_has_null),
        probes.frame,
        bundle or keys,
    )
    is_unmatched = expr("_exact IS NULL AND _own")
    is_wildcard = expr("NOT _exact AND NOT _own") | reference_has_null
    is_relevant = is_unmatched | is_wildcard | (expr("_exact AND _own") & notable)
    with using_settings(held.sparkSession, _COPARTITION_CONF):
        results = stash(joined.filter(is_relevant), DENSE_CODEC)

    candidates = (
        results.frame.filter(is_unmatched)
        .select("_mark.*", *lookup_columns)
        .drop("_gaps")
    )
    wildcard_keys = results.derive(results.frame.filter(is_wildcard).select("_mark"))
    wildcard_matches = lookup_join(
        masks.probes(candidates), wildcard_keys, ["_mark"], "semi", sieved=True
    ).select(*keys)
    matched_keys = results.derive(pack_key(wildcard_matches.distinct(), keys))
    unmatched = lookup_join(
        pack_key(candidates, keys), matched_keys, ["_key"], "anti", sieved=True
    )
    matched_pairs = (
        results.frame.filter("_exact")
        .select("_mark.*", *lookup_columns, *reference_columns)
        .drop("_gaps")
    )
    return results.reshape(unpack_key(unmatched)), results.reshape(matched_pairs)


def null_aware_anti_join(
    df: DataFrame,
    held: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate ``df WHERE (keys) NOT IN (SELECT keys FROM held)``, preserving duplicates.

    A row is kept only if it differs from every ``held`` key in some column where both values are
    non-null. Listing the ``nullable`` key columns skips null handling for the others.
    """
    lookup_keys = stash(df.select(*keys).distinct())
    nullable = keys if nullable is None else nullable
    unmatched, _ = match_keys(
        lookup_keys, held.select(*keys), keys, nullable, lit(False)
    )
    unmatched_keys = lookup_keys.derive(pack_key(unmatched.frame, keys))
    return unpack_key(
        lookup_join(pack_key(df, keys), unmatched_keys, ["_key"], "semi")
    ).select(df.columns)
