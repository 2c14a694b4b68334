"""Merge planning: compute a table's inserts and updates before rewriting any rows.

Changed rows carry a flag for each change type. Rows are never deleted. A value counts as changed
only if the old and new values are both non-null and unequal, so a null on either side never
triggers an update.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import Measured, stash
from lobbycard.operators.places import ROW_LOCATION
from lobbycard.operators.rows import distinct_by_key, greatest_per_key
from lobbycard.operators.sieve import add_prefilter_flag, prefilter_by_keys
from lobbycard.operators.wildcards import match_keys, null_aware_anti_join
from lobbycard.session import run_concurrently

INSERTED = "inserted"
OVERWRITTEN = "overwritten"
CORRECTED = "corrected"
CHANGE_FLAGS = (INSERTED, OVERWRITTEN, CORRECTED)


@dataclass(frozen=True)
class MergeRules:
    """Column roles for a merge.

    ``key`` identifies a row, and ``nullable`` lists the key columns that may be null. A row is
    overwritten with the batch's ``values`` and ``version`` when the versions differ. ``attribute``
    depends only on ``owner``, a key column, so it is corrected on all rows with that owner.
    ``bundle`` optionally lists key columns that form small groups of rows with mostly equal values.
    It does not affect results, but co-locating those rows reduces shuffle and file sizes.
    """

    key: tuple[str, ...]
    nullable: tuple[str, ...]
    version: str
    values: tuple[str, ...]
    owner: str
    attribute: str
    bundle: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The columns replaced by an overwrite, in the order used to rank rows within a key."""
        return (self.version, *self.values)


@dataclass(frozen=True)
class Update:
    """Pending values, indexed by ``key`` and the location of the target rows to update."""

    offers: Measured
    key: Sequence[str]
    take: Callable[[DataFrame], DataFrame]

    def apply(self, placed: DataFrame) -> DataFrame:
        """Update and flag target rows. Joining on row location avoids skew without salting."""
        changes = (
            broadcast(self.offers.frame)
            if self.offers.broadcastable
            else self.offers.frame
        )
        return self.take(placed.join(changes, [ROW_LOCATION, *self.key], "left"))


def differs(old: Column, new: Column) -> Column:
    """Return whether two values are both non-null and unequal."""
    return coalesce(old != new, lit(False))


def stamp_changed_rows(df: DataFrame, date_col: str, change_date: date) -> DataFrame:
    """Set ``date_col`` to ``change_date`` on rows flagged as changed, leaving other rows as is."""
    is_changed = reduce(or_, (col(flag) for flag in CHANGE_FLAGS if flag in df.columns))
    return df.withColumn(
        date_col, when(is_changed, lit(change_date)).otherwise(col(date_col))
    )


def deduplicate_batch(
    df: DataFrame, rules: MergeRules, *group_cols: str, **aggregates: Column
) -> DataFrame:
    """Keep the greatest row and maximum attribute per key, which makes the merge repeatable.

    Deduplicating subsets and then their union gives the same result as deduplicating all rows at
    once. Rows that differ in ``group_cols``, such as a batch number, are deduplicated separately.
    """
    aggregates = {rules.attribute: F.max(rules.attribute), **aggregates}
    return greatest_per_key(df, (*group_cols, *rules.key), rules.order, **aggregates)


def get_latest_attributes(
    df: DataFrame, owner: str, attribute: str, *aggregates: Column
) -> DataFrame:
    """Return each owner's maximum attribute (null if it has none) and any ``aggregates``."""
    return df.groupBy(owner).agg(F.max(attribute).alias(attribute), *aggregates)


def find_new_rows(target: DataFrame, source: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the source rows to insert because their key cannot match any target key.

    Source rows are not compared with each other.
    """
    return null_aware_anti_join(source, target, rules.key, rules.nullable).withColumn(
        INSERTED, lit(True)
    )


def propagate_attributes(
    target: DataFrame, attributes: Measured, owner: str, attribute: str
) -> DataFrame:
    """Correct the attribute on all rows whose owner is in ``attributes`` (one row per owner)."""
    paired = lookup_join(
        target,
        _prepare_attribute_updates(attributes, owner, attribute),
        [owner],
        "left",
    )
    return _apply_attribute(paired, attribute, lit(False)).select(
        *target.columns, CORRECTED
    )


def upsert_attributes(
    target: DataFrame, attributes: Measured, owner: str, attribute: str
) -> DataFrame:
    """Update rows as ``propagate_attributes`` does, and insert a row for each new owner."""
    existing = target.withColumn("_stored", lit(True))
    paired = lookup_join(
        existing,
        _prepare_attribute_updates(attributes, owner, attribute),
        [owner],
        "full",
    )
    paired = paired.withColumn(INSERTED, col("_stored").isNull())
    upserted = _apply_attribute(paired, attribute, col(INSERTED))
    return upserted.select(*target.columns, INSERTED, CORRECTED)


def overwrite_on_version_change(
    target: DataFrame, batch: Measured, rules: MergeRules
) -> DataFrame:
    """Overwrite rows whose key has a different version, newer or older, in a deduplicated batch."""
    paired = lookup_join(target, _prepare_incoming(batch, rules), rules.key, "left")
    return _apply_version(paired, rules).select(*target.columns, OVERWRITTEN)


def find_corrections(
    placed: DataFrame, attributes: Measured, owner: str, attribute: str
) -> Update:
    """Compute the changes ``propagate_attributes`` would make, in one scan of two columns."""
    attribute_updates = _prepare_attribute_updates(attributes, owner, attribute)
    changes = _find_mismatches(
        placed, attribute_updates, [owner], attribute, col("_offered")
    )
    return Update(
        changes, [owner], lambda paired: _apply_attribute(paired, attribute, lit(False))
    )


def find_overwrites(placed: DataFrame, batch: Measured, rules: MergeRules) -> Update:
    """Compute what ``overwrite_on_version_change`` would change, in one scan of key and version."""
    new_version = col("_incoming")[rules.version]
    changes = _find_mismatches(
        placed, _prepare_incoming(batch, rules), rules.key, rules.version, new_version
    )
    return Update(changes, rules.key, partial(_apply_version, rules=rules))


def plan_merge(
    placed: DataFrame, batch: Measured, rules: MergeRules
) -> tuple[DataFrame, list[Update]]:
    """Return the inserts and the updates (overwrites and corrections) for a deduplicated batch.

    One scan of the key and version columns finds the inserts and overwrites, and one scan of the
    owner and attribute columns finds the corrections. Full target rows are never read or shuffled.
    """
    attributes = _get_batch_attributes(batch, rules)
    incoming = _prepare_incoming(batch, rules, rules.attribute)
    existing = placed.select(*rules.key, rules.version, ROW_LOCATION)
    version_changed = differs(col(rules.version), col("_incoming")[rules.version])
    (unmatched, matched), corrections = run_concurrently(
        placed.sparkSession,
        partial(
            match_keys,
            incoming,
            existing,
            rules.key,
            rules.nullable,
            version_changed,
            rules.bundle,
        ),
        partial(find_corrections, placed, attributes, rules.owner, rules.attribute),
    )
    changes = matched.derive(
        matched.frame.drop(rules.version, rules.attribute).distinct()
    )
    overwrites = Update(changes, rules.key, partial(_apply_version, rules=rules))
    new_rows = unmatched.frame.select(*rules.key, "_incoming.*", rules.attribute)
    return _prepare_inserts(new_rows, attributes, rules), [overwrites, corrections]


def flag_affected_rows(
    placed: DataFrame, updates: Sequence[Update], flag_col: str
) -> DataFrame:
    """Flag every target row the updates change, without a shuffle and with few false positives."""
    df = placed.withColumn(flag_col, lit(False))
    for update in updates:
        flagged = add_prefilter_flag(
            df, update.offers, [ROW_LOCATION, *update.key], "_near"
        )
        df = flagged.withColumn(flag_col, col(flag_col) | col("_near")).drop("_near")
    return df


def apply_updates(placed: DataFrame, updates: Sequence[Update]) -> DataFrame:
    """Apply the updates to the target rows, keeping the original values in ``previous``."""
    df = placed.withColumn("previous", struct(*placed.drop(ROW_LOCATION).columns))
    return reduce(lambda acc, update: update.apply(acc), updates, df)


def merge_into_empty(batch: Measured, rules: MergeRules) -> DataFrame:
    """Return the inserts for a target known to be empty, skipping the join on the merge key."""
    return _prepare_inserts(batch.frame, _get_batch_attributes(batch, rules), rules)


def with_due_batch(
    target: DataFrame, batches: Measured, rules: MergeRules, order_col: str
) -> DataFrame:
    """Add ``due``, the first batch by ``order_col`` that could affect each target row.

    A batch qualifies if it contains the row's key, or contains its owner while any batch has a
    conflicting attribute for that owner. ``due`` is null for rows that no merge order can change.
    """
    owner = rules.owner
    attribute = col(rules.attribute)
    first_batch_by_key = batches.frame.groupBy(*rules.key).agg(
        F.min(order_col).alias("_by_key")
    )
    owner_stats = batches.frame.groupBy(owner).agg(
        F.min(attribute).alias("_least"),
        F.max(attribute).alias("_greatest"),
        F.min(order_col).alias("_by_owner"),
    )
    paired = lookup_join(target, batches.derive(first_batch_by_key), rules.key, "left")
    paired = lookup_join(
        paired, batches.derive(owner_stats), [owner], "left", keys_like=target
    )
    has_conflict = differs(attribute, col("_least")) | differs(
        attribute, col("_greatest")
    )
    due_batch = least("_by_key", when(has_conflict, col("_by_owner")))
    return paired.select(*target.columns, due_batch.alias("due"))


def _prepare_incoming(batch: Measured, rules: MergeRules, *extra_cols: str) -> Measured:
    incoming = struct(*rules.order).alias("_incoming")
    return batch.reshape(batch.frame.select(*rules.key, incoming, *extra_cols))


def _get_batch_attributes(batch: Measured, rules: MergeRules) -> Measured:
    """Return each owner's latest attribute.

    ``_mixed`` flags owners that also have rows with a different or null value.
    """
    value = col(rules.attribute)
    is_mixed = (F.min(value) != F.max(value)) | (
        bool_or(value.isNull()) & F.max(value).isNotNull()
    )
    owner_attributes = get_latest_attributes(
        batch.frame, rules.owner, rules.attribute, is_mixed.alias("_mixed")
    )
    return batch.derive(owner_attributes)


def _prepare_attribute_updates(
    attributes: Measured, owner: str, attribute: str
) -> Measured:
    return attributes.reshape(
        attributes.frame.select(owner, col(attribute).alias("_offered"))
    )


def _prepare_inserts(
    new_rows: DataFrame, attributes: Measured, rules: MergeRules
) -> DataFrame:
    """Flag new rows as inserted and set their owner's latest attribute, which most already have."""
    mixed_owners = attributes.derive(attributes.frame.filter("_mixed"))
    attribute_updates = _prepare_attribute_updates(
        mixed_owners, rules.owner, rules.attribute
    )
    paired = lookup_join(
        new_rows, attribute_updates, [rules.owner], "left", sieved=True
    )
    flags = {flag: lit(flag == INSERTED) for flag in CHANGE_FLAGS}
    latest_value = coalesce("_offered", rules.attribute)
    return paired.withColumns({rules.attribute: latest_value, **flags}).drop("_offered")


def _find_mismatches(
    placed: DataFrame,
    source: Measured,
    keys: Sequence[str],
    value_col: str,
    new_value: Column,
) -> Measured:
    """Return source rows, once per target location that has their key with a different value.

    Only hashes of the target keys are shuffled. A hash collision can add a spurious change, but it
    is never applied because ``Update.apply`` joins on the actual keys.
    """
    key_hash = xxhash64(*(col(key).cast(placed.schema[key].dataType) for key in keys))
    candidates = prefilter_by_keys(
        placed.select(ROW_LOCATION, *keys, value_col).dropna(), source, keys
    )
    existing = distinct_by_key(
        candidates.select(key_hash.alias("_hash"), ROW_LOCATION, value_col), ["_hash"]
    )
    paired = existing.join(source.frame.withColumn("_hash", key_hash), "_hash")
    return stash(
        paired.filter(col(value_col) != new_value).drop("_hash", value_col).distinct()
    )


def _apply_attribute(paired: DataFrame, attribute: str, is_new: Column) -> DataFrame:
    is_corrected = differs(col(attribute), col("_offered")) & ~is_new
    value = coalesce(when(is_corrected | is_new, col("_offered")), attribute)
    return paired.withColumns({CORRECTED: is_corrected, attribute: value})


def _apply_version(paired: DataFrame, rules: MergeRules) -> DataFrame:
    incoming = col("_incoming")
    is_overwritten = differs(col(rules.version), incoming[rules.version])
    for column in rules.nullable:
        is_overwritten &= col(column).isNotNull()
    # Use a single projection so every column is evaluated against the pre-update version.
    values = {
        name: when(is_overwritten, incoming[name]).otherwise(col(name))
        for name in rules.order
    }
    return paired.withColumns({OVERWRITTEN: is_overwritten, **values})
