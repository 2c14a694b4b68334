"""Exact Jaccard similarity self-join of materialised sets, using prefix filtering with skipping.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", 2017. Two sets are
linked if their similarity meets the threshold.

1. Shingles are ordered rarest first; linked sets share one within a short prefix of that order.
2. Sets with the same signature are bucketed into families of bounded size.
3. Posting lists are split into blocks by set size and sorted by position. A probe skips whole
   blocks, and the tail of the others, where too few shingles remain. This yields candidate pairs
   of families.
4. ``set_relations`` verifies each pair of families incrementally. It returns link counts and a
   spanning forest, so the pairs within a large near-duplicate group are never materialised.

Counting the links within such a group requires comparing all pairs of its families. When only the
components are needed, the group is first connected through one hub family. It then gets a cluster
id (``crowd``), and candidate pairs within that cluster are skipped.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from lobbycard.llm.frames import count_at_most, stash_without_broadcast
from lobbycard.llm.set_relations import answer_family_pairs
from lobbycard.operators.graphs import connected_components
from lobbycard.operators.joins import fan_out_join, lookup_join
from lobbycard.operators.measured import WriteResult, stash
from lobbycard.operators.rows import union_by_name

# Approximate family size in shingles, including a fixed overhead per member.
SHINGLES_PER_FAMILY = 1 << 18
_MEMBER_OVERHEAD = 128
_BLOCK_ENTRIES = 4096
# Once this many families share a signature, connecting them first is cheaper than pairing them all.
_CROWD_FAMILIES = 16


def ceil_fraction(fraction: Fraction, count: str) -> Column:
    """Return the ceiling of ``fraction`` times the SQL expression ``count``."""
    numerator, denominator = fraction.as_integer_ratio()
    return expr(f"({numerator}L * ({count}) + {denominator - 1}) div {denominator}")


def _compute_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the ``prefix`` and signature (``look``) of each set that could meet the threshold.

    The prefix excludes shingles unique to the set, which are counted in ``own``. The signature is a
    MinHash of the set's more frequent shingles, so near-duplicates usually share it.
    """
    set_shingles = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS id"
    )
    shared_shingles = stash_without_broadcast(
        set_shingles.groupBy("id").count().filter("count > 1")
    )
    rarest_first = sort_array(collect_list(struct("count", "id"))).alias("ranked")
    ranked = (
        lookup_join(set_shingles, shared_shingles, ["id"])
        .groupBy("node", "size")
        .agg(rarest_first)
    )
    ranked = ranked.withColumn(
        "length", size("ranked") - ceil_fraction(threshold, "size") + 1
    )
    frequent_ids_expr = (
        "filter(ranked, it -> 2 * it.count >= ranked[size(ranked) div 2].count).id"
    )
    return ranked.filter("length > 0").selectExpr(
        "node",
        "size",
        "size - size(ranked) AS own",
        "slice(ranked.id, 1, length) AS prefix",
        f"xxhash64(slice(sort_array({frequent_ids_expr}), 1, 2)) AS look",
    )


def _total_load() -> Column:
    return F.sum(col("size") + _MEMBER_OVERHEAD).alias("load")


def _assign_families(prefixes: DataFrame, family_shingles: int) -> WriteResult:
    """Add a ``family`` key that sorts low loads first, and its signature's first family as ``hub``.

    The assignment affects performance, not the result. All sets in a family share one ``crowd``.
    """
    prefixes = prefixes.withColumn("look", xxhash64("look", "crowd"))
    with_load = lookup_join(
        prefixes, stash(prefixes.groupBy("look").agg(_total_load())), ["look"]
    )
    num_buckets = ceil(col("load") / family_shingles)
    load_class = ceil(log2("load"))

    def build_family_key(bucket: Column) -> Column:
        return shiftleft(load_class, 56) + shiftrightunsigned(
            xxhash64("look", bucket), 8
        )

    keys = {
        "family": build_family_key(pmod(xxhash64("node"), num_buckets)),
        "hub": build_family_key(expr("0L")),
    }
    return stash(with_load.withColumns(keys), most_parts=zeroifnull(F.max(num_buckets)))


def _find_candidate_family_pairs(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate family pairs (light, heavy), excluding pairs within the same ``crowd``."""
    postings = placed.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
    position = F.min(col("own") + col("place")).alias("position")
    entries = stash(
        postings.groupBy("shingle", "size", "family", "crowd").agg(position)
    ).frame
    posting_stats = entries.groupBy("shingle").agg(
        ceil(F.count("*") / _BLOCK_ENTRIES).alias("shards"),
        (F.min("family") < F.max("family")).alias("mixed"),
    )
    probes = stash(
        lookup_join(
            entries, stash_without_broadcast(posting_stats.filter("mixed")), ["shingle"]
        )
    ).frame

    # Linked sets overlap by at least this fraction of their summed sizes. A probe only considers
    # sets up to its own size.
    overlap_ratio = threshold / (1 + threshold)
    indexed = probes.filter(
        col("size") - col("position") >= ceil_fraction(overlap_ratio, "2 * size")
    )
    shard = pmod(xxhash64("family"), "shards").alias("shard")
    sorted_entries = sort_array(collect_list(struct("position", "family")))
    block_keys = col("size").alias("block_size"), col("crowd").alias("block_crowd")
    blocks = indexed.groupBy("shingle", *block_keys, shard).agg(
        sorted_entries["position"].alias("positions"),
        sorted_entries["family"].alias("families"),
    )

    min_overlap = ceil_fraction(overlap_ratio, "size + block_size")
    max_position = col("block_size") - min_overlap
    matched_blocks = fan_out_join(
        probes, stash_without_broadcast(blocks), ["shingle"]
    ).filter(
        (col("block_size") <= col("size"))
        & (col("position") <= col("size") - min_overlap)
        & (col("positions")[0] <= max_position)
        & expr("crowd IS NULL OR NOT crowd <=> block_crowd")
    )
    eligible_families = F.slice(
        "families", 1, count_at_most(col("positions"), max_position, 2**20)
    )
    candidates = matched_blocks.select(
        "family", explode(eligible_families).alias("other")
    ).filter("family != other")
    pairs = candidates.selectExpr(
        "least(family, other) AS light", "greatest(family, other) AS heavy"
    )
    return pairs.distinct()


def _answers(
    sets: DataFrame, placed: DataFrame, pairs: WriteResult, threshold: Fraction
) -> DataFrame:
    """Return (node, links, other) rows for the links within each family and each candidate pair.

    The rows contain counts of linked documents and the spanning edges of those links.
    """
    members = collect_list(struct("node", "weight", "shingles")).alias("members")
    grouped = placed.select("node", "family").join(sets, "node").groupBy("family")
    families = stash(grouped.agg(members)).frame

    paired_keys = pairs.derive(
        pairs.frame.selectExpr("explode(array(*)) AS family").distinct(), growth=2
    )
    paired_families = stash_without_broadcast(
        lookup_join(families, paired_keys, ["family"], "semi")
    )
    pair_members = pairs.frame
    for side, role in (("light", "probing"), ("heavy", "indexed")):
        member_lookup = paired_families.reshape(paired_families.frame.toDF(side, role))
        pair_members = lookup_join(
            pair_members, member_lookup, [side], keys_like=pairs.frame
        )
    self_pairs = families.filter("size(members) > 1").selectExpr("members AS indexed")
    link_results = union_by_name(
        pair_members.select("probing", "indexed"), self_pairs
    ).mapInArrow(
        partial(answer_family_pairs, threshold), "node long, links long, other long"
    )
    return stash(link_results).frame


def find_link_components(link_results: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` linked by ``join_similar_sets``."""
    return connected_components(
        link_results.dropna().selectExpr("node AS a", "other AS b")
    )


def join_similar_sets(
    sets: DataFrame, threshold: Fraction, family_shingles: int, count: bool
) -> DataFrame:
    """Self-join materialised sets (node, weight, sorted shingles), returning (node, links, other).

    The edges (node, other) span all links. If ``count`` is true, a node's ``links`` sum to the
    total weight of the sets it is linked to.
    """
    prefixes = stash(_compute_prefixes(sets, threshold)).frame
    assignments = _assign_families(
        prefixes.withColumn("crowd", lit(None).cast("long")), family_shingles
    )
    placed, hub_results = assignments.frame, []
    if not count and assignments.metrics["most_parts"] >= _CROWD_FAMILIES:
        hub_pairs = placed.filter("family != hub").selectExpr(
            "family AS light", "hub AS heavy"
        )
        pairs = union_by_name(
            hub_pairs.distinct(),
            _find_candidate_family_pairs(placed.filter("family = hub"), threshold),
        )
        hub_results.append(_answers(sets, placed, stash(pairs), threshold))
        with_components = stash(
            prefixes.join(find_link_components(*hub_results), "node", "left")
        ).frame
        large_components = (
            with_components.groupBy("component")
            .agg(_total_load())
            .filter(col("load") > family_shingles)
        )
        clusters = stash(large_components.selectExpr("component", "component AS crowd"))
        with_clusters = lookup_join(with_components, clusters, ["component"], "left")
        placed = _assign_families(with_clusters, family_shingles).frame
    return union_by_name(
        _answers(
            sets,
            placed,
            stash(_find_candidate_family_pairs(placed, threshold)),
            threshold,
        ),
        *hub_results,
    )
