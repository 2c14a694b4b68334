"""Near-duplicate detection using connected components of an exact Jaccard join on word shingles.

A first pass prunes documents with too many unshared shingles to have any link, and merges documents
with identical sets into one node. ``set_join`` then links the remaining nodes. Shingles are compared
by 64-bit hash, and candidates are never capped or sampled.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from lobbycard.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_run_ids,
    concat_ranges,
    mark_run_starts,
    to_struct_array,
)
from lobbycard.llm.frames import (
    select_id_and_text,
    filter_kept_rows,
    row_key,
    materialize_result,
    map_slabs_to_column,
    map_slabs_to_rows,
)
from lobbycard.llm.set_join import (
    SHINGLES_PER_FAMILY,
    ceil_fraction,
    find_link_components,
    join_similar_sets,
)
from lobbycard.llm.words import WordIndex
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import WriteResult, stash


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = WordIndex(texts, lower_ascii=True)
    counts = np.maximum(words.window_counts(width), words.counts > 0)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    hashes = words.hashes(concat_ranges(words.bounds[:-1], counts), widths)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_indices = np.flatnonzero(
        mark_run_starts(hashes) | mark_run_starts(lengths_to_run_ids(counts))
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _summarise_sets(width: int, texts: pa.Array) -> pa.StructArray:
    shingles, offsets = _compute_shingle_sets(texts, width)
    shingle_sets = np.split(shingles, offsets[1:-1])
    digests = [
        blake2b(shingle_set, digest_size=16).digest() for shingle_set in shingle_sets
    ]
    return to_struct_array(size=np.diff(offsets), set_id=pa.array(digests, pa.binary()))


def _sample_shingles(width: int, share: float, ids: pa.Array, texts: pa.Array) -> dict:
    shingles, offsets = _compute_shingle_sets(texts, width)
    is_sampled = (shingles & 0xFFFF) < share * 0x10000
    return {
        "doc_id": ids.take(lengths_to_run_ids(np.diff(offsets))[is_sampled]),
        "shingle": shingles[is_sampled],
    }


def _find_isolated_docs(
    docs: DataFrame, summaries: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of documents that provably have too many unshared shingles to be linked.

    Document frequencies are counted exactly, across all documents, for a fixed subset of hash values.
    This gives a lower bound on each document's unshared shingles, so pruning never loses a link.
    """
    sampler = partial(_sample_shingles, width, float(2 * (1 - threshold)))
    by_shingle = map_slabs_to_rows(docs, sampler, "doc_id long, shingle long").groupBy(
        "shingle"
    )
    unshared_df = by_shingle.agg(
        count("*").alias("n"), F.max("doc_id").alias("doc_id")
    ).filter("n = 1")
    sizes_df = summaries.groupBy("row_key.doc_id").agg(
        count("*").alias("n"), F.max("size").alias("size")
    )
    counts_df = sizes_df.filter("n = 1").join(
        unshared_df.groupBy("doc_id").count(), "doc_id"
    )
    below_min_overlap = col("size") - col("count") < ceil_fraction(threshold, "size")
    return counts_df.filter(below_min_overlap).select("doc_id")


def _summarise_docs(docs: DataFrame, width: int) -> DataFrame:
    """Compute each row's shingle set ``size``, ``set_id`` and ``rank`` (ordered by id, nulls last)."""
    summary = map_slabs_to_column(
        partial(_summarise_sets, width), "size long, set_id binary", "text"
    )
    summaries = docs.select(row_key(), summary.alias("set")).select("row_key", "set.*")
    indexed_df = stash(summaries.withColumn("row", monotonically_increasing_id())).frame
    return indexed_df.selectExpr(
        "*", "struct(row_key.doc_id IS NULL AS unnamed, row_key, row) AS rank"
    )


def _build_nodes(summaries: DataFrame, isolated_docs: WriteResult) -> WriteResult:
    """Build a ``node`` per distinct candidate set, with its ``first`` row and row count (``weight``)."""
    non_empty_df = summaries.filter("size > 0").select("*", "row_key.doc_id")
    by_set = lookup_join(non_empty_df, isolated_docs, ["doc_id"], "anti").groupBy(
        "set_id"
    )
    nodes = by_set.agg(F.min("rank").alias("first"), count("*").alias("weight"))
    return stash(nodes.withColumn("node", monotonically_increasing_id()))


def _get_node_shingles(
    docs: DataFrame, summaries: DataFrame, nodes: WriteResult, width: int
) -> DataFrame:
    """Compute each node's shingles from the text of its first row."""
    node_keys = nodes.reshape(nodes.frame.select("first.row_key", "node", "weight"))
    texts = lookup_join(
        docs.select(row_key(), "text"), node_keys, ["row_key"], keys_like=summaries
    ).distinct()
    hashes = map_slabs_to_column(
        lambda slab: to_list_array(*_compute_shingle_sets(slab, width)),
        "array<long>",
        "text",
    )
    return stash(texts.select("node", "weight", hashes.alias("shingles"))).frame


def _map_components_to_rows(
    summaries: DataFrame, nodes: WriteResult, join_results: DataFrame
) -> DataFrame:
    """Join each node's link count and its component's representative row back to the input rows."""
    link_counts = join_results.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = nodes.frame.join(
        find_link_components(join_results), "node", "left"
    ).join(link_counts, "node", "left")
    linked_df = stash(
        linked_df.withColumn("component", coalesce("component", "node"))
    ).frame
    representatives = stash(
        linked_df.groupBy("component").agg(F.min("first").alias("head"))
    )
    by_set = lookup_join(linked_df, representatives, ["component"]).selectExpr(
        "set_id", "head", "coalesce(links, 0) + weight - 1 AS n_links"
    )
    return lookup_join(summaries, stash(by_set), ["set_id"], "left").selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "coalesce(head, rank).row_key.doc_id AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(head, rank).row = row AS kept",
        "row_key",
    )


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    family_shingles: int = SHINGLES_PER_FAMILY,
    count_links: bool = True,
) -> DataFrame:
    """Link documents (doc_id, text) whose shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle forms a single shingle. Returns one row per input row with ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the connected component), ``n_links`` (the number of directly
    linked rows, only if ``count_links`` is set), ``kept`` (true for exactly one row per component,
    which has the smallest id) and ``row_key``.

    Null texts and texts without words are never linked. Rows with null or duplicate ids are linked
    normally, and ``component_id`` is null only if no member has an id. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle at least one word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = select_id_and_text(docs)

    def compute_components() -> DataFrame:
        summaries = _summarise_docs(docs, shingle_words)
        nodes = _build_nodes(
            summaries,
            stash(_find_isolated_docs(docs, summaries, shingle_words, exact_threshold)),
        )
        sets = _get_node_shingles(docs, summaries, nodes, shingle_words)
        return _map_components_to_rows(
            summaries,
            nodes,
            join_similar_sets(sets, exact_threshold, family_shingles, count_links),
        )

    components = materialize_result(docs.sparkSession, compute_components).frame
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component found by ``find_jaccard_components``, preserving all columns."""
    return filter_kept_rows(
        docs, find_jaccard_components(docs, shingle_words, threshold, count_links=False)
    )
