"""Cross-document exact substring deduplication using fixed-size blocks as anchors.

Any repeat of ``window`` words contains one of the earlier document's non-overlapping blocks of half
that length. Only those blocks are indexed, and every n-gram of the block length probes the index.

Each match is then extended in both directions. A common passage can occur in thousands of
documents, so comparing all pairs would be quadratic. Instead, each window around a match is mapped
to the earliest document containing it, and windows with the same source and alignment are merged
into one seed. The seed's source excerpt is joined to the document, where a word-by-word comparison
finds the maximal exact repeats.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    struct,
    when,
)

from lobbycard.llm.arrays import (
    lengths_to_offsets,
    spans_to_mask,
    list_lengths,
    to_list_array,
    lengths_to_run_ids,
    concat_ranges,
    to_utf8_bytes,
    mark_run_starts,
    to_struct_array,
    find_true_runs,
)
from lobbycard.llm.frames import (
    select_id_and_text,
    row_key,
    materialize_result,
    map_slabs_to_column,
    map_slabs_to_rows,
    stash_without_broadcast,
    unnest_columns,
    nest_columns,
)
from lobbycard.llm.words import WORD_PATTERN, WordIndex
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import WriteResult, stash
from lobbycard.operators.rows import union_by_name

# Maximum number of 64-bit cells (64 MiB) in the Bloom filter that prefilters probes. A larger index
# is probed in several passes (waves), each with a filter for its hash partition. Beyond the pass
# limit the filters saturate: more probes reach the exact join, but still only one pass at a time.
FILTER_CELLS = 1 << 23
_BLOCKS_PER_CELL = 6
_MAX_PASSES = 8
_HASH_POSITION_SCHEMA = "hash long, doc_id long, at long"
_SPANS_TYPE = "array<struct<start: long, stop: long, source_id: long>>"


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _hash_blocks(length: int, texts: pa.Array) -> dict:
    words = WordIndex(texts)
    return {
        "hash": words.hashes(
            concat_ranges(words.bounds[:-1], words.counts // length, length), length
        )
    }


def _compute_bloom_bits(cells: int, hashes: np.ndarray | pa.Array) -> dict:
    """Return each hash's filter cell and three-bit mask. The lowest hash bits select the pass."""
    hashes = np.asarray(hashes)
    bits = 1 << (hashes >> 8 & 63) | 1 << (hashes >> 14 & 63) | 1 << (hashes >> 20 & 63)
    return {"cell": hashes >> 26 & (cells - 1), "bits": bits}


def _locate_hashes(
    words: WordIndex, ids: pa.Array, ngram_starts: np.ndarray, hashes: np.ndarray
) -> dict:
    row = np.searchsorted(words.bounds, ngram_starts, "right") - 1
    return {
        "hash": hashes,
        "doc_id": ids.take(row),
        "at": ngram_starts - words.bounds[row],
    }


def _probe_bloom_filter(
    length: int, wave: int, waves: int, bloom: Broadcast, ids, texts
) -> dict:
    words = WordIndex(texts)
    ngram_starts = concat_ranges(words.bounds[:-1], words.window_counts(length))
    hashes = words.hashes(ngram_starts, length)
    cell, bits = _compute_bloom_bits(len(bloom.value), hashes).values()
    candidates = np.flatnonzero(bloom.value.take(cell) & bits == bits)
    candidates = candidates[hashes[candidates] % waves == wave]
    return _locate_hashes(words, ids, ngram_starts[candidates], hashes[candidates])


def _find_block_matches(probes: DataFrame, length: int) -> DataFrame:
    """Return both sides (doc_id, at) of each match of a block to a later document's n-gram."""
    probes = stash(probes).frame
    doc_ranges = probes.groupBy("hash").agg(
        F.min(when(col("at") % length == 0, col("doc_id"))).alias("first_block"),
        F.max("doc_id").alias("last_run"),
    )
    matched_hashes = stash_without_broadcast(
        doc_ranges.filter("first_block < last_run").select("hash")
    )
    return lookup_join(probes, matched_hashes, ["hash"], "semi").select("doc_id", "at")


def _find_anchors(docs: DataFrame, length: int, max_cells: int) -> DataFrame:
    """Return the block match positions of each document that has any."""
    spark = docs.sparkSession
    index = stash(
        map_slabs_to_rows(
            docs.select("text"), partial(_hash_blocks, length), "hash long"
        )
    )
    required_cells = max(math.ceil(index.rows / _BLOCKS_PER_CELL), 1)
    waves = min(math.ceil(required_cells / max_cells), _MAX_PASSES)
    cells = 1 << (min(required_cells, max_cells) - 1).bit_length()
    matches = []
    for wave in range(waves):
        wave_hashes = index.frame.filter(pmod("hash", lit(waves)) == wave)
        bits = map_slabs_to_rows(
            wave_hashes, partial(_compute_bloom_bits, cells), "cell long, bits long"
        )
        cell_masks = bits.groupBy(col("cell").cast("int")).agg(bit_or("bits")).toArrow()
        bloom = np.zeros(cells, np.int64)
        bloom[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        bloom_broadcast = spark.sparkContext.broadcast(bloom)
        probes = map_slabs_to_rows(
            docs,
            partial(_probe_bloom_filter, length, wave, waves, bloom_broadcast),
            _HASH_POSITION_SCHEMA,
        )
        matches.append(
            materialize_result(
                spark, partial(_find_block_matches, probes, length)
            ).frame
        )
        bloom_broadcast.destroy()
    return (
        union_by_name(*matches)
        .groupBy("doc_id")
        .agg(collect_set("at").alias("anchors"))
    )


def _get_anchor_windows(
    window: int, ids: pa.Array, texts: pa.Array, anchors: pa.Array
) -> dict:
    """Return the windows that contain an anchor, deduplicated within each document."""
    words = WordIndex(texts)
    row = lengths_to_run_ids(list_lengths(anchors))
    positions = anchors.flatten().to_numpy()
    doc_offsets = words.bounds[row]
    window_counts = words.window_counts(window)[row]
    min_starts = positions - (window - _block_length(window))
    starts = doc_offsets + min_starts.clip(0, window_counts)
    stops = doc_offsets + (positions + 1).clip(0, window_counts)
    window_starts = np.flatnonzero(spans_to_mask(starts, stops, len(words.starts)))
    hashes = words.hashes(window_starts, window)
    row = np.searchsorted(words.bounds, window_starts, "right") - 1
    order = np.argsort(hashes, kind="stable")
    unique_idx = np.sort(
        order[mark_run_starts(hashes[order]) | mark_run_starts(row[order])]
    )
    return _locate_hashes(words, ids, window_starts[unique_idx], hashes[unique_idx])


def _find_seeds(touched: DataFrame, window: int) -> DataFrame:
    """Find candidate spans (doc_id, start, stop) aligned to a ``source_id`` at offset ``shift``."""
    windows = stash(
        map_slabs_to_rows(
            touched, partial(_get_anchor_windows, window), _HASH_POSITION_SCHEMA
        )
    ).frame
    first_occurrences = windows.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"),
        min_by("at", "doc_id").alias("source_at"),
        F.max("doc_id").alias("last_id"),
    )
    sources = stash_without_broadcast(
        first_occurrences.filter("source_id < last_id").drop("last_id")
    )
    duplicates = lookup_join(windows, sources, ["hash"]).filter("source_id < doc_id")
    by_alignment = duplicates.groupBy(
        "doc_id", "source_id", expr("source_at - at AS shift")
    )
    return by_alignment.agg(
        F.min("at").alias("start"), (F.max("at") + window).alias("stop")
    )


def _get_source_excerpts(touched: DataFrame, seeds: WriteResult) -> DataFrame:
    """Return each seed's source excerpt and aligned start position, grouped by document."""
    source_ids = seeds.reshape(seeds.frame.select("source_id").distinct())
    texts = lookup_join(
        touched.selectExpr("doc_id AS source_id", "text"),
        source_ids,
        ["source_id"],
        "semi",
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    source_words = stash_without_broadcast(texts.distinct().select("source_id", words))
    excerpt = expr(
        "array_join(slice(words, start + shift + 1, stop - start), ' ') AS excerpt"
    )
    seeds_by_doc = lookup_join(seeds.frame, source_words, ["source_id"]).groupBy(
        "doc_id"
    )
    return seeds_by_doc.agg(
        collect_set(struct("source_id", "start", excerpt)).alias("excerpts")
    )


def _extend_matches(window: int, texts: pa.Array, excerpts: pa.Array) -> pa.Array:
    """Return the maximal word spans covered by repeated windows in each text."""
    words, spans = WordIndex(texts), []
    for row, (seeds, window_count) in enumerate(
        zip(excerpts, words.window_counts(window))
    ):
        doc_words = words.data[
            words.text_bounds[row] : words.text_bounds[row + 1]
        ].split()
        is_repeated = np.zeros(window_count, bool)
        sources = np.zeros(window_count, np.int64)
        source_ids, starts, excerpt_texts = seeds.values.flatten()
        latest_first = sorted(
            zip(source_ids.tolist(), starts.tolist(), to_utf8_bytes(excerpt_texts))
        )[::-1]
        for source_id, start, excerpt in latest_first:
            source_words = excerpt.split()
            is_match = np.fromiter(
                map(
                    bytes.__eq__,
                    source_words,
                    doc_words[start : start + len(source_words)],
                ),
                bool,
            )
            for run_start, run_stop in zip(*find_true_runs(is_match)):
                full_windows = slice(
                    start + run_start, start + max(run_start, run_stop - window + 1)
                )
                is_repeated[full_windows], sources[full_windows] = True, source_id

        hashes = words.hashes(words.bounds[row] + np.arange(window_count), window)
        _, unique_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        first_occurrence = unique_idx[inverse]
        window_starts = np.flatnonzero(is_repeated[first_occurrence])
        starts, stops = find_true_runs(
            spans_to_mask(window_starts, window_starts + window, len(doc_words))
        )
        spans.append(
            to_struct_array(
                start=starts, stop=stops, source_id=sources[first_occurrence[starts]]
            )
        )
    return to_list_array(
        pa.concat_arrays(spans),
        lengths_to_offsets([len(doc_spans) for doc_spans in spans]),
    )


def _find_repeats(docs: DataFrame, window: int, filter_cells: int) -> WriteResult:
    if window < 1:
        raise ValueError("a window must be at least one word")
    docs_with_id = select_id_and_text(docs).filter("doc_id IS NOT NULL")

    def compute_spans() -> DataFrame:
        anchors = stash_without_broadcast(
            _find_anchors(docs_with_id, _block_length(window), filter_cells)
        )
        candidate_docs = stash(lookup_join(docs_with_id, anchors, ["doc_id"])).frame
        seeds = materialize_result(
            docs.sparkSession, partial(_find_seeds, candidate_docs, window)
        )
        excerpts = stash_without_broadcast(_get_source_excerpts(candidate_docs, seeds))
        spans = map_slabs_to_column(
            partial(_extend_matches, window), _SPANS_TYPE, "text", "excerpts"
        ).alias("spans")
        return (
            lookup_join(candidate_docs, excerpts, ["doc_id"])
            .select(row_key(), spans)
            .distinct()
        )

    return materialize_result(docs.sparkSession, compute_spans)


def find_repeated_spans(
    docs: DataFrame, window: int = 50, filter_cells: int = FILTER_CELLS
) -> DataFrame:
    """Return the spans (doc_id, start, stop, source_id) that ``remove_repeats`` would remove.

    Positions are zero-based word offsets. ``source_id`` is the earliest document that contains the
    span's first window.
    """
    repeats = _find_repeats(docs, window, filter_cells).frame
    return repeats.select("row_key.doc_id", inline("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove each span with its trailing whitespace, or leading whitespace if it ends the text."""
    words = WordIndex(texts)
    cleaned_texts = []
    removed_counts = np.zeros(len(texts), np.int64)
    for row, doc_spans in enumerate(spans.to_pylist()):
        doc_offset = words.bounds[row]
        text_end = words.text_bounds[row + 1] - 1
        cursor, parts = words.text_bounds[row], []
        for span in doc_spans or ():
            removed_counts[row] += span["stop"] - span["start"]
            prefix = words.data[cursor : words.starts[doc_offset + span["start"]]]
            ends_text = span["stop"] == words.counts[row]
            parts.append(prefix.rstrip() if ends_text else prefix)
            cursor = text_end if ends_text else words.starts[doc_offset + span["stop"]]
        cleaned_texts.append(b"".join([*parts, words.data[cursor:text_end]]))
    text = pa.array(cleaned_texts, pa.binary(), mask=np.asarray(texts.is_null())).view(
        pa.string()
    )
    return to_struct_array(text=text, n_words=words.counts, n_removed=removed_counts)


def remove_repeats(
    docs: DataFrame, window: int = 50, filter_cells: int = FILTER_CELLS
) -> DataFrame:
    """Remove sequences of ``window`` words that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Returns every row with its columns and the deduplicated ``text``, and adds or overwrites
    ``n_words`` and ``n_removed``. Whitespace between retained words is preserved.

    A null text stays null and has zero words. Repeats within a document, or among rows with the
    same id, are kept. Rows with a null id keep their text and are never used as a source. Empty
    input produces empty output.
    """
    spans = _find_repeats(docs, window, filter_cells)
    docs_with_spans = lookup_join(
        nest_columns(docs, row_key()), spans, ["row_key"], "left"
    )
    text = col("given.text").cast("string")
    deduplicated = map_slabs_to_column(
        _remove_spans, "text string, n_words long, n_removed long", text, "spans"
    )
    output_cols = {name: col("cut")[name] for name in ("text", "n_words", "n_removed")}
    return unnest_columns(
        docs_with_spans.select("given", deduplicated.alias("cut")), **output_cols
    )
