import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from lobbycard.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from lobbycard.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from lobbycard.llm.queries import PACKING_VOCABULARY
from lobbycard.llm.tables import vocabulary_path
from lobbycard.llm.vocabularies import read_tokenizer_json
from lobbycard.session import using_settings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame


def count_bins(packing):
    return sum(bins.count for bins in packing)


@cache
def fewest_bins(items, capacity):
    if not items:
        return 0
    rest = Counter(items[1:])
    subsets = {c for size in range(len(items)) for c in combinations(items[1:], size)}
    remainders = (rest - Counter(c) for c in subsets if items[0] + sum(c) <= capacity)
    return 1 + min(
        fewest_bins(tuple(sorted(counts.elements())), capacity) for counts in remainders
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(1), set()
    for _ in range(400):
        items = sorted(rng.choices(range(rng.randint(1, 9), rng.randint(12, 31)), k=8))
        fixed_bins, remaining_counts = reduce_by_dominance(Counter(items), 30)
        remainder = tuple(sorted(Counter(remaining_counts).elements()))
        assert count_bins(fixed_bins) + fewest_bins(remainder, 30) == fewest_bins(
            tuple(items), 30
        )
        items_per_bin |= {sum(count for _, count in bins.runs) for bins in fixed_bins}
    assert items_per_bin == {1, 2, 3}


@pytest.mark.parametrize("seed", range(20))
def test_histogram_best_fit_matches_per_item_best_fit(seed):
    items = random.Random(seed).choices(range(1, 10 + 2 * seed), k=300)
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 50), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    packing = best_fit_decreasing(Counter(items), 50)
    assert sorted(bins.load for bins in packing for _ in range(bins.count)) == sorted(
        loads
    )


def test_bin_plan_stays_compact_for_a_trillion_pieces():
    counts = {length: 10**12 // (length + 30) for length in range(1, 1025)}
    packing = plan_bins(counts, 1024)
    packed_counts = Counter()
    for bins in packing:
        for length, count in bins.runs:
            packed_counts[length] += count * bins.count
    assert packed_counts == counts and len(packing) < 5000
    assert count_bins(packing) * 1024 < 1.001 * sum(
        map(int.__mul__, counts, counts.values())
    )


def test_packed_sequences_match_reference_token_ids(shuffling_spark):
    path = vocabulary_path(PACKING_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(count, " a" * count) for count in range(140)]
    rows += [*EDGE_CASE_ROWS, (500, LONG_TEXT), (501, "it's  <|endoftext|>   é\n\n x ")]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        for piece_index, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            expected.append((doc_id, piece_index, start, ids[start:stop]))

    pieces_df = split_into_pieces(
        documents(shuffling_spark, rows), read_tokenizer_json(path), 64, 2
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(len(piece[-1]) for piece in expected) // 64 + 2


def test_tokenizes_very_long_whitespace_run(spark):
    path = vocabulary_path(PACKING_VOCABULARY)
    text = "a" + "\n" * 1_100_000 + "b"
    pieces_df = split_into_pieces(
        documents(spark, [(1, text)]), read_tokenizer_json(path), 1024, 2
    )
    ids = np.frombuffer(b"".join(row.ids for row in sorted(pieces_df.collect())), "<u4")
    assert np.array_equal(ids, [*Tokenizer.from_file(path).encode(text).ids, 2])


def test_packing_is_deterministic_when_retry_reorders_rows(spark):
    pieces_df = (
        spark.range(0, 3000, 1, 8)
        .filter("id % 375 < id / 8")
        .selectExpr("id", "3 AS length")
    )
    packed_df = pack_pieces(pieces_df, 8)
    expected = packed_df.select("*").collect()
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        assert_same_rows(packed_df.select("*"), expected)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 piece"):
        pack_pieces(frame(spark, "length int", [(3,), (length,)]), 8)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(vocabulary_path("word_bpe_49k.json"))
