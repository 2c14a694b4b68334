import string
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest

from lobbycard.llm import set_join
from lobbycard.llm.jaccard import find_jaccard_components
from lobbycard.llm.set_relations import InvertedIndex, incremental_overlaps
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_random_words,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(rows, width, threshold):
    """Return (doc_id, n_shingles, component_id, n_links) per row, and the component count."""
    tokenized = [
        split_on_whitespace((text or "").translate(LOWER_ASCII)) for _, text in rows
    ]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_similar(left, right):
        overlap = len(left & right)
        return (
            overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
        )

    nodes = range(len(rows))
    neighbors = [
        {b for b in nodes if a != b and is_similar(shingles[a], shingles[b])}
        for a in nodes
    ]
    expected, components = [], set()
    for node, (doc_id, _) in enumerate(rows):
        visited = frontier = {node}
        while (
            frontier := set().union(*(neighbors[member] for member in frontier))
            - visited
        ):
            visited = visited | frontier
        ids = {rows[member][0] for member in visited} - {None}
        expected.append(
            (doc_id, len(shingles[node]), min(ids, default=None), len(neighbors[node]))
        )
        components.add(min(visited))
    return expected, len(components)


def make_near_duplicates():
    """Generate a large cluster, a chain of edits, texts sharing boilerplate, and short texts."""
    texts = [
        apply_random_edits(make_random_words("hot", 90), seed, seed % 4)
        for seed in range(120)
    ]
    texts.append(make_random_words("chain", 70))
    for seed in range(40):
        texts.append(apply_random_edits(texts[-1], seed, 1))
    texts += [
        make_random_words("notice", 60) + make_random_words(seed, seed % 25)
        for seed in range(60)
    ]
    texts += [
        make_random_words(seed, 1 + seed % 12, vocabulary=3) for seed in range(100)
    ]
    rows = [(i * 7 % 500, " ".join(words)) for i, words in enumerate(texts)]
    return [*rows, (600, "É a B"), (601, "É\tA\nb"), (602, "é a b"), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("session", "width", "threshold", "family_shingles"),
    [("spark", 4, "0.85", 3000), ("shuffling_spark", 2, "0.6", 1)],
)
def test_similarity_join_matches_brute_force(
    request, session, width, threshold, family_shingles
):
    rows = [*make_near_duplicates(), (700, LONG_TEXT), (701, LONG_TEXT[5000:])]
    # These two share exactly 85 of 100 four-word shingles; the third falls just below that ratio.
    rows += [
        (800 + start, " ".join(make_random_words("edge", 103)[start:]))
        for start in (0, 15)
    ]
    rows.append((820, " ".join(make_random_words("edge", 103)[:-16])))
    docs_df = with_conflicting_columns(
        documents(request.getfixturevalue(session), rows)
    )
    result_df = find_jaccard_components(
        docs_df, width, float(threshold), family_shingles
    )

    expected, num_components = brute_force_components(rows, width, Fraction(threshold))
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )
    canonical = result_df.filter("kept").collect()
    assert len(canonical) == num_components and all(
        row.doc_id == row.component_id for row in canonical
    )


def test_large_cluster_is_connected_without_comparing_all_group_pairs(
    spark, monkeypatch
):
    pair_counts, original_fn = [], set_join._answers

    def record_pair_count(sets, assignments, pairs, threshold):
        pair_counts.append(pairs.rows)
        return original_fn(sets, assignments, pairs, threshold)

    monkeypatch.setattr(set_join, "_answers", record_pair_count)
    # About 150 groups of four, plus a few texts with too many edits to be guaranteed matches.
    texts = [
        apply_random_edits(make_random_words("hot", 150), seed, 1 if seed % 100 else 4)
        for seed in range(600)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    result_df = find_jaccard_components(
        documents(spark, rows), family_shingles=900, count_links=False
    )
    expected, _ = brute_force_components(rows, 5, Fraction("0.8"))
    assert_same_rows(result_df.drop("kept", "row_key"), [row[:3] for row in expected])
    assert sum(pair_counts) < 2000


def test_similar_sets_read_only_posting_lists_of_their_difference():
    sets = [np.arange(100), np.arange(2, 103), np.arange(500, 520), np.arange(501, 520)]
    index = Mock(
        wraps=InvertedIndex(np.concatenate(sets), np.array([100, 101, 20, 19]))
    )
    overlaps = list(incremental_overlaps(sets, index))
    assert np.array_equal(
        overlaps, [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    )
    assert [len(call.args[0]) for call in index.overlaps.call_args_list] == [
        100,
        3,
        2,
        20,
        0,
        1,
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(documents(spark, []), threshold=0)
