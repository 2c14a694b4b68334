import pytest

from lobbycard.llm.substrings import remove_repeats, find_repeated_spans
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_random_words,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, to_sorted_rows


def brute_force_substring_dedup(rows, window):
    def hash_windows(words):
        return [
            hash(tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    tokenized = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    docs_with_id = sorted(
        (row for row in tokenized if row[0] is not None), reverse=True
    )
    min_doc_ids = {
        window_hash: doc_id
        for doc_id, words in docs_with_id
        for window_hash in hash_windows(words)
    }
    for doc_id, words in tokenized:
        masked_words = list(words)
        for start, window_hash in enumerate(hash_windows(words)):
            if doc_id is not None and min_doc_ids[window_hash] < doc_id:
                masked_words[start : start + window] = [None] * window
        yield doc_id, len(words), masked_words.count(None), list(
            filter(None, masked_words)
        )


def make_repeating_texts(window):
    """Build periodic texts, and passages just below, at and above the window size at every offset."""
    texts = [
        make_random_words(f"{length} {offset}", offset)
        + make_random_words(length, length)
        + make_random_words(offset + 0.5, offset % 3)
        for length in (window - 1, window, window + 1, 3 * window)
        for offset in range(window // 2 + 2)
    ]
    texts += [
        apply_random_edits(make_random_words("base", 6 * window), seed, seed % 5)
        for seed in range(20)
    ]
    texts += [make_random_words(seed, 40, vocabulary=2) for seed in range(10)]
    texts += [["ha"] * 5000, ["ha"] * window, ["ha", "ho"] * 90, ["ho", "ha"] * 70]
    texts += [
        make_random_words("twice", window) * 2,
        make_random_words("thrice", window + 2) * 3,
        make_random_words("thrice", window),
    ]
    rows = [(index * 11 % 401, " ".join(words)) for index, words in enumerate(texts)]
    shared_text = " ".join(make_random_words("odd", 2 * window))
    rows += [(None, shared_text), (950, shared_text), (950, f"x {shared_text}")]
    rows += [(951, shared_text), (951, f"y {shared_text}")]
    return [*rows, *EDGE_CASE_ROWS, rows[-1]]


@pytest.mark.parametrize(
    ("session", "window", "filter_cells"),
    [("spark", 50, 2**20), ("shuffling_spark", 7, 2**13)],
)
def test_remove_repeats_matches_brute_force(request, session, window, filter_cells):
    rows = [
        *make_repeating_texts(window),
        (500, LONG_TEXT),
        (501, f"new {LONG_TEXT[9000:]} words"),
    ]
    docs_df = with_conflicting_columns(
        documents(request.getfixturevalue(session), rows)
    )
    deduped_df = remove_repeats(docs_df, window, filter_cells)
    assert deduped_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in deduped_df.collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, "a b c d e"), (2, " x\n\ny a  b\tc d z\n"), (3, "q c d e\n"), (4, None)]
    docs_df = documents(spark, rows)
    assert to_sorted_rows(find_repeated_spans(docs_df, 3)) == [
        (2, 2, 6, 1),
        (3, 1, 4, 1),
    ]
    deduped_rows = to_sorted_rows(remove_repeats(docs_df, 3).select("doc_id", "text"))
    assert deduped_rows == [rows[0], (2, " x\n\ny z\n"), (3, "q"), (4, None)]
