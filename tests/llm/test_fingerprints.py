import random
from os.path import commonprefix

from pyspark.sql.functions import col

from lobbycard.llm.fingerprints import (
    longest_common_extension,
    compare_texts,
    fingerprint,
    spans_equal,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import frame


def test_longest_common_extension_and_spans_equal_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices("aaaa🚀\x00", k=size)) for size in range(30)),
    ]
    starts = [None, -1, *range(12)]
    rows = [
        tuple(map(rng.choice, (texts, starts, texts, starts, starts)))
        for _ in range(2000)
    ]
    pairs_df = frame(spark, "a string, i int, b string, j int, n int", rows)
    span_cols = [col(name) for name in "aibj"]
    result_df = pairs_df.select(
        "*", longest_common_extension(*span_cols), spans_equal(*span_cols, col("n"))
    )
    for a, i, b, j, n, extension, is_equal in result_df.collect():
        a, b = a or "", b or ""
        in_bounds = i in range(len(a) + 1) and j in range(len(b) + 1)
        assert extension == (len(commonprefix([a[i:], b[j:]])) if in_bounds else None)
        assert is_equal == (in_bounds and n in range(extension + 1))


def test_fingerprints_match_only_for_identical_texts(spark):
    # The two Thue-Morse words collide under every polynomial hash modulo a power of two.
    thue_morse = [
        "".join(pair[n.bit_count() % 2] for n in range(4096)) for pair in ("ab", "ba")
    ]
    texts = [
        *thue_morse,
        "\x00",
        "\x00\x00",
        "ab",
        "ba",
        LONG_TEXT,
        LONG_TEXT[:-1] + "?",
        LONG_TEXT,
    ]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    rows = docs_df.select("text", fingerprint("text")).collect()
    actual = {(text or "", text_hash) for text, text_hash in rows}
    assert len(actual) == len(dict(actual)) == len(set(dict(actual).values()))
    assert docs_df.limit(0).select(fingerprint("text")).collect() == []


def test_compare_texts_locates_single_edit(spark):
    edited = LONG_TEXT[:700_000] + "é" + LONG_TEXT[700_001:]
    cases = {
        ("abcdef", "abXdef"): (2, 3, 5 / 6),
        ("aaa", "aaaa"): (3, 0, 0.75),
        ("same", "same"): (4, 0, 1.0),
        (None, ""): (0, 0, 1.0),
        ("x", None): (0, 0, 0.0),
        (LONG_TEXT, edited): (
            700_000,
            len(edited) - 700_001,
            (len(edited) - 1) / len(edited),
        ),
    }
    pairs_df = frame(spark, "a string, b string", cases)
    for a, b, b_hash, actual in pairs_df.select(
        "*", fingerprint("b"), compare_texts("a", "b", "a")
    ).collect():
        assert actual[0][1:] == (b_hash, *cases[a, b])
        assert (
            actual[1].likeness == 1
            and actual[1].other_fingerprint == actual[0].fingerprint
        )
