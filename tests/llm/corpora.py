"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string"
LONG_TEXT = " ".join(f"w{i * i % 9973}x{i % 89}" for i in range(120_000))
# Nulls in either column, blank texts, duplicate rows, a duplicate ID and int64 boundary IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (None, None),
    (None, "no id at all"),
    (903, "no id at all"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (905, "one id"),
    (905, "with two texts"),
    (-(2**63), "Größe 🚀 日本語\x00\x1c"),
    (2**63 - 1, "one id"),
]
# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = [
    "given",
    "key",
    "row_key",
    "range",
    "score",
    "shard",
    "spans",
    "lane",
    "a.b",
    "at",
]


def documents(spark, rows):
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = make_random_words(
            rng.random(), rng.randrange(2)
        )
    return words
