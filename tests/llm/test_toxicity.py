"""The insults and their misspellings in this module are synthetic test data."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from lobbycard.llm.arrays import to_code_points
from lobbycard.llm.levenshtein import FuzzyLexicon, allowed_edits
from lobbycard.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_random_words,
    with_conflicting_columns,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "blockhead", "dolt"]


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def test_levenshtein_automaton_matches_brute_force():
    rng = random.Random(1)

    def make_random_string(min_length):
        return "".join(rng.choices("abé", k=rng.randint(min_length, 10)))

    terms = list(
        dict.fromkeys(
            make_random_string(3) + rng.choice(["", "", "*"]) for _ in range(20)
        )
    )
    words = [make_random_string(1) + rng.choice(["", "", "z"]) for _ in range(1500)]

    def count_edits(word, term):
        ends = range(len(word) + 1) if term.endswith("*") else [len(word)]
        return min(distance(word[:end], term.rstrip("*")) for end in ends)

    expected = []
    for word_index, word in enumerate(words):
        candidates = [
            (count_edits(word, term), term_index)
            for term_index, term in enumerate(terms)
        ]
        if matches := [
            pair for pair in candidates if pair[0] <= allowed_edits(terms[pair[1]])
        ]:
            expected.append([word_index, *reversed(min(matches))])
    code_points, offsets = to_code_points(pa.array(words))
    assert (
        FuzzyLexicon(terms).match(code_points, offsets[:-1], offsets[1:]).T.tolist()
        == expected
    )
    assert {match[2] for match in expected} == {0, 1, 2}


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        toxic_words = (
            rng.choices(INSULTS, k=rng.randint(1, 2)) if doc_id % 6 == 0 else []
        )
        benign_words = ["bolt"] if doc_id % 5 else []
        rows.append(
            (
                doc_id,
                " ".join(
                    make_random_words(doc_id, 30, 200) + toxic_words + benign_words
                ),
            )
        )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    labels += [(None, 1), (1, None), (0, 0), (900, 1), (904, 0), (5000, 1)]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), frame(spark, LABELS_SCHEMA, labels)
    )


def predict_scores(spark, model, texts):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


def test_flags_misspelled_terms_but_not_similar_benign_words(spark, model):
    assert sorted(model.terms) == sorted(INSULTS)
    toxic_texts = ["what a NITWIT!!", "such a n1twit", "bl*ckhead", "blokhed, nitwitt"]
    toxic_texts.append(LONG_TEXT + " dolt" * 9)
    assert (predict_scores(spark, model, toxic_texts) >= 0.7).all()
    benign_scores = predict_scores(
        spark, model, [None, "", "a bolt, a bolt and a bolt", LONG_TEXT, "🚀"]
    )
    assert ((0 <= benign_scores) & (benign_scores < 0.1)).all() and benign_scores[
        0
    ] == benign_scores[1]


def test_quoted_insults_score_lower_than_direct_insults(spark, model):
    quoted_insults = [
        'He said "you nitwit" and left',
        "la « dolt » ici",
        "it's 'a dolt', isn't it",
    ]
    direct_insults = [
        '"Fine" is fine, nitwit, "really"',
        "it's a dolt, isn't it",
        "you dolt",
    ]
    assert (predict_scores(spark, model, quoted_insults) < 0.3).all()
    direct_scores = predict_scores(spark, model, direct_insults)
    assert (direct_scores >= 0.7).all() and direct_scores[2] > direct_scores[1]


@pytest.mark.parametrize("labels", [[], [(901, 0)], [(903, 1)]])
def test_model_with_too_few_labels_flags_no_terms(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, frame(spark, LABELS_SCHEMA, labels))
    )
    assert scored_df.filter("score BETWEEN 0 AND 1 AND size(terms) = 0").count() == len(
        EDGE_CASE_ROWS
    )


def test_flags_known_terms_without_labels(spark):
    lexicon_model = fit_toxicity(
        documents(spark, []), frame(spark, LABELS_SCHEMA, []), ["nitwit*"]
    )
    scores = predict_scores(
        spark, lexicon_model, ["hello", "nitwits", "nitwit" + "s" * 1_000_000]
    )
    assert scores[0] < 0.1 and (scores[1:] >= 0.7).all()
