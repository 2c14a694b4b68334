"""Language identification tests using synthetic languages, each with its own syllable set."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from lobbycard.llm.language import (
    LanguageFilters,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import frame, to_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
LANGUAGES = [f"l{i}" for i in range(11)]


def make_language_text(language, seed, num_words):
    syllable_rng = random.Random(language)
    syllables = [
        "".join(syllable_rng.choices(string.ascii_lowercase + "éß", k=3))
        for _ in range(15)
    ]
    word_rng = random.Random(seed)
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (language, make_language_text(language, seed, 80))
        for language in LANGUAGES
        for seed in range(5)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("l3", None),
        ("l3", ""),
        ("mute", "123"),
        ("und", "unknown"),
    ]
    return fit_languages(frame(spark, LABELLED_SCHEMA, rows + edge_cases))


def test_identifies_unseen_texts_with_more_than_eight_languages(spark, filters):
    rows = [
        (lang, make_language_text(lang, seed, 4).upper())
        for lang in LANGUAGES
        for seed in "ab"
    ]
    rows.append(
        (
            "l9",
            make_language_text("l0", 1, 50_000)
            + " "
            + make_language_text("l9", 1, 150_000),
        )
    )
    result_df = identify_languages(
        with_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows * 2)), filters
    )
    assert result_df.filter(
        "lang = lang_pred AND score BETWEEN 0.5 AND 1"
    ).count() == 2 * len(rows)


def test_texts_without_letters_are_undetermined_and_unknown_languages_score_low(
    spark, filters
):
    texts = [
        None,
        "",
        " 12 ?! 🚀",
        "Ελληνικά γράμματα μόνο εδώ",
        make_language_text("l1", 9, 9),
    ]
    docs_df = documents(spark, enumerate(texts))
    predictions = to_sorted_rows(identify_languages(docs_df, filters).drop("text"))
    assert predictions[:3] == [(doc_id, "und", 0.0) for doc_id in range(3)]
    assert predictions[3][1] in filters.languages and predictions[3][2] < 0.1
    assert to_sorted_rows(drop_unidentified(docs_df, filters, 0.3)) == [(4, texts[4])]


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    untrained = fit_languages(frame(spark, LABELLED_SCHEMA, [(None, "text")]))
    docs_df = documents(spark, [(1, "text"), (2, "42"), (3, None)])
    assert (
        identify_languages(docs_df, untrained).filter("lang_pred = 'und'").count() == 3
    )
    assert to_sorted_rows(drop_unidentified(docs_df, untrained, 0.3)) == [(1, "text")]


def test_scores_correct_for_bloom_filter_false_positives():
    bits = (np.random.default_rng(1).random((1, 1 << 16)) < 0.7).astype(np.uint8)
    saturated_filter = LanguageFilters(("noise",), bits, np.array([0.7**2]))
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=5000)))
    assert saturated_filter.shares(pa.array([text]))[0, 0] == pytest.approx(0, abs=0.03)
