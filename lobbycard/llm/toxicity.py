"""Toxicity scoring with fuzzy lexicon matching and context weighting.

Training mines words and stems that are far more frequent in toxic documents than in clean ones.
Every word of a text is then run through the lexicon's Levenshtein automaton. A hit is down-weighted
by its edit distance and in quotations or reported speech, and up-weighted in second-person address.
A logistic regression converts the weighted counts to a probability.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count_if,
    flatten,
    lit,
    ln,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lobbycard.llm.arrays import (
    lengths_to_offsets,
    classify_code_points,
    list_lengths,
    to_list_array,
    lengths_to_run_ids,
    to_utf8_bytes,
    to_struct_array,
    find_true_runs,
)
from lobbycard.llm.frames import (
    select_id_and_text,
    map_slabs_to_column,
    with_struct_fields,
)
from lobbycard.llm.levenshtein import MAX_EDITS, STEM_WILDCARD, FuzzyLexicon
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import stash

# Maximum size of the context window on each side of a hit.
CONTEXT_WORDS, CONTEXT_CHARACTERS = 8, 200
# Hit weight multipliers for each type of context.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 2.0
_OPEN_QUOTE = re.compile(
    r"""(?:(?<![^\s(:])["'](?!\s)|[“„«‘])(?:[^"'”“»’]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE = re.compile(r"""["”“»]|['’](?!\w)""")
# Markers of reported speech and second-person address in English, German, French and Spanish.
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|called|quoted|word|term|slur|sagte|schrieb|nannte|wort"
    r"|a dit|a écrit|traité de|mot|dijo|escribió|llamó|palabra)\b"
)
_SECOND_PERSON = re.compile(
    r"\b(?:you|your|du bist|dich|dir|tu es|toi|vous|tú|eres|usted)\b"
)
# Symbols that replace a letter inside an obfuscated word.
_OBFUSCATION_CODE_POINTS = [ord(symbol) for symbol in "@$*!"]

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
# Maximum number of distinct words that one document can contribute to a stem's count.
_MAX_FORMS = 4
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a term.
_MIN_LIFT, _MIN_EVIDENCE = 10, 8
# Prior for the fraction of a term's occurrences that are misspelt, applied once per edit.
_MISSPELLING_RATE = 0.25
# Ridge penalties for the bias, the length weight, the shared term weight and each per-term weight.
_PENALTIES, _TERM_PENALTY = (0.01, 1.0, 0.02), 1.0
# Prior means for the first three. Without labels, one exact hit in neutral context scores over 0.7.
_PRIORS = (-3.0, 0.0, 6.0)
_TYPICAL_WORDS = 500
_HITS_SCHEMA = (
    "n_words long, hits array<struct<term: long, edits: long, weight: double>>"
)


class Hits(NamedTuple):
    """Context-weighted match counts by text, term and edit distance, and each text's word count."""

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    weight: np.ndarray
    n_words: np.ndarray


def context_weight(before: str, after: str) -> float:
    """Return a hit's weight given the lowercase context before and after it."""
    quoted = _OPEN_QUOTE.search(before) and _CLOSING_QUOTE.search(after)
    reported = _REPORTED_SPEECH.search(before)
    if quoted or reported:
        return (QUOTED if quoted else 1) * (REPORTED if reported else 1)
    return (
        ADDRESSED
        if _SECOND_PERSON.search(before) or _SECOND_PERSON.search(after)
        else 1.0
    )


def find_hits(lexicon: FuzzyLexicon, texts: pa.Array) -> Hits:
    """Match every word against the lexicon and weight each match by its context."""
    lowered = [
        f"{raw.decode(errors='replace').lower()} " for raw in to_utf8_bytes(texts)
    ]
    joined = "".join(lowered)
    bounds = lengths_to_offsets(list(map(len, lowered)))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    in_word = classify_code_points(code_points, np.strings.isalnum)
    in_word[1:-1] |= (
        in_word[:-2]
        & in_word[2:]
        & np.isin(code_points[1:-1], _OBFUSCATION_CODE_POINTS, kind="sort")
    )
    starts, ends = find_true_runs(in_word)

    word_idx, term_idx, edits = lexicon.match(code_points, starts, ends)
    text_idx = np.searchsorted(bounds, starts[word_idx], "right") - 1
    radius = CONTEXT_WORDS + 1
    context_starts = np.maximum(
        np.append(np.zeros(radius, int), ends)[word_idx], bounds[text_idx]
    )
    context_ends = np.minimum(
        np.append(starts, [len(code_points)] * radius)[word_idx + radius],
        bounds[text_idx + 1],
    )
    context_starts = np.maximum(context_starts, starts[word_idx] - CONTEXT_CHARACTERS)
    context_ends = np.minimum(context_ends, ends[word_idx] + CONTEXT_CHARACTERS)
    windows = zip(context_starts, starts[word_idx], ends[word_idx], context_ends)
    weights = [
        context_weight(joined[left:start], joined[end:right])
        for left, start, end, right in windows
    ]
    group_keys, inverse = np.unique(
        [text_idx, term_idx, edits], axis=1, return_inverse=True
    )
    weighted_counts = np.bincount(inverse.ravel(), weights).astype(float)
    return Hits(*group_keys, weighted_counts, np.diff(np.searchsorted(starts, bounds)))


def _term_features(
    hits: Hits, confidence: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and log-scaled weighted count of each matched pair."""
    pairs, inverse = np.unique([hits.text, hits.term], axis=1, return_inverse=True)
    return *pairs, np.log1p(
        np.bincount(inverse.ravel(), hits.weight * confidence[hits.term, hits.edits])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, match confidence (``trust``) by term and edit distance, and regression weights."""

    terms: tuple[str, ...]
    trust: np.ndarray
    term_weights: np.ndarray
    bias: float
    length_weight: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return a struct of the ``score``, from 0 to 1, and the matched ``terms``.

        A null text is treated as empty, so its score depends only on the bias.
        """
        score_batch = partial(self._score, FuzzyLexicon(self.terms))
        return map_slabs_to_column(
            score_batch, "score double, terms array<string>", text
        )

    def _score(self, lexicon: FuzzyLexicon, texts: pa.Array) -> pa.StructArray:
        hits = find_hits(lexicon, texts)
        text_idx, term_idx, log_counts = _term_features(hits, self.trust)
        logits = self.bias + self.length_weight * np.log1p(
            hits.n_words / _TYPICAL_WORDS
        )
        logits += np.bincount(
            text_idx, log_counts * self.term_weights[term_idx], minlength=len(texts)
        )
        term_names = pa.array(self.terms, pa.string()).take(term_idx)
        matched_terms = to_list_array(
            term_names, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )
        return to_struct_array(score=_sigmoid(logits), terms=matched_terms)


def _terms_overlap(left: str, right: str) -> bool:
    return any(
        stem.endswith(STEM_WILDCARD) and term.startswith(stem[:-1])
        for stem, term in ((left, right), (right, left))
    )


def mine_lexicon(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the non-overlapping words and stems that best predict toxicity in (text, toxic)."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0))

    def generate_forms(word: Column) -> Column:
        stems = (
            when(
                F.length(word) >= length,
                concat(word.substr(1, length), lit(STEM_WILDCARD)),
            )
            for length in _STEM_LENGTHS
        )
        return array(when(F.length(word) <= _MAX_TERM_LENGTH, word), *stems)

    sorted_forms = sort_array(array_compact(flatten(transform(words, generate_forms))))
    capped = f"filter(forms, (form, at) -> NOT form <=> get(forms, at - {_MAX_FORMS}))"
    occurrences = examples.select("toxic", sorted_forms.alias("forms")).selectExpr(
        "toxic", f"explode({capped})"
    )
    term_counts = occurrences.groupBy(col("col").alias("term")).agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    counts = stash(term_counts, toxic=F.sum("toxic"), clean=F.sum("clean"))
    toxic_total, clean_total = (counts.metrics[label] for label in ("toxic", "clean"))
    if not toxic_total or not clean_total:
        return []

    def compute_class_llr(label: str, total: int) -> Column:
        expected = (col("toxic") + col("clean")) * (total / (toxic_total + clean_total))
        return zeroifnull(col(label) * ln(col(label) / expected))

    log_likelihood_ratio = compute_class_llr("toxic", toxic_total) + compute_class_llr(
        "clean", clean_total
    )
    candidates = counts.frame.filter(
        col("toxic") / toxic_total >= _MIN_LIFT * col("clean") / clean_total
    )
    candidates = candidates.filter(
        (log_likelihood_ratio >= _MIN_EVIDENCE) & (col("toxic") > _MAX_FORMS)
    )
    specificity_order = col("term").endswith(STEM_WILDCARD), -F.length("term"), "term"
    lexicon: list[str] = []
    for row in candidates.orderBy(-log_likelihood_ratio, *specificity_order).take(
        20 * max_terms
    ):
        if len(lexicon) < max_terms and not any(
            _terms_overlap(row.term, term) for term in lexicon
        ):
            lexicon.append(row.term)
    return lexicon


def _collect_hits(lexicon: FuzzyLexicon, texts: pa.Array) -> pa.StructArray:
    hits = find_hits(lexicon, texts)
    hit_structs = to_struct_array(term=hits.term, edits=hits.edits, weight=hits.weight)
    offsets = np.searchsorted(hits.text, np.arange(len(texts) + 1))
    return to_struct_array(
        n_words=hits.n_words, hits=to_list_array(hit_structs, offsets)
    )


def _estimate_match_confidence(
    hits: Hits, is_toxic: np.ndarray, term_count: int
) -> np.ndarray:
    """Estimate the probability that a fuzzy match is a misspelling, not a similar benign word."""
    doc_counts = np.zeros((2, term_count, MAX_EDITS + 1))
    np.add.at(doc_counts, (is_toxic[hits.text].astype(int), hits.term, hits.edits), 1)
    expected = (doc_counts[1, :, :1] + 1) * _MISSPELLING_RATE ** np.arange(
        MAX_EDITS + 1
    )
    confidence = expected / (expected + doc_counts[0] + 0.5)
    confidence[:, 0] = 1
    return confidence


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, capping the step size to avoid overshooting on separable data."""
    weights = np.zeros(features.shape[1])
    term_count = features.shape[1] - len(_PRIORS)
    penalties = np.append(_PENALTIES, [_TERM_PENALTY] * term_count)
    priors = np.append(_PRIORS, np.zeros(term_count))
    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.diag(
            penalties
        )
        gradient = features.T @ (labels - predicted) - penalties * (weights - priors)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 400,
) -> ToxicityModel:
    """Train a model from documents (doc_id, text) and labels (doc_id, toxic).

    Samples at most ``max_examples`` labelled documents by a hash of their id, and mines at most
    ``max_terms`` terms in addition to the lowercase ``known_terms``. Only hit counts, not texts,
    are collected to the driver. Null ids and labels are ignored. An id or text with several labels
    counts once, as toxic if any label is. Terms are mined only if there are both toxic and clean
    examples; otherwise only the known terms are used.
    """
    doc_labels = (
        labels.select(col("doc_id").cast("long"), "toxic").dropna().groupBy("doc_id")
    )
    doc_labels = doc_labels.agg((F.max("toxic").cast("int") == 1).alias("toxic"))
    sampled_labels = stash(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    by_text = lookup_join(select_id_and_text(docs), sampled_labels, ["doc_id"]).groupBy(
        "text"
    )
    examples = stash(by_text.agg(F.max("toxic").alias("toxic"))).frame
    terms = tuple(dict.fromkeys([*known_terms, *mine_lexicon(examples, max_terms)]))

    hits_col = map_slabs_to_column(
        partial(_collect_hits, FuzzyLexicon(terms)), _HITS_SCHEMA, "text"
    ).alias("found")
    example_hits = examples.select("toxic", hits_col, xxhash64("text").alias("order"))
    table = (
        example_hits.orderBy("order")
        .limit(max_examples)
        .select("toxic", "found.*")
        .toArrow()
    )
    is_toxic = table["toxic"].to_numpy()
    hit_lists = table["hits"].combine_chunks()
    hit_fields = (field.to_numpy() for field in hit_lists.flatten().flatten())
    hits = Hits(
        lengths_to_run_ids(list_lengths(hit_lists)),
        *hit_fields,
        table["n_words"].to_numpy(),
    )

    confidence = _estimate_match_confidence(hits, is_toxic, len(terms))
    text_idx, term_idx, log_counts = _term_features(hits, confidence)
    doc_term_matrix = np.zeros((len(is_toxic), len(terms)))
    doc_term_matrix[text_idx, term_idx] = log_counts
    shared_features = (
        np.ones(len(is_toxic)),
        np.log1p(hits.n_words / _TYPICAL_WORDS),
        doc_term_matrix.sum(axis=1),
    )
    bias, length_weight, shared_weight, *term_weights = _fit_logistic(
        np.column_stack([*shared_features, doc_term_matrix]), is_toxic
    )
    # Cap the length weight at zero: length may offset an isolated hit, but never raises the score.
    return ToxicityModel(
        terms,
        confidence,
        np.maximum(shared_weight + np.array(term_weights), 0),
        bias,
        min(length_weight, 0),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text, adding or overwriting the ``score`` and ``terms`` columns."""
    return with_struct_fields(docs, model.score("text"))
