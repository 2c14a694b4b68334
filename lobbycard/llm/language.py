"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one slot array and the same hash functions, with one bit per language in each
slot. ANDing an n-gram's slots gives a bitmask of the languages that contain it. Hits are counted per
language over the whole text and corrected for false positives. The top-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, struct, when

from lobbycard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    classify_code_points,
    mix64,
    lengths_to_run_ids,
    to_utf8_bytes,
    to_struct_array,
)
from lobbycard.llm.frames import (
    map_slabs_to_column,
    map_slabs_to_rows,
    with_struct_fields,
)
from lobbycard.operators.measured import stash

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_MAX_NGRAM_LENGTH = 4
_NUM_HASHES = 2
_SLOTS_PER_NGRAM = 12
_SPACE = 0x20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with one space around each run of letters, and per-text offsets."""
    padded = [
        f" {raw.decode(errors='replace').lower()} " for raw in to_utf8_bytes(texts)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) for text in padded])
    is_letter = classify_code_points(code_points, np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return np.where(is_letter, code_points, _SPACE).take(keep_indices), np.searchsorted(
        keep_indices, offsets
    )


def _iter_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hash of the n-gram ending at each position and a mask of invalid ones."""
    ngrams = code_points.astype(np.uint64)
    is_invalid = np.zeros(len(code_points), bool)
    yield ngrams, code_points == _SPACE
    for position in range(_MAX_NGRAM_LENGTH - 1):
        ngrams = np.roll(ngrams, 1) * GOLDEN_GAMMA + code_points
        is_invalid[np.minimum(offsets[:-1] + position, offsets[1:] - 1)] = True
        yield ngrams, is_invalid


def _count_ngrams(languages: pa.Array, texts: pa.Array) -> dict[str, np.ndarray]:
    partial_counts = []
    for language in np.unique(languages):
        code_points, offsets = _normalise_letters(
            texts.filter(languages.to_numpy() == language)
        )
        for ngrams, is_invalid in _iter_ngrams(code_points, offsets):
            distinct, counts = np.unique(ngrams[~is_invalid], return_counts=True)
            partial_counts.append(
                (np.full(len(distinct), language), distinct.view(np.int64), counts)
            )
    return dict(
        zip(["language", "gram", "count"], map(np.concatenate, zip(*partial_counts)))
    )


def _hash_to_slots(ngrams: np.ndarray, slot_count: int) -> Iterator[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return ((hashes >> 32 * i) & (slot_count - 1) for i in range(_NUM_HASHES))


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, most frequent language first, packed eight to a row of slots."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of_profiles(cls, profiles: dict[str, np.ndarray]) -> "LanguageFilters":
        """Build the filters from each language's n-gram hashes."""
        max_profile_size = max(map(len, profiles.values()), default=0)
        slot_count = 1 << (max_profile_size * _SLOTS_PER_NGRAM).bit_length()
        slices = np.zeros((-(-len(profiles) // 8), slot_count), np.uint8)
        rates = []
        for index, ngrams in enumerate(profiles.values()):
            row, bit = slices[index // 8], 1 << index % 8
            for slots in _hash_to_slots(ngrams, slot_count):
                row[slots] |= bit
            rates.append(np.mean(row & bit > 0) ** _NUM_HASHES)
        return cls(tuple(profiles), slices, np.array(rates))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams in each language; NaN if it has no letters."""
        code_points, offsets = _normalise_letters(texts)
        bin_offsets = lengths_to_run_ids(np.diff(offsets)) * 256
        invalid_bin = len(texts) * 256
        mask_counts = np.zeros((len(self.slices), invalid_bin + 1), np.int64)
        for ngrams, is_invalid in _iter_ngrams(code_points, offsets):
            slots = list(_hash_to_slots(ngrams, self.slices.shape[1]))
            for counts, row in zip(mask_counts, self.slices):
                bins = bin_offsets + np.bitwise_and.reduce(
                    [row.take(indices) for indices in slots]
                )
                bins[is_invalid] = invalid_bin
                counts += np.bincount(bins, minlength=invalid_bin + 1)
        counts_by_text = mask_counts[:, :invalid_bin].reshape(
            len(self.slices), len(texts), 256
        )
        popcounts = np.hstack(counts_by_text @ _BITS_OF_BYTE)[:, : len(self.languages)]
        totals = counts_by_text[0].sum(axis=1, keepdims=True)
        hit_rates = popcounts / np.where(totals, totals, np.nan)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the fraction of n-grams matched (0 to 1).

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no language
        was learned. Ties and texts that match no language resolve to the most frequent language.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return map_slabs_to_column(self._decide, "lang_pred string, score double", text)

    def _decide(self, texts: pa.Array) -> pa.StructArray:
        shares = self.shares(texts).clip(0, 1)
        scores = shares.max(axis=1)
        label_indices = np.where(
            np.isnan(scores), len(self.languages), shares.argmax(axis=1)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(label_indices), score=np.nan_to_num(scores)
        )


def fit_languages(
    docs: DataFrame, min_share: float = 5e-6, min_relative: float = 0.2
) -> LanguageFilters:
    """Fit the filters on all n-grams of all labelled documents (text, lang).

    An n-gram is added to a language's profile if its relative frequency is at least ``min_share``,
    which limits a profile to ``1 / min_share`` entries for any corpus. That frequency must also be
    at least ``min_relative`` times the n-gram's highest in any language, to exclude quoted foreign
    text. Rows labelled null or ``und`` are ignored. Raises ValueError if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select("lang", "text").filter(col("lang") != UNDETERMINED)
    language_counts = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageFilters.of_profiles({})

    indexed_df = labelled_df.select(
        array_position(lit(languages), col("lang")).alias("n"), "text"
    )
    partial_counts = map_slabs_to_rows(
        indexed_df, _count_ngrams, "language long, gram long, count long"
    )
    totals = {
        str(lang_id): F.sum(when(col("language") == lang_id, col("count")))
        for lang_id in range(1, len(languages) + 1)
    }
    aggregated_df = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    counts = stash(aggregated_df, **totals)
    total = lit([float(counts.metrics[lang_id] or 1) for lang_id in totals])[
        col("language") - 1
    ]
    frequent_df = counts.frame.withColumn("share", col("count") / total).filter(
        f"share >= {min_share}"
    )
    max_share_df = frequent_df.withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    profile_table = (
        max_share_df.filter(f"share >= {min_relative} * highest")
        .select("language", "gram")
        .toArrow()
    )

    lang_ids = profile_table["language"].to_numpy()
    ngrams = profile_table["gram"].to_numpy().view(np.uint64)
    profiles = {
        name: ngrams[lang_ids == lang_id] for lang_id, name in enumerate(languages, 1)
    }
    return LanguageFilters.of_profiles(profiles)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing columns with the same names."""
    return with_struct_fields(docs, filters.predict("text"))


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float
) -> DataFrame:
    """Keep rows that contain letters and, if any language was learned, score at least ``min_score``."""
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        filters.predict("text")["score"] >= max(min_score, np.finfo(float).tiny)
    )
