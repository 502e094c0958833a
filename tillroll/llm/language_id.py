"""Word-based language identification with backoff to character n-grams (based on Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log relative frequency in each language. An out-of-vocabulary
word gets the mean score of its known character n-grams, using the highest order that has a match. Spark counts
features on a bounded sample; the model is then broadcast, so prediction is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    get_bytes_and_sizes,
    splitmix64_mix,
    sizes_to_offsets,
    owners,
    concat_ranges,
    runs,
    slices,
    segment_sums,
)
from tillroll.llm.frames import deterministic_rand, valid_utf8_text
from tillroll.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    split_batches,
    map_batches,
    partition_count,
    prepare_executors,
)
from tillroll.llm.words import NOT_ALPHABETIC, Words, hash_words, split_words
from tillroll.session import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# A feature unseen in a language gets frequency 10^-_UNSEEN_FEATURE_PENALTY. The model stores the log gain over that.
_UNSEEN_FEATURE_PENALTY = 7.0
# Features of this order are whole words; any other order is the length of a character n-gram.
_WORD_FEATURE_ORDER = 0
# Added to the numerator and denominator of the fit ratio, so that a few unusual words cannot get a text rejected.
_FIT_SMOOTHING = 30.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Sparse language ID model: each hashed feature has `sizes` consecutive (`language`, `gain`) entries.

    `usual_gain` is each language's expected gain per highest-order n-gram on unseen text in that language.
    """

    languages: list[str]
    longest: int
    features: np.ndarray
    sizes: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    usual_gain: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_bytes: int = 32 << 20,
        most_entries: int = 2_000_000,
        longest: int = 5,
    ) -> LanguageIdentifier:
        """Train on the full `text` of documents with a non-null `lang`.

        Samples about `sample_bytes` of text by hash, stratified equally by language, and deduplicates the sample.
        The model holds at most `most_entries` entries: each language's most frequent words, and n-grams of every
        length up to `longest`.
        """
        labelled = docs.where("lang IS NOT NULL").select(
            F.col("lang").cast("string"), valid_utf8_text().alias("text")
        )
        languages, sample = _sample_training_data(labelled, sample_bytes)
        partial_counts = map_batches(
            sample,
            _count_features,
            "language long, order long, feature long, n long",
            longest,
        )
        counts = partial_counts.groupBy("language", "order", "feature").agg(
            F.sum("n").alias("n")
        )
        window = Window.partitionBy("language", "order")
        gain = F.greatest(
            F.log10(F.col("n") / F.sum("n").over(window)) + _UNSEEN_FEATURE_PENALTY,
            F.lit(0.1),
        )
        rank = F.row_number().over(window.orderBy(F.desc("n"), "feature"))
        # Singleton features estimate the probability mass of unseen features (Good-Turing).
        expected_gain = F.when(
            (F.col("order") == longest) & (F.col("n") > 1),
            gain * F.col("n") / F.sum("n").over(window),
        )
        stat_cols = (
            gain.alias("gain"),
            expected_gain.otherwise(0.0).alias("usual"),
            rank.alias("place"),
        )
        entries = counts.select("feature", "language", *stat_cols)
        top_k = max(most_entries // (max(len(languages), 1) * (longest + 1)), 1)
        table = (
            entries.where(F.col("place") <= top_k)
            .drop("place")
            .toArrow()
            .sort_by("feature")
        )
        feature, language, gain, expected_gain = (
            column.to_numpy() for column in table.columns
        )
        starts, sizes = runs(feature)
        language = language.astype(np.int16)
        gain = gain.astype(np.float32)
        expected_gain = np.bincount(language, expected_gain, len(languages))
        return cls(
            languages, longest, feature[starts], sizes, language, gain, expected_gain
        )

    def predict(
        self, docs: DataFrame, output_col: str = "prediction", least_fit: float = 0.0
    ) -> DataFrame:
        """Add `output_col`, a struct of `lang` and a confidence `score` from 0 to 1, using only the full `text`.

        Null texts, texts without letters, and all texts under an empty model get `und` with score 0. A text with
        only unknown letters also scores 0. Ties are broken alphabetically. Other columns are preserved.

        Confidence is relative to the trained languages only. A text's *fit ratio* is the gain of its highest-order
        n-grams in the predicted language divided by the expected gain. Texts with a ratio below `least_fit` score 0.
        """
        prepare_executors(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def identify_language(texts: pa.Array) -> pa.Array:
            max_bytes = BLOCK_BYTES // (2 + len(broadcast_model.value.languages) // 16)
            chunks = slices(get_bytes_and_sizes(texts)[1], max_bytes)
            return pa.concat_arrays(
                [
                    broadcast_model.value._identify(texts[chunk], least_fit)
                    for chunk in chunks
                ]
            )

        # Marked non-deterministic so that Spark does not evaluate the UDF again for a filter on its result.
        identify_udf = F.arrow_udf(
            identify_language, "lang string, score double"
        ).asNondeterministic()
        return docs.withColumn(output_col, identify_udf(valid_utf8_text()))

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.features), sizes_to_offsets(self.sizes)

    def _identify(self, texts: pa.Array, least_fit: float) -> pa.StructArray:
        predicted = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = _words(texts)
            totals = np.stack(
                [
                    segment_sums(gains[words.codes], words.sizes)
                    for gains in self._word_gains(words.distinct)
                ]
            )
            # Words are not independent, so the evidence grows only with the square root of the word count.
            odds = 10 ** (
                (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.sizes, 1))
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predicted[has_letters] = totals.argmax(axis=0)[has_letters]
            score = (has_letters & totals.any(axis=0)) / odds.sum(axis=0)
            if least_fit:
                score *= self._fits(words, totals.argmax(axis=0)) >= least_fit
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(predicted), score], ["lang", "score"]
        )

    def _fits(self, words: Words, predicted: np.ndarray) -> np.ndarray:
        """Return each text's fit ratio for its `predicted` language: about 1 if the prediction is correct."""
        word_indices, features = _extract_features(words.distinct, self.longest)
        gains, _ = self._summed_gains(word_indices, features, len(words.distinct))
        observed_gain = segment_sums(
            gains[np.repeat(predicted, words.sizes), words.codes], words.sizes
        )
        ngram_counts = segment_sums(
            np.bincount(word_indices, minlength=len(words.distinct))[words.codes],
            words.sizes,
        )
        return (observed_gain + _FIT_SMOOTHING) / (
            ngram_counts * self.usual_gain[predicted] + _FIT_SMOOTHING
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of gains."""
        gains = np.zeros((len(self.languages), len(words)))
        unmatched = np.arange(len(words))
        for order in (_WORD_FEATURE_ORDER, *range(self.longest, 0, -1)):
            totals, match_counts = self._summed_gains(
                *_extract_features(words.take(unmatched), order), len(unmatched)
            )
            gains[:, unmatched] = totals / np.maximum(match_counts, 1)
            unmatched = unmatched[match_counts == 0]
        return gains

    def _summed_gains(
        self, word_indices: np.ndarray, features: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a language-by-word matrix of summed gains, and the number of known features per word."""
        index, offsets = self._lookup
        positions = index.get_indexer(features)
        word_indices = word_indices[positions >= 0]
        positions = positions[positions >= 0]
        entries = concat_ranges(offsets[positions], self.sizes[positions])
        flat_indices = self.language[entries].astype(np.int64) * n_words + np.repeat(
            word_indices, self.sizes[positions]
        )
        totals = np.bincount(
            flat_indices, self.gain[entries], len(self.languages) * n_words
        )
        return totals.reshape(len(self.languages), n_words), np.bincount(
            word_indices, minlength=n_words
        )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.5,
    least_fit: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language meets the `min_score` and `least_fit` thresholds, preserving all columns.

    If the model has no trained languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(valid_utf8_text().rlike(r"\p{L}"))
    predictions = model.predict(
        docs.select(F.struct("*").alias("doc"), "text"), least_fit=least_fit
    )
    is_identified = (F.col("prediction.lang") != UNDETERMINED) & (
        F.col("prediction.score") >= min_score
    )
    return predictions.where(is_identified).select("doc.*")


def _sample_training_data(
    labelled: DataFrame, sample_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of (`language` index, `text`), at least one row each."""
    candidates = labelled.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", deterministic_rand("text")
    )
    stats = candidates.groupBy("lang").agg(F.sum(F.octet_length("text")), F.min("draw"))
    stats = sorted(stats.limit(MAX_LANGUAGES + 1).collect())
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = [
        (lang, i, max(sample_bytes / len(stats) / n_bytes, min_rate))
        for i, (lang, n_bytes, min_rate) in enumerate(stats)
    ]
    rates = create_local_dataframe(
        labelled.sparkSession, rates, "lang string, language long, rate double"
    )
    sample = (
        candidates.join(F.broadcast(rates), "lang")
        .where("draw <= rate")
        .select("language", "text")
        .distinct()
    )
    return [row["lang"] for row in stats], sample.coalesce(
        partition_count(sample_bytes, BLOCK_BYTES)
    )


def _words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and marks."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    return split_words(pc.utf8_lower(cleaned), NOT_ALPHABETIC)


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature of one order. For n-grams, words are space-padded on both sides."""
    if order == _WORD_FEATURE_ORDER or not len(words):
        return np.arange(len(words)), hash_words(words).view(np.int64)
    data, sizes = get_bytes_and_sizes(words)
    padded = np.insert(data, sizes_to_offsets(sizes), ord(" ")).tobytes().decode()
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    space_positions = np.flatnonzero(code_points == ord(" "))
    # Skip the padding for unigrams: a space alone says nothing about the language.
    margin = int(order == 1)
    counts = np.maximum(np.diff(space_positions) + 2 - order - 2 * margin, 0)
    starts = concat_ranges(space_positions[:-1] + margin, counts)
    hashes = np.full(len(starts), order, np.uint64)
    for offset in range(order):
        hashes = hashes * np.uint64(0xD1342543DE82EF95) + code_points[offset:][starts]
    return owners(counts), splitmix64_mix(hashes).view(np.int64)


def _count_features(batches: Batches, longest: int) -> Batches:
    for block in split_batches(batches):
        for language in pc.unique(block["language"]).to_pylist():
            words = _words(block["text"].filter(pc.equal(block["language"], language)))
            word_counts = np.bincount(words.codes)
            for order in range(longest + 1):
                word_indices, features = _extract_features(words.distinct, order)
                features, feature_indices = np.unique(features, return_inverse=True)
                counts = np.bincount(feature_indices, word_counts[word_indices]).astype(
                    np.int64
                )
                key_cols = {
                    "language": np.full(len(counts), language),
                    "order": np.full(len(counts), order),
                }
                yield pa.record_batch({**key_cols, "feature": features, "n": counts})
