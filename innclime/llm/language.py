"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, at the highest order with a match
(Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language identification",
2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innclime.llm.arrays import (
    Strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from innclime.llm.batches import (
    configure_worker_memory,
    iter_chunk_slices,
    map_chunks,
    sanitized_text,
)
from innclime.llm.words import (
    character_ngrams,
    dictionary_encode_lowercase,
    extract_letter_words,
)
from innclime.sources.folders import materialize, scratch_scope

UNDETERMINED = "und"

# A feature's ``order`` is its n-gram length, or this sentinel for a whole word.
_WORD_ORDER = 0
_COUNTS_SCHEMA = "lang string, order int, feature string, n bigint"
# Smoothing: a feature unseen in a language gets this fraction of the lowest retained frequency.
_UNSEEN_FRACTION = 0.1
# Each distinct word is processed once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 4 << 20
_BACKOFF_BATCH_WORDS = 1 << 14


@dataclass(frozen=True)
class _FeatureScores:
    """Log frequencies for one order, with a row per feature and a column per language."""

    features: pa.StringArray
    log_frequencies: np.ndarray

    def of(self, features: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the in-vocabulary features, and their scores."""
        indices = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        return indices >= 0, self.log_frequencies[indices[indices >= 0]]


@dataclass(frozen=True)
class LanguageModel:
    """Feature scores keyed by order, with ``languages`` sorted by descending training data size."""

    languages: list[str]
    scores: dict[int, _FeatureScores]

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the sum of the word scores for each text and language."""
        words = extract_letter_words(Strings.of(texts))
        unique_words, indices = dictionary_encode_lowercase(words.strings)
        scores = np.zeros((len(unique_words), len(self.languages)), np.float32)
        is_known, known_scores = self.scores[_WORD_ORDER].of(unique_words)
        scores[is_known] = known_scores
        oov_indices = np.flatnonzero(~is_known)
        for batch in np.array_split(
            oov_indices, 1 + len(oov_indices) // _BACKOFF_BATCH_WORDS
        ):
            scores[batch] = self._backed_off(unique_words.take(batch))
        return np.column_stack(
            [segment_sums(column[indices], words.offsets) for column in scores.T]
        )

    def _backed_off(self, words: pa.StringArray) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order in sorted(self.scores.keys() - {_WORD_ORDER}, reverse=True):
            ngrams, offsets = character_ngrams(words.take(unscored), order)
            is_known, known_scores = self.scores[order].of(ngrams)
            n_known = segment_sums(is_known, offsets)
            scores[unscored] = (
                segment_sums(known_scores, lengths_to_offsets(n_known))
                / np.maximum(n_known, 1)[:, None]
            )
            if not len(unscored := unscored[n_known == 0]):
                break
        return scores


def train(
    docs: DataFrame, max_ngram_length: int = 4, max_entries: int = 2_000_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of every ``text`` with a non-null ``lang``.

    The model is sent to every task, so it is capped at ``max_entries`` counts. Each language and
    order gets an equal quota, filled with its most frequent features. Rarer words are scored by
    their n-grams. Duplicate rows are all counted. The model is empty if there are no labelled words.
    """
    labelled = docs.filter(F.col("lang").isNotNull())
    texts = labelled.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    with scratch_scope():
        word_counts = materialize(
            _sum_counts(map_chunks(texts, _count_words, _COUNTS_SCHEMA, _CHUNK_BYTES))
        )
        vocabulary = word_counts.select("lang", F.col("feature").alias("text"), "n")
        ngram_counts = map_chunks(
            vocabulary,
            partial(_count_ngrams, max_ngram_length),
            _COUNTS_SCHEMA,
            1 << 20,
        )
        counts = word_counts.unionByName(materialize(_sum_counts(ngram_counts)))
        n_tables = word_counts.select("lang").distinct().count() * (
            max_ngram_length + 1
        )
        return _build_model(
            _select_top_features(counts, max_entries // max(n_tables, 1)).toArrow()
        )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model is
    empty. Ties go to the language with the most training text. All rows are preserved, and existing
    columns with either name are overwritten.
    """
    configure_worker_memory(docs.sparkSession)
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_scores = [
                model.log_likelihoods(texts[chunk])
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
            log_scores = np.concatenate(chunk_scores)
            best_lang = pa.array(model.languages).take(log_scores.argmax(axis=1))
            posterior = 1 / np.exp(
                log_scores - log_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = pc.match_substring_regex(texts, r"\pL")
            lang = pc.if_else(has_letter, best_lang, UNDETERMINED)
            score = pc.if_else(has_letter, posterior, 0.0)
            yield pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    predictions = docs.withColumn("lang_pred", predict(sanitized_text()))
    return predictions.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def _count_words(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = extract_letter_words(Strings.of(docs["text"]))
    unique_words, indices = dictionary_encode_lowercase(words.strings)
    return _count_features(
        docs["lang"],
        np.ones(len(docs)),
        words.offsets,
        unique_words,
        indices,
        _WORD_ORDER,
    )


def _count_ngrams(longest: int, words: pa.RecordBatch) -> pa.RecordBatch:
    count_batches = []
    for order in range(1, longest + 1):
        ngrams, offsets = character_ngrams(words["text"], order)
        encoded = ngrams.dictionary_encode()
        features = encoded.dictionary, encoded.indices.to_numpy()
        count_batches.append(
            _count_features(
                words["lang"], words["n"].to_numpy(), offsets, *features, order
            )
        )
    return pa.concat_batches(count_batches)


def _count_features(
    langs: pa.Array,
    weights: np.ndarray,
    offsets: np.ndarray,
    features: pa.Array,
    indices: np.ndarray,
    order: int,
) -> pa.RecordBatch:
    """Count the occurrences in ``features[indices]`` by language and feature, using row weights."""
    langs = langs.dictionary_encode()
    row_indices = offsets_to_parent_indices(offsets)
    n_langs = len(langs.dictionary)
    pair_ids = indices * np.int64(n_langs) + langs.indices.to_numpy()[row_indices]
    pairs = pa.array(pair_ids).dictionary_encode()
    feature_ids, lang_ids = np.divmod(pairs.dictionary.to_numpy(), n_langs)
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(lang_ids),
            "order": np.full(len(lang_ids), order, np.int32),
            "feature": features.take(feature_ids),
            "n": np.bincount(pairs.indices.to_numpy(), weights[row_indices]).astype(
                np.int64
            ),
        }
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n"))


def _select_top_features(counts: DataFrame, max_features: int) -> DataFrame:
    """Keep at most ``max_features`` per language and order, adding the unfiltered ``total`` count.

    The cutoff comes from a histogram of the counts, to avoid sorting a whole language in one task.
    """
    window = Window.partitionBy("lang", "order")
    histogram = counts.groupBy("lang", "order", "n").count()
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy(F.desc("n"))),
            "total": F.sum(F.col("count") * F.col("n")).over(window),
        }
    )
    within_limit = ranked.filter(F.col("rank") <= max_features)
    cutoffs = within_limit.groupBy("lang", "order", "total").agg(
        F.min("n").alias("least")
    )
    return (
        counts.join(F.broadcast(cutoffs), ["lang", "order"])
        .filter("n >= least")
        .drop("least")
    )


def _build_model(counts: pa.Table) -> LanguageModel:
    sizes = counts.group_by("lang").aggregate([("total", "max")])
    languages = sizes.sort_by([("total_max", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    scores = {}
    for order in {_WORD_ORDER, *counts["order"].unique().to_pylist()}:
        rows = counts.filter(pc.field("order") == order)
        features = rows["feature"].combine_chunks().dictionary_encode()
        frequencies = rows["n"].to_numpy() / rows["total"].to_numpy()
        unseen_frequency = _UNSEEN_FRACTION * frequencies.min(initial=1.0)
        matrix = np.full(
            (len(features.dictionary), len(languages)), unseen_frequency, np.float32
        )
        lang_indices = pc.index_in(rows["lang"], languages).to_numpy()
        matrix[features.indices.to_numpy(), lang_indices] = frequencies
        scores[order] = _FeatureScores(features.dictionary, np.log(matrix))
    return LanguageModel(languages.to_pylist(), scores)
