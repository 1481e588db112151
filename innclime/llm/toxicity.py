"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

Each sentence is scored by a logistic model over its hashed words and their character n-grams. The
document score is the noisy-or of the sentence scores, ``1 - prod(1 - p)``. Only documents are
labelled; the noisy-or gradient attributes each label to the sentences that best explain it, so the
trained model can identify them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innclime.llm.arrays import (
    Strings,
    group_offsets,
    hash_strings,
    to_list_array,
    offsets_to_parent_indices,
    segment_sums,
)
from innclime.llm.batches import (
    configure_worker_memory,
    iter_chunk_slices,
    sanitized_text,
)
from innclime.llm.words import (
    character_ngrams,
    dictionary_encode_lowercase,
    flag_characters,
    extract_letter_words,
)

# Characters that end a sentence: line breaks, and full stops in Latin, CJK, Arabic and Indic text.
_SENTENCE_ENDS = "\n\r.!?…。！？؟।"
_NGRAM_LENGTHS = (4, 6)
_N_WEIGHTS = 1 << 20
_CHUNK_BYTES = 2 << 20
_WORD_BATCH_SIZE = 1 << 15
# Log-odds of a sentence with no toxic features, low enough that a book-length text scores as clean.
_BIAS = -12.0
# A feature must be this many times as frequent in toxic texts as in others to count as a signal.
_MIN_LIFT = 3
_LEARNING_RATE = 0.3
_MOMENTUM = 0.8
_RECOVERY = 1.2
# A feature is updated at half the learning rate when it has this many misclassified documents.
_HALF_RATE_EVIDENCE = 4.0
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<start: bigint, text: string, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's log-odds are a fixed bias plus its words' feature weights."""

    weights: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 12 << 20,
    steps: int = 50,
    sparsity: float = 1.0,
) -> ToxicityModel:
    """Fit the model to a bounded sample of the documents that have a ``toxic`` label of 0 or 1.

    Whole texts are sampled by a hash of their ID, up to ``max_documents`` and ``max_bytes``, with
    half of each limit per label. ``sparsity`` scales the L1 penalty on the weights. Rows with no ID
    or label are ignored, and an ID with both labels counts as toxic. If there are no toxic
    examples, the model flags nothing as toxic.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("toxic", "ascending"), ("rank", "ascending")])
        bags = _SentenceBags(sample["text"].combine_chunks())
        weights = _fit(bags, sample["toxic"].to_numpy() == 1, steps, sparsity).weights
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    configure_worker_memory(docs.sparkSession)
    sample = _sample_by_label(docs, labels, max_documents // 2, max_bytes // 2)
    fitted = (
        sample.groupBy().applyInArrow(fit, "feature bigint, weight float").toArrow()
    )
    model = ToxicityModel(np.zeros(_N_WEIGHTS, np.float32))
    model.weights[fitted["feature"].to_numpy()] = fitted["weight"].to_numpy()
    return model


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add a document-level ``score`` for each ``text``, along with its ``offending`` sentences.

    A sentence is offending if it reaches the threshold or has the top score in a text that does.
    Each has a ``start`` in UTF-8 bytes, a ``text`` and a ``score``. A text that is null or has no
    words scores 0. No rows are dropped; existing output columns are overwritten.
    """
    configure_worker_memory(docs.sparkSession)
    scored = docs.withColumn("score", _prediction_column(model, threshold))
    return scored.withColumns(
        {"score": F.col("score.score"), "offending": F.col("score.offending")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    configure_worker_memory(docs.sparkSession)
    return docs.filter(_prediction_column(model, threshold)["score"] < threshold)


class _SentenceBags:
    """A batch of texts as bags of tokenized sentences, with hashed features per distinct word."""

    def __init__(self, texts: pa.Array):
        self.texts = Strings.of(texts)
        words = extract_letter_words(self.texts)
        vocab, self._words = dictionary_encode_lowercase(words.strings)

        terminators = np.flatnonzero(
            flag_characters(self.texts.data, _SENTENCE_ENDS.__contains__)
        )
        boundaries = np.sort(np.concatenate((terminators + 1, self.texts.offsets)))
        next_boundary = np.searchsorted(boundaries, words.positions, side="right")
        self._word_offsets = group_offsets(next_boundary)
        self.starts = words.positions[self._word_offsets[:-1]]
        self.ends = boundaries[next_boundary[self._word_offsets[:-1]]]
        self.sentence_offsets = np.searchsorted(self.starts, self.texts.offsets)

        hashes = [~hash_strings(vocab)]
        word_ids = [np.arange(len(vocab))]
        for batch_start, length in product(
            range(0, len(vocab), _WORD_BATCH_SIZE), _NGRAM_LENGTHS
        ):
            ngrams, offsets = character_ngrams(
                vocab.slice(batch_start, _WORD_BATCH_SIZE), length
            )
            encoded = ngrams.dictionary_encode()
            hashes.append(hash_strings(encoded.dictionary)[encoded.indices.to_numpy()])
            word_ids.append(batch_start + offsets_to_parent_indices(offsets))
        self._features = np.concatenate(
            [(part % _N_WEIGHTS).astype(np.int32) for part in hashes]
        )
        self._feature_owners = np.concatenate(word_ids, dtype=np.int32)

    def log_odds(self, model: ToxicityModel) -> np.ndarray:
        """Return the log-odds that each sentence is toxic."""
        word_weights = np.bincount(
            self._feature_owners, model.weights.take(self._features)
        )
        return _BIAS + segment_sums(word_weights.take(self._words), self._word_offsets)

    def hazards(self, log_odds: np.ndarray) -> np.ndarray:
        """Return ``-log prod(1 - p)`` over each text's sentences.

        The noisy-or is ``1 - exp(-hazard)``.
        """
        return segment_sums(np.logaddexp(0, log_odds), self.sentence_offsets)

    def weight_gradient(self, sentence_grad: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient from the sentence log-odds to the weights."""
        word_grad = np.bincount(
            self._words, np.repeat(sentence_grad, np.diff(self._word_offsets))
        )
        return self._by_feature(word_grad)

    def association(self, is_positive: np.ndarray) -> np.ndarray:
        """Return each feature's log-likelihood ratio of being overrepresented in positive texts."""
        word_to_text = offsets_to_parent_indices(
            self._word_offsets[self.sentence_offsets]
        )
        packed_pairs = np.sort(word_to_text << 32 | self._words)
        text_ids, word_ids = np.divmod(
            packed_pairs[group_offsets(packed_pairs)[:-1]], 1 << 32
        )
        observed = self._by_feature(np.bincount(word_ids, is_positive[text_ids]))
        weighted_positives = _MIN_LIFT * is_positive[text_ids].sum()
        share = weighted_positives / (
            weighted_positives + (~is_positive[text_ids]).sum() + 1
        )
        expected = self._by_feature(np.bincount(word_ids)) * share
        excess = np.maximum(observed - expected, 0)
        return observed * np.log1p(excess / np.maximum(expected, 1e-9)) - excess

    def _by_feature(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features, word_values.take(self._feature_owners), _N_WEIGHTS
        )


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows and ``max_bytes`` of ``text`` per label, adding ``rank``."""
    targets = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    targets = targets.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    targets = targets.join(docs.select("doc_id"), "doc_id", "semi")
    id_hash = F.xxhash64("doc_id")
    clean, toxic = (
        targets.filter(F.col("toxic") == n).orderBy(id_hash).limit(max_rows)
        for n in (0, 1)
    )

    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    texts = texts.withColumn("text", sanitized_text()).filter(
        F.octet_length("text") <= max_bytes
    )
    window = Window.partitionBy("toxic").orderBy(id_hash, "text")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = texts.withColumns(
        {
            "rank": F.count("*").over(window),
            "size": F.sum(F.octet_length("text")).over(window),
        }
    )
    return ranked.filter((F.col("rank") <= max_rows) & (F.col("size") <= max_bytes))


def _fit(
    bags: _SentenceBags, is_toxic: np.ndarray, steps: int, sparsity: float
) -> ToxicityModel:
    """Minimize the document-level log loss using gradient descent with momentum.

    Weights are non-negative, so benign words cannot offset toxic ones. A feature's penalty
    decreases with its association, which avoids overfitting to rare words in a single toxic
    document. A step that would increase the loss is rejected, which resets the momentum and halves
    the learning rate.
    """
    penalty = sparsity / np.maximum(bags.association(is_toxic), 1e-3) ** 2
    n_sentences = np.diff(bags.sentence_offsets)
    model = candidate = ToxicityModel(np.zeros(_N_WEIGHTS))
    best_loss = np.inf
    rate = _LEARNING_RATE
    velocity = 0.0
    direction = 0.0
    for _ in range(steps):
        log_odds = bags.log_odds(candidate)
        hazard = np.maximum(bags.hazards(log_odds), np.exp(_BIAS))
        text_scores = -np.expm1(-hazard)
        loss = (
            np.where(is_toxic, -np.log(text_scores), hazard).sum()
            + penalty @ candidate.weights
        )
        if loss < best_loss:
            model = candidate
            best_loss = loss
            rate = min(rate * _RECOVERY, _LEARNING_RATE)
            hazard_grad = np.where(is_toxic, 1 - 1 / text_scores, 1.0)
            sentence_grad = np.repeat(hazard_grad, n_sentences) * _sigmoid(log_odds)
            evidence = bags.weight_gradient(np.abs(sentence_grad)) + _HALF_RATE_EVIDENCE
            direction = -(bags.weight_gradient(sentence_grad) + penalty) / evidence
        else:
            rate, velocity = rate / 2, 0.0
        velocity = _MOMENTUM * velocity + rate * direction
        candidate = ToxicityModel(np.maximum(model.weights + velocity, 0))
    return ToxicityModel(model.weights.astype(np.float32))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _prediction_column(model: ToxicityModel, threshold: float) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = iter_chunk_slices(texts, _CHUNK_BYTES)
            yield pa.concat_arrays(
                [
                    _predict_batch(_SentenceBags(texts[chunk]), model, threshold)
                    for chunk in chunks
                ]
            )

    return predict(sanitized_text())


def _predict_batch(
    bags: _SentenceBags, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    log_odds = bags.log_odds(model)
    text_scores = -np.expm1(-bags.hazards(log_odds))
    sentence_scores = _sigmoid(log_odds)
    text_ids = offsets_to_parent_indices(bags.sentence_offsets)
    max_scores = np.zeros(len(text_scores))
    np.maximum.at(max_scores, text_ids, sentence_scores)
    cutoffs = np.where(
        text_scores >= threshold, np.minimum(max_scores, threshold), np.inf
    )
    flagged = np.flatnonzero(sentence_scores >= cutoffs[text_ids])
    sentences = pa.StructArray.from_arrays(
        [
            bags.starts[flagged] - bags.texts.offsets[text_ids[flagged]],
            bags.texts.cut(bags.starts[flagged], bags.ends[flagged])
            .to_arrow()
            .cast(pa.string()),
            sentence_scores[flagged],
        ],
        ["start", "text", "score"],
    )
    offending = to_list_array(
        sentences, np.searchsorted(flagged, bags.sentence_offsets)
    )
    return pa.StructArray.from_arrays([text_scores, offending], ["score", "offending"])
