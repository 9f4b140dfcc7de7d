"""Compression-based toxicity classifier: toxic text compresses better with a dictionary trained on toxic text.

One zstandard dictionary is trained on toxic examples and one on non-toxic examples. Each window of a text is
compressed with both, and the size difference is its gain. Held-out examples calibrate the evidence (log-likelihood
ratio) for each gain, and the probability that a document is toxic given its highest-scoring span of windows. A toxic
passage therefore scores the same regardless of its position or the length of the document.

Insults make up a small share of a toxic text, so two steps reduce noise. Words are replaced with fixed-length
hashes, so that only whole words match and substrings cannot match by chance. Words with similar frequencies in both
classes are excluded from the training samples, so that the dictionaries differ only where the classes do.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from xxhash import xxh3_64_digest

from tillhouse.llm.examples import LABELS, TrainingExamples
from tillhouse.llm.texts import SliceFunction, decode_utf8, map_texts

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# zstandard stores a block raw unless it saves enough bytes, hiding single matches. This padding always saves enough.
_FILLER = b"-" * 32

# The zstandard trainer requires at least this many samples.
_BLANK_SAMPLES = [bytes(32)] * 8

_CALIBRATION_FOLDS = 5

# Sizes the deduplication hash table for a false positive rate of at most 1 in 8 word trigrams.
_SLOTS_PER_WORD = 8

# Thresholds, in bytes, for binning gains into evidence levels. A dictionary match saves about five bytes per word.
_GAIN_LEVELS = (0, 1, 7, 12)


@dataclass(frozen=True)
class CompressionConfig:
    """Settings for compression and for selecting each class's discriminative words.

    A word must be at least `least_ratio` times as frequent in that class as in the other. The significance threshold,
    a log-likelihood ratio, is selected from `significances` by log loss on held-out examples.
    """

    window_words: int = 32
    dictionary_bytes: int = 1 << 16
    least_ratio: float = 20.0
    significances: tuple[float, ...] = (6.0, 18.0)


class _CompressionGains:
    """Measures the bytes saved per window by the toxic dictionary relative to the non-toxic one."""

    def __init__(self, dictionaries: tuple[bytes, bytes], settings: CompressionConfig):
        self._window_words = settings.window_words
        self._ordinary, self._toxic = (
            self._compressor(content).compress for content in dictionaries
        )

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            window_log=21,
            hash_log=16,
            chain_log=16,
            search_log=3,
            min_match=6,
            strategy=zstandard.STRATEGY_GREEDY,
        )
        # Load as raw content so both dictionaries use the same entropy tables and sizes differ only due to matches.
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def levels(self, words: np.ndarray) -> np.ndarray:
        encoded = words.tobytes()
        window_bytes = self._window_words * words.itemsize
        windows = (
            encoded[start : start + window_bytes] + _FILLER
            for start in range(0, len(encoded), window_bytes)
        )
        gains = [
            len(self._ordinary(window)) - len(self._toxic(window)) for window in windows
        ]
        return np.searchsorted(_GAIN_LEVELS, gains, "right")


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: non-toxic and toxic dictionaries, evidence per gain level, and logistic coefficients."""

    settings: CompressionConfig
    dictionaries: tuple[bytes, bytes]
    evidence: np.ndarray
    curve: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null texts and texts without words get the lowest score."""
        return map_texts(text, self._scorer, "double")

    def _scorer(self) -> SliceFunction:
        gains = _CompressionGains(self.dictionaries, self.settings)

        def predict_probabilities(texts: list[bytes]) -> pa.Array:
            span_scores = [
                _max_subarray_sum(self.evidence[gains.levels(_hash_words(text))])
                for text in texts
            ]
            return pa.array(_sigmoid(_design_matrix(span_scores) @ self.curve))

        return predict_probabilities


class _DictionaryTrainer:
    """Trains dictionaries on any subset of the examples.

    Each word is counted once per text (document frequency), so no single text can make a word discriminative.
    """

    def __init__(
        self, texts: np.ndarray, labels: np.ndarray, settings: CompressionConfig
    ):
        self._texts = texts
        self._labels = labels
        self._settings = settings
        unique_words = [np.unique(words) for words in texts]
        self._text_of_use = np.repeat(
            np.arange(len(texts), dtype=np.int32), list(map(len, unique_words))
        )
        self._vocabulary = np.unique(np.concatenate(unique_words))
        self._word_of_use = np.concatenate(
            [
                self._vocabulary.searchsorted(words).astype(np.int32)
                for words in unique_words
            ]
        )

    def dictionaries(
        self, train_mask: np.ndarray, significance: float
    ) -> tuple[bytes, bytes]:
        masks = [
            (train_mask & (self._labels == label))[self._text_of_use]
            for label in LABELS
        ]
        counts = np.array(
            [
                np.bincount(self._word_of_use[mask], minlength=len(self._vocabulary))
                for mask in masks
            ]
        )
        totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        expected = np.maximum(counts.sum(axis=0), 1) * totals / totals.sum()
        is_significant = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=0
        ) >= significance
        rates = counts / totals
        is_discriminative = is_significant & (
            rates >= self._settings.least_ratio * rates[::-1]
        )
        return tuple(
            self._train(masks[label] & is_discriminative[label][self._word_of_use])
            for label in LABELS
        )

    def _train(self, occurrence_mask: np.ndarray) -> bytes:
        starts = np.flatnonzero(np.diff(self._text_of_use[occurrence_mask])) + 1
        texts = np.split(self._vocabulary[self._word_of_use[occurrence_mask]], starts)
        samples = [words.tobytes() for words in texts] + _BLANK_SAMPLES
        size = self._settings.dictionary_bytes
        return zstandard.train_dictionary(
            size, samples, k=32, d=8, split_point=1.0, steps=1
        ).as_bytes()

    def calibrate(self, significance: float) -> tuple[float, ToxicityModel]:
        """Calibrate a model on out-of-fold compression gains, and return the log loss and the model."""
        texts, labels = self._texts, self._labels
        levels = np.empty(len(texts), object)
        folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
        for fold in range(_CALIBRATION_FOLDS):
            gains = _CompressionGains(
                self.dictionaries(folds != fold, significance), self._settings
            )
            for held_out_index in np.flatnonzero(folds == fold):
                levels[held_out_index] = gains.levels(texts[held_out_index])

        non_toxic, toxic = (
            _level_frequencies(np.concatenate(levels[labels == label]))
            for label in LABELS
        )
        evidence = np.log(toxic / non_toxic)
        # Evidence must be non-decreasing in gain, and a gain of zero or less must never count toward toxicity.
        evidence[:2] = min(*evidence[:2], 0), min(evidence[1], 0)
        evidence = np.maximum.accumulate(evidence)
        features = _design_matrix(
            [_max_subarray_sum(evidence[window_levels]) for window_levels in levels]
        )
        weights = _fit_logistic_regression(features, labels)
        loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
        return loss, ToxicityModel(
            self._settings,
            self.dictionaries(folds >= 0, significance),
            evidence,
            weights,
        )


def train_toxicity_model(
    examples: TrainingExamples, settings: CompressionConfig = CompressionConfig()
) -> ToxicityModel:
    """Train and calibrate a model deterministically. If either class has no examples, every text scores 0."""
    texts, labels = _deduplicate_examples(
        [_hash_words(text) for text in examples.texts], examples.labels
    )
    class_counts = np.bincount(labels, minlength=len(LABELS))
    if not class_counts.all():
        return ToxicityModel(
            settings,
            (_FILLER, _FILLER),
            np.zeros(len(_GAIN_LEVELS) + 1),
            np.array([-np.inf, 0]),
        )
    trials = map(
        _DictionaryTrainer(texts, labels, settings).calibrate, settings.significances
    )
    _, model = min(trials, key=lambda trial: trial[0])
    # The classes were sampled separately, so correct the intercept to match the class prior of all labeled data.
    return replace(
        model,
        curve=model.curve
        + (examples.prior_log_odds - np.log(class_counts[1] / class_counts[0]), 0),
    )


def _hash_words(text: bytes) -> np.ndarray:
    words = decode_utf8(text).lower().encode().translate(_PUNCTUATION_TO_SPACES).split()
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)


def _deduplicate_examples(
    texts: list[np.ndarray], labels: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Drop texts that mostly repeat earlier ones. Duplicates of a toxic text would make its benign words look toxic."""
    seen = np.zeros(_SLOTS_PER_WORD * sum(map(len, texts)) + 1, bool)
    keep_mask = []
    for words in texts:
        trigrams = (words[:-2] + 3 * words[1:-1] + 7 * words[2:]) % len(seen)
        keep_mask.append(2 * seen[trigrams].sum() <= len(trigrams))
        seen[trigrams] = True
    return np.fromiter(texts, object)[keep_mask], np.array(labels, int)[keep_mask]


def _level_frequencies(levels: np.ndarray) -> np.ndarray:
    counts = np.bincount(levels, minlength=len(_GAIN_LEVELS) + 1) + 0.5
    return counts / counts.sum()


def _max_subarray_sum(evidence: np.ndarray) -> float:
    """Return the maximum sum over consecutive windows, or 0 if no sum is positive."""
    prefix_sums = np.append(0, evidence).cumsum()
    return (prefix_sums - np.minimum.accumulate(prefix_sums)).max()


def _design_matrix(span_scores: list[float]) -> np.ndarray:
    return np.column_stack([np.ones(len(span_scores)), span_scores])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
    num_iterations: int = 30,
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. The L2 penalty keeps weights finite under perfect separation."""
    weights = np.zeros(features.shape[1])
    for _ in range(num_iterations):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
    return weights
