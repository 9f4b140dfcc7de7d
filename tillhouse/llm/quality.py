"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2016).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the mean
of its embeddings, which a softmax layer turns into a probability. Training runs stochastic gradient descent in NumPy
on a bounded sample. Scoring is a column expression over full texts, with a broadcast sized by the embedding table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillhouse.llm.examples import LABELS, TrainingExamples
from tillhouse.llm.texts import decode_utf8, map_texts

# Fibonacci hashing multiplier: odd and near 2 ** 32 divided by the golden ratio, to mix values into the high bits.
_SPREAD = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class SubwordConfig:
    """Model and training hyperparameters. Training runs for `epochs`, or longer if needed to reach `least_steps`."""

    bucket_bits: int = 19
    dimensions: int = 8
    shortest_ngram: int = 2
    longest_ngram: int = 4
    epochs: int = 3
    least_steps: int = 3000
    learning_rate: float = 0.2
    seed: int = 0

    def buckets(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hash bucket IDs of a text's features, one block at a time. Case and punctuation are preserved."""
        shift = 32 - self.bucket_bits
        word_hashes = np.fromiter(map(crc32, text.split()), np.uint32)
        # Hashing bigrams by difference maps all repeated words to one bucket, so repetition generalizes across words.
        yield np.append(word_hashes, np.diff(word_hashes)) * _SPREAD >> shift
        padded = f" {decode_utf8(text)} "
        for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
            block = padded[start : start + _CHARACTERS_AT_ONCE + self.longest_ngram - 1]
            code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
            ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
            for length in range(1, self.longest_ngram + 1):
                ngram_hashes = (ngram_hashes[:-1] + code_points[length - 1 :]) * _SPREAD
                if length >= self.shortest_ngram:
                    yield ngram_hashes[:_CHARACTERS_AT_ONCE] >> shift


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: one embedding per hash bucket, plus the softmax weights and bias for labels 0 and 1."""

    settings: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text. Null text is scored as an empty string."""
        # The output layer is linear, so applying it to the embeddings up front leaves one scalar per feature to average.
        margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        settings, bias = self.settings, self.bias

        def predict_proba(text: bytes) -> float:
            margin_sum, num_features = 0.0, 0
            for bucket_ids in settings.buckets(text):
                margin_sum += margins.value.take(bucket_ids).sum(dtype=np.float64)
                num_features += len(bucket_ids)
            return _softmax(bias + (0, margin_sum / max(num_features, 1)))[1]

        return map_texts(
            text,
            lambda: lambda texts: pa.array(map(predict_proba, texts), pa.float64()),
            "double",
        )


def train_quality_model(
    examples: TrainingExamples, settings: SubwordConfig = SubwordConfig()
) -> QualityModel:
    """Fit the model deterministically. If either class has no examples, the model always predicts the class prior."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, len(LABELS))
    ).astype(np.float32)
    class_counts = np.bincount(examples.labels, minlength=len(LABELS))
    if not class_counts.all():
        return QualityModel(
            settings, embeddings, output_weights, np.array([0, examples.prior_log_odds])
        )

    epochs = max(settings.epochs, math.ceil(settings.least_steps / class_counts.sum()))
    example_order = np.concatenate(
        [rng.permutation(class_counts.sum()) for _ in range(epochs)]
    )
    for step, index in enumerate(example_order):
        bucket_ids, counts = np.unique(
            np.concatenate([*settings.buckets(examples.texts[index])]),
            return_counts=True,
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(bucket_ids, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(doc_embedding @ output_weights)
        error[examples.labels[index]] -= 1
        error *= settings.learning_rate * (1 - step / len(example_order))
        # Scale the update so the mean embedding moves by the same amount regardless of text length.
        embeddings[bucket_ids] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(doc_embedding, error)

    # The classes were sampled separately, so the bias restores the prior odds of the full label set.
    bias = np.array(
        [0, examples.prior_log_odds - math.log(class_counts[1] / class_counts[0])]
    )
    return QualityModel(settings, embeddings, output_weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
