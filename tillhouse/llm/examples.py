"""Labelled examples for the classifiers: a deterministic held-out fold and a size-limited training sample."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import utf8
from tillhouse.runtime import stage

LABELS = (0, 1)


@dataclass(frozen=True)
class TrainingExamples:
    """Untruncated `texts`, their `labels`, and the number of labelled documents per class before sampling."""

    texts: list[bytes]
    labels: list[int]
    class_sizes: tuple[int, int]

    @property
    def prior_log_odds(self) -> float:
        """Log odds of label 1 across all labelled documents, with add-one smoothing to handle empty classes."""
        return math.log((self.class_sizes[1] + 1) / (self.class_sizes[0] + 1))


def is_held_out(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id, cast to string, assigns it to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    rows_per_class: int,
    bytes_per_class: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TrainingExamples:
    """Sample labelled documents in id-hash order until each class reaches its row or byte limit.

    Documents are deduplicated by id, keeping the lexicographically smallest text. Labels other than 0 and 1 are
    ignored, as are null ids, ids with conflicting labels, and texts larger than a quarter of `bytes_per_class`.
    """
    valid = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    valid = valid.filter(
        F.col("id").isNotNull() & F.col("label").isin(*LABELS)
    ).groupBy("id")
    valid = stage(
        valid.agg(
            F.min("label").alias("label"), F.max("label").alias("highest")
        ).filter("label = highest")
    )
    class_sizes = dict(valid.groupBy("label").count().collect())

    hashed = valid.select("id", "label", F.xxhash64("id").alias("turn"))
    neg, pos = (
        hashed.filter(F.col("label") == label).orderBy("turn").limit(rows_per_class)
        for label in LABELS
    )
    texts = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    texts = texts.join(F.broadcast(neg.union(pos)), "id").filter(
        F.length("text") <= bytes_per_class // 4
    )
    sampled = stage(texts.groupBy("label", "turn").agg(F.min("text").alias("text")))

    remaining_bytes = dict.fromkeys(LABELS, bytes_per_class)
    hash_cutoff = dict.fromkeys(LABELS)
    for label, id_hash, size in sorted(
        sampled.select("label", "turn", F.length("text")).collect()
    ):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            hash_cutoff[label] = id_hash
    within_budget = F.col("turn") <= F.when(
        F.col("label") == 1, hash_cutoff[1]
    ).otherwise(hash_cutoff[0])
    rows = sorted(
        sampled.filter(within_budget).select("turn", "label", "text").collect()
    )
    sizes = (class_sizes.get(0, 0), class_sizes.get(1, 0))
    return TrainingExamples(
        [bytes(row.text) for row in rows], [row.label for row in rows], sizes
    )
