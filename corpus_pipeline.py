"""Pipeline that turns raw documents into a packing layout for training sequences.

Each stage consumes the output of the previous one. The filters run first because they need no shuffle and reduce
the input to deduplication. Both classifiers are trained on the labelled documents in the data directory, so rows
dropped by one stage do not affect the next stage's training data. Every stage except the last preserves all input
columns, regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import exact_dedup, jobs, simhash
from tillhouse.runtime import run_staged_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier rejects. Only the text is scored, and null is treated as empty."""
    return docs.filter(jobs.quality_score(spark, sf_dir) >= jobs.QUALITY.threshold)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Only the text is scored, and null is treated as empty."""
    return docs.filter(jobs.toxicity_score(spark, sf_dir) < jobs.TOXICITY.threshold)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text with whitespace runs collapsed, keeping one row with the smallest ID per group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest ID per connected component."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Null or empty text contributes only its end-of-text token."""
    return jobs.packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to shared storage as Parquet, read back, and retained until the next stage completes.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    return run_staged_steps(
        docs,
        [
            lambda df, stage_fn=stage_fn: stage_fn(spark, df, sf_dir)
            for _, stage_fn in STAGES
        ],
    )
