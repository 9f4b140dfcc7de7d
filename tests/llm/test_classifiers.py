"""Tests for the quality and toxicity classifiers on held-out documents, injected passages and degenerate labels."""

import random
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ROWS, executed_plan, random_text, read_parquet_rows
from tillhouse.llm import jobs, quality
from tillhouse.llm.examples import TrainingExamples, sample_examples
from tillhouse.llm.quality import SubwordConfig, train_quality_model
from tillhouse.llm.toxicity import train_toxicity_model

# Made-up words that stand in for real insults.
INSULTS = ["blorf", "Snargle", "grumbo", "wazzock"]


def make_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, num_words).split()
    for i in rng.sample(range(num_words), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def make_examples(negatives: list[str], positives: list[str]) -> TrainingExamples:
    labels = [0] * len(negatives) + [1] * len(positives)
    return TrainingExamples(
        [text.encode() for text in negatives + positives],
        labels,
        (len(negatives), len(positives)),
    )


def score_texts(spark, score_col, texts: list) -> list[float]:
    return [
        row[0]
        for row in spark.createDataFrame([(text,) for text in texts], "text string")
        .select(score_col)
        .collect()
    ]


@pytest.mark.parametrize(
    ("job", "labelling", "least_recall"),
    [
        (jobs.score_quality, jobs.QUALITY, (0.97, 0.99)),
        (jobs.score_toxicity, jobs.TOXICITY, (0.99, 0.9)),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, larger_dir, job, labelling, least_recall
):
    scored_df = job(spark, larger_dir)
    assert executed_plan(scored_df).count(
        "over_texts("
    ) == 1 and "Exchange" not in executed_plan(scored_df)
    rows = {row.doc_id: row for row in scored_df.collect()}
    assert len(rows) == len(read_parquet_rows(larger_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows.values():
        assert held_out == (
            crc32(str(doc_id).encode()) % labelling.folds == labelling.held_out_fold
        )
        assert 0 <= score <= 1 and predicted == (score >= labelling.threshold)
    labels = read_parquet_rows(larger_dir, "labels", "doc_id", labelling.column)
    for target_class in (0, 1):
        correct = [
            rows[doc_id].predicted == label
            for doc_id, label in labels
            if label == target_class and rows[doc_id].held_out
        ]
        assert np.mean(correct) >= least_recall[target_class]


def test_sampling_excludes_held_out_fold_and_respects_limits(spark, sample_dir):
    texts = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    labels = read_parquet_rows(sample_dir, "labels", "doc_id", "quality")
    expected = sorted(
        (texts[doc_id].encode(), label)
        for doc_id, label in labels
        if crc32(str(doc_id).encode()) % 3 != 1
    )
    sample = jobs.QUALITY.examples(spark, sample_dir)
    assert sorted(zip(sample.texts, sample.labels, strict=True)) == expected

    capped = replace(jobs.QUALITY, rows_per_class=20, bytes_per_class=30_000).examples(
        spark, sample_dir
    )
    assert capped.class_sizes == sample.class_sizes
    for target_class in (0, 1):
        sizes = [
            len(text)
            for text, label in zip(capped.texts, capped.labels, strict=True)
            if label == target_class
        ]
        assert 0 < len(sizes) <= 20 and sum(sizes) <= 30_000


def test_sampling_handles_null_duplicate_and_conflicting_labels(spark, awkward_docs):
    rows = [
        (0, 0),
        (4, 1),
        (4, 1),
        (4, None),
        (5, 1),
        (6, 0),
        (6, 1),
        (7, None),
        (8, 2),
        (None, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, good int").withColumn(
        "text", F.lit("extra")
    )
    sample = sample_examples(
        awkward_docs, labels_df, "good", rows_per_class=10, bytes_per_class=10_000
    )
    assert sorted(zip(sample.texts, sample.labels, strict=True)) == [
        (b"", 0),
        (b"Two WORDS", 1),
        (b"one", 1),
    ]
    assert sample.class_sizes == (2, 2)


@pytest.mark.parametrize(
    "examples",
    [
        make_examples([], []),
        make_examples([], ["only ones"]),
        make_examples(["", "a"], ["", "b c d e"]),
    ],
)
def test_scores_all_texts_with_degenerate_training_data(
    spark, awkward_docs, no_docs, examples
):
    model = train_quality_model(examples, SubwordConfig(least_steps=100))
    score_cols = model.score(spark, "text"), train_toxicity_model(examples).score(
        "text"
    )
    scores_by_text = {
        text: scores
        for text, *scores in awkward_docs.select("text", *score_cols).collect()
    }
    assert (
        set(scores_by_text) == {text for _, text in ROWS}
        and scores_by_text[None] == scores_by_text[""]
    )
    assert all(
        0 <= score <= 1 for scores in scores_by_text.values() for score in scores
    )
    assert no_docs.select(*score_cols).collect() == []


def test_quality_score_is_softmax_of_mean_embedding_over_full_text(spark, monkeypatch):
    # Synthetic low-quality texts.
    negatives = [random_text(seed, 60).replace(" ", " | ") for seed in range(30)]
    model = train_quality_model(
        make_examples(negatives, [random_text(seed, 60) for seed in range(30, 60)])
    )
    texts = [
        random_text(99, 100),
        random_text(99, 5000) + random_text(98, 60_000).replace(" ", " | "),
    ]
    scores = score_texts(spark, model.score(spark, "text"), texts)
    assert scores[0] > 0.9 and scores[1] < 0.1

    monkeypatch.setattr(quality, "_CHARACTERS_AT_ONCE", 10**9)
    for text, score in zip(texts, scores, strict=True):
        vectors = model.embeddings[
            np.concatenate([*model.settings.buckets(text.encode())])
        ]
        exp_logits = np.exp(
            vectors.mean(axis=0, dtype=np.float64) @ model.output + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-6)


def test_detects_toxic_passage_at_any_position_without_overfitting_to_duplicates(spark):
    near_duplicates = [
        f"{make_toxic_text(7, 80)} lighthouse marmalade {i}" for i in range(40)
    ]
    toxic_texts = [make_toxic_text(seed, 80) for seed in range(60)] + near_duplicates
    model = train_toxicity_model(
        make_examples([random_text(seed, 80) for seed in range(100, 400)], toxic_texts)
    )
    long_text, passage = random_text(500, 50_000), "you SNARGLE, you blorf! grumbo###"
    clean_texts = [None, long_text, "lighthouse marmalade " * 5]
    scores = score_texts(
        spark,
        model.score("text"),
        [*clean_texts, passage, f"{passage} {long_text}", f"{long_text} {passage}"],
    )
    assert max(scores[:3]) < 0.1 and min(scores[3:]) > 0.5
