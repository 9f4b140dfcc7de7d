"""Test prefix token counts against encoding each prefix with the sentencepiece library."""

import copy
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import TEXTS, executed_plan, read_parquet_rows
from tillhouse.llm import jobs, token_counts
from tillhouse.llm.texts import tokenizer_path
from tillhouse.llm.token_counts import TokenCounter, longest_prefix, tokens_in_prefix


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=tokenizer_path(jobs.SENTENCEPIECE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def counter(spark) -> TokenCounter:
    return TokenCounter(spark, tokenizer_path(jobs.SENTENCEPIECE_VOCABULARY))


def reference_prefix_counts(tokenizer: SentencePieceProcessor, text: str) -> list[int]:
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


def test_prefix_counts_match_sentencepiece(spark, library, counter):
    rng = random.Random(0)
    pieces = [library.id_to_piece(n) for n in range(len(library))]
    symbols = [*"  \n\r\t=-.1", " " * 17, "=" * 33, "\U0001f9ff"]
    random_texts = [
        "".join(rng.choice(rng.choice([pieces, pieces, symbols])) for _ in range(12))
        for _ in range(1000)
    ]
    texts = [text for text in [*TEXTS, *random_texts] if len(text or "") < 1000]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, counts in texts_df.select(
        "text", counter.prefix_counts("text")
    ).collect():
        assert counts == reference_prefix_counts(library, text or ""), ascii(text)


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus"])
def test_document_token_counts_match_sentencepiece(spark, library, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    expected = Counter()
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        num_tokens = len(library.encode(text or ""))
        expected[doc_id, len((text or "").encode()), num_tokens, num_tokens > 4096] += 1
    assert (
        Counter(row[:4] for row in jobs.count_tokens(spark, data_dir).collect())
        == expected
    )


def test_prefix_lookups_handle_non_monotonic_counts(spark, library, counter):
    text = "Internationally understandable information"
    counts = reference_prefix_counts(library, text)
    assert counts != sorted(counts)
    counts_df = spark.range(-1, len(text) + 3).select(
        "id", counter.prefix_counts(F.lit(text)).alias("counts")
    )
    result_df = counts_df.select(
        "id",
        longest_prefix("counts", F.col("id")),
        tokens_in_prefix("counts", F.col("id")),
    )
    for n, prefix_length, num_tokens in result_df.collect():
        assert prefix_length == max(
            (end for end, count in enumerate(counts) if count <= n), default=None
        )
        assert num_tokens == len(library.encode(text[: max(n, 0)]))


def test_empty_input_returns_no_rows(no_docs, counter):
    assert no_docs.select(counter.prefix_counts("text")).collect() == []


def test_count_tokens_runs_in_one_pass_without_shuffle(spark, sample_dir):
    plan = executed_plan(jobs.count_tokens(spark, sample_dir))
    assert plan.count("over_texts(") == 1 and "Exchange" not in plan


def test_short_words_are_batched_and_cached_across_tasks(library, counter, monkeypatch):
    # Build synthetic words from vocabulary pieces and out-of-vocabulary characters.
    rng = random.Random(1)
    pieces = [library.id_to_piece(n) for n in range(259, len(library))]
    parts = [piece for piece in pieces if len(piece) < 9] + [
        "\U0001f9ff",
        "\x00",
        "\t",
    ] * 500
    texts = ["".join(rng.choices(parts, k=4)) for _ in range(3000)]
    expected = [reference_prefix_counts(library, text) for text in texts]
    vocabulary = copy.copy(counter._vocabulary.value)
    for disabled_method in ("_word_table", "_word_tables"):
        monkeypatch.setattr(token_counts._PrefixTables, disabled_method, None)
        assert (
            vocabulary.programme([text.encode() for text in texts]).to_pylist()
            == expected
        )
