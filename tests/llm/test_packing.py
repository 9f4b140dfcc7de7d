"""Tests for sequence packing: comparison with chunk-by-chunk bin packing, and round trips back to documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import read_parquet_rows
from tillhouse.llm import jobs
from tillhouse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_patterns,
)
from tillhouse.llm.texts import tokenizer_path


def validated_sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return each sequence's token count, after checking that sequence IDs and offsets have no gaps or overlaps."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_patterns_match_worst_fit_decreasing(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        if expected and min(expected) + length <= 20:
            expected[expected.index(min(expected))] += length
        else:
            expected.append(length)
    patterns = plan_patterns(Counter(lengths), 20)
    assert sorted(p.filled for p in patterns for _ in range(p.sequences)) == sorted(
        expected
    )
    assert sorted(
        size
        for p in patterns
        for size, count in p.runs
        for _ in range(count * p.sequences)
    ) == sorted(lengths)


def test_pattern_count_is_bounded_for_large_corpus():
    assert (
        len(
            plan_patterns({length: 10**12 // length for length in range(1, 1025)}, 1024)
        )
        <= 2048
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus"])
def test_packs_every_token_once_with_little_padding(spark, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    reference_tokenizer = Tokenizer.from_file(
        tokenizer_path(jobs.BYTE_LEVEL_VOCABULARY)
    )
    expected = Counter()
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected[
                doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids)
            ] += 1
    chunks = jobs.pack_documents(spark, data_dir).collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected
    assert np.mean(validated_sequence_lengths(chunks, 1024)) > 0.97 * 1024


def test_sequences_contain_chunks_followed_by_padding(awkward_docs, tokenizer):
    packed_df = pack_chunks(
        chunk_documents(
            awkward_docs.filter("doc_id < 15"), tokenizer, 16, end_id=50256
        ),
        16,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 16, pad_id=7).collect()
    }
    assert len(sequences) == len(validated_sequence_lengths(chunks, 16))
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[num_tokens:].tolist() == [7] * (
            16 - num_tokens
        )


def test_packs_equal_length_chunks_and_preserves_extra_columns(spark):
    df = spark.range(3000).selectExpr(
        "1 AS doc_id", "0 AS start", "10 AS length", "id AS rank", "'old' AS offset"
    )
    chunks = pack_chunks(df, 100).collect()
    assert validated_sequence_lengths(chunks, 100) == [100] * 300
    assert sorted(chunk.rank for chunk in chunks) == list(range(3000))


def test_layout_is_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS start", "id % 37 + 1 AS length"
    )
    assert sorted(pack_chunks(df, 64).collect()) == sorted(
        pack_chunks(df.repartition(5), 64).collect()
    )


@pytest.mark.parametrize("length", ["0", "9", "int(NULL)"])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_chunks(spark.sql(f"SELECT 1 AS doc_id, 0 AS start, {length} AS length"), 8)


def test_empty_input_returns_no_rows(no_docs):
    assert jobs.packing_layout(no_docs).collect() == []
