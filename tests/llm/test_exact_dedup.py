"""Tests for exact deduplication against an in-memory reference that groups texts by hash."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import ROWS, assert_matches_duckdb, min_ids_by_group
from tillhouse.llm import exact_dedup, golomb, jobs, jobs_sql
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    build_duplicate_candidate_filter,
)

IDS = [doc_id for doc_id, _ in ROWS]
DIGESTS = [
    sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
    for _, text in ROWS
]
KEEP_ID_BY_DIGEST = dict(zip(DIGESTS, min_ids_by_group(IDS, DIGESTS), strict=True))


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 9)))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(10_000 * 2**10, size=10_000))
    assert 8 * len(golomb.encode(values)) < 12 * len(values)


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus"])
def test_job_matches_reference_sql(spark, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    result_df = jobs.find_exact_duplicates(spark, data_dir)
    assert_matches_duckdb(
        result_df, data_dir, "documents", jobs_sql.EXACT_DUPLICATE_GROUPS
    )


@pytest.mark.parametrize("spare_bits", [10, -3])
def test_duplicate_groups_are_exact_despite_hash_collisions(awkward_docs, spare_bits):
    rows = exact_duplicates(awkward_docs, spare_bits=spare_bits).collect()
    expected = [
        (doc_id, KEEP_ID_BY_DIGEST[digest], DIGESTS.count(digest), digest)
        for doc_id, digest in zip(IDS, DIGESTS, strict=True)
    ]
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in rows
    ) == Counter(expected)
    assert Counter(
        (row.text_sha256, row.doc_id) for row in rows if row.kept
    ) == Counter(KEEP_ID_BY_DIGEST.items())


def test_keeps_one_row_per_group_and_preserves_schema(awkward_docs):
    deduped_df = drop_exact_duplicates(awkward_docs)
    assert deduped_df.dtypes == awkward_docs.dtypes
    assert Counter(
        (DIGESTS[ROWS.index(row[:2])], row.doc_id) for row in deduped_df.collect()
    ) == Counter(KEEP_ID_BY_DIGEST.items())


def test_handles_skewed_duplicate_group(spark, nothing_is_small):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'common', string(id)) AS text"
    )
    expected = [
        (doc_id, 1, 2000, doc_id == 1) if doc_id % 3 == 1 else (doc_id, doc_id, 1, True)
        for doc_id in range(6000)
    ]
    assert sorted(row[:4] for row in exact_duplicates(docs).collect()) == expected


def test_candidate_filter_has_few_false_positives_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_HASHES_PER_SENDING", 1000)
    df = spark.range(0, 150_000, 1, 10).selectExpr("id % 149000 AS value")
    is_candidate = build_duplicate_candidate_filter(df, F.col("value"))
    candidates = df.filter(is_candidate).collect()
    assert (
        sum(value < 1000 for (value,) in candidates) == 2000 and len(candidates) < 2200
    )
    assert (
        df.repartition(4)
        .withColumn("suspect", is_candidate)
        .filter("suspect AND value < 1000")
        .count()
        == 2000
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
