"""Per-stage and end-to-end tests for the corpus pipeline."""

import re

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import ROWS, read_parquet_rows
from tillhouse.llm import jobs
from tillhouse.runtime import stage


def test_drops_low_quality_toxic_and_duplicate_documents_and_packs_the_rest(
    spark, larger_dir
):
    chunks_df = corpus_pipeline.run(spark, larger_dir)
    token_totals = (
        chunks_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length")).collect()
    )
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_totals
    )
    packed_ids = {row.doc_id for row in token_totals}

    texts = dict(read_parquet_rows(larger_dir, "documents", "doc_id", "text"))
    assert len(
        {re.sub(r"[\x20\x09-\x0D]+", " ", texts[doc_id]) for doc_id in packed_ids}
    ) == len(packed_ids)
    simhash_rows = jobs.find_near_duplicates(spark, larger_dir).collect()
    assert len(
        {row.fingerprint for row in simhash_rows if row.doc_id in packed_ids}
    ) == len(packed_ids)

    labels = read_parquet_rows(larger_dir, "labels", "doc_id", "quality", "toxic")
    canonical_ids = {row.component_id for row in simhash_rows}
    clean_retained = [
        doc_id in packed_ids
        for doc_id, good, toxic in labels
        if good and not toxic and doc_id in canonical_ids
    ]
    unwanted_retained = [
        doc_id in packed_ids
        for doc_id, good, toxic in labels
        if toxic or not good or doc_id not in canonical_ids
    ]
    assert sum(clean_retained) > 0.99 * len(clean_retained) and sum(
        unwanted_retained
    ) < 0.03 * len(unwanted_retained)


def test_stages_handle_edge_case_rows_and_empty_input(
    spark, awkward_docs, no_docs, sample_dir
):
    *filter_stages, (_, pack_fn) = corpus_pipeline.STAGES
    for _, stage_fn in filter_stages:
        filtered_df = stage(stage_fn(spark, awkward_docs, sample_dir))
        assert filtered_df.dtypes == awkward_docs.dtypes
        assert set() < {row[:2] for row in filtered_df.collect()} <= set(ROWS)
        assert stage_fn(spark, no_docs, sample_dir).collect() == []
    assert pack_fn(spark, awkward_docs, sample_dir).filter("start = 0").count() == len(
        ROWS
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, sample_dir, name).filter("false").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
