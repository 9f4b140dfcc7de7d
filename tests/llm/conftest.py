"""Shared corpus and tokenizer fixtures."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import edge_case_documents
from tillhouse.llm.bpe import BytePairTokenizer
from tillhouse.llm.jobs import BYTE_LEVEL_VOCABULARY
from tillhouse.llm.texts import tokenizer_path


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_corpus(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_documents(spark).coalesce(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_docs(spark: SparkSession, awkward_corpus: str) -> DataFrame:
    return spark.read.parquet(f"{awkward_corpus}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(awkward_docs: DataFrame) -> DataFrame:
    return awkward_docs.filter("false")


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> BytePairTokenizer:
    return BytePairTokenizer(spark, tokenizer_path(BYTE_LEVEL_VOCABULARY))
