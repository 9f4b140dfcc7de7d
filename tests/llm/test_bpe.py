"""Tests for byte-level BPE, using the `tokenizers` library as the reference implementation."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import executed_plan, read_parquet_rows
from tillhouse.llm import jobs
from tillhouse.llm.bpe import BytePairTokenizer, merge_symbols
from tillhouse.llm.texts import tokenizer_path


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(jobs.BYTE_LEVEL_VOCABULARY))


@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 4)),
)
def test_priority_queue_merge_matches_naive_bpe(text, ranks):
    expected = list(text)
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(expected, expected[1:]))
        if a + b in ranks
    ]:
        pos = min(candidates)[1]
        expected[pos : pos + 2] = [expected[pos] + expected[pos + 1]]
    merges = {
        (token[:i], token[i:]): (rank, token)
        for token, rank in ranks.items()
        for i in range(len(token))
    }
    assert merge_symbols(text, merges.get) == expected


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus"])
def test_token_ids_and_decoded_text_match_reference(spark, library, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    expected = Counter()
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        ] += 1
    assert (
        Counter(map(tuple, jobs.encode_and_decode(spark, data_dir).collect()))
        == expected
    )


def test_encoding_random_whitespace_and_unicode_matches_reference(
    spark, library, tokenizer
):
    rng = random.Random(0)
    common = [*"   \n\t\r\x1c\x85\xa0 'sdlt1.a", "<|endoftext|>"]
    rare = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(40))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*texts, " " * 1_100_000 + "x"]], "text string"
    ).coalesce(2)
    binary_ids_col = tokenizer.encode_into("text", pa.array, "binary")
    for text, ids, id_bytes in df.select(
        "text", tokenizer.encode("text"), binary_ids_col
    ).collect():
        assert ids == library.encode(text, add_special_tokens=False).ids, ascii(text)
        assert ids == np.frombuffer(id_bytes, "<u4").tolist(), ascii(text)


def test_decoding_arbitrary_ids_matches_reference(spark, library, tokenizer):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(i % 9)]
        for i in range(500)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [-5, None, 64]]], "ids array<int>"
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert [
        text for (text,) in df.select(tokenizer.decode("ids")).collect()
    ] == expected


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    df = spark.sql("SELECT string(X'61FF62') AS text")
    assert df.select(tokenizer.decode(tokenizer.encode("text"))).first()[0] == "a�b"


def test_empty_input_returns_no_rows(no_docs, tokenizer):
    assert no_docs.select(tokenizer.decode(tokenizer.encode("text"))).collect() == []


def test_encodes_text_once_without_shuffle(spark, sample_dir):
    plan = executed_plan(jobs.encode_and_decode(spark, sample_dir))
    assert plan.count("over_texts(") == 1 and "Exchange" not in plan


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, tokenizer_path("word_bpe_49k.json"))
