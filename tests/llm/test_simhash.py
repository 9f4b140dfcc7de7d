"""Test SimHash against a bitwise majority-vote reference and brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    ROWS,
    brute_force_components,
    min_ids_by_group,
    read_parquet_rows,
)
from tillhouse.llm import jobs
from tillhouse.llm.components import connected_components
from tillhouse.llm.simhash import (
    SimHashConfig,
    find_hamming_edges,
    drop_near_duplicates,
    near_duplicates,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(hashes: list[int], max_distance: int = 3) -> list[int]:
    return brute_force_components(
        len(hashes), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "awkward_corpus"])
def test_fingerprints_and_components_match_brute_force(spark, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    ids, texts = zip(
        *read_parquet_rows(data_dir, "documents", "doc_id", "text"), strict=True
    )
    hashes = [reference_simhash(text) for text in texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in hashes),
        min_ids_by_group(ids, reference_components(hashes)),
        strict=True,
    )
    assert Counter(
        map(tuple, jobs.find_near_duplicates(spark, data_dir).collect())
    ) == Counter(expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(cell_size=100, pivots=2),
        SimHashConfig(max_distance=1),
    ],
)
def test_hamming_edges_preserve_connectivity_in_skewed_cells(
    spark, nothing_is_small, settings
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(1500)
    )
    hashes = list(
        {rng.choice([centres[0], rng.choice(centres)]) ^ mask for mask in flip_masks}
    )
    signed_hashes = [value - (value >> 63 << 64) for value in hashes]
    nodes = spark.createDataFrame(
        list(enumerate(signed_hashes)), "id bigint, node bigint"
    ).coalesce(2)
    actual = {
        row.node: row.smallest
        for row in connected_components(
            nodes, find_hamming_edges(nodes, settings)
        ).collect()
    }
    assert [actual[node] for node in signed_hashes] == reference_components(
        hashes, settings.max_distance
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    nodes = spark.range(2000).selectExpr("id AS node", "-id AS id")
    edges = (
        spark.range(1, 1500)
        .filter("id != 200")
        .selectExpr("id AS a", "IF(id < 200, id - 1, 1499) AS b")
    )
    actual = {
        row.node: row.smallest for row in connected_components(nodes, edges).collect()
    }
    assert actual == {
        n: -199 if n < 200 else -1499 if 200 < n < 1500 else -n for n in range(2000)
    }


def test_deduplication_keeps_one_complete_row_per_component(awkward_docs):
    components = reference_components([reference_simhash(text) for _, text in ROWS])
    min_ids = dict(
        zip(
            components,
            min_ids_by_group([doc_id for doc_id, _ in ROWS], components),
            strict=True,
        )
    )
    deduplicated_df = drop_near_duplicates(awkward_docs)
    assert deduplicated_df.dtypes == awkward_docs.dtypes
    actual = [
        (components[ROWS.index(row[:2])], row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(min_ids.items())


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_rejects_cell_size_too_small_to_split():
    with pytest.raises(ValueError, match="cells"):
        SimHashConfig(max_distance=5, cell_size=16)
