"""A small edge-case corpus and shared test helpers. All texts are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "id row doc key size part shard slot rank node fingerprint suspect score predicted label ids length offset "
    "sequence_id pieces kept _salt _range"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "an er in on re st th ing ou ha".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two\twords",
    "two  words",
    " two words ",
    "two words \x1c\x85",
    "it's we'LL they've 'd 12345 ٣٤ ½ a_b\x00c",
    "Ünïcödé É é é 日本語 🙂👩‍👩‍👧 \U000323b0x ▁ �",
    "a<|endoftext|> b <|endoftext|><|endoftext|><|endof <s> </s><unk> <0x41>",
    "lines\n\n\n  indented \n\r\n" + " " * 70 + "end   ",
    "a" * 3001,
    random_text(1, 400),
    random_text(1, 400).replace(" ", "\n", 5),
    random_text(1, 400) + " more",
    random_text(2, 70_000),
]

# One row per text, plus a duplicate row, a duplicate text under another ID, one ID with two texts, and null IDs.
ROWS = [
    *enumerate(TEXTS),
    (4, "one"),
    (-7, TEXTS[15]),
    (5, random_text(3, 50)),
    (None, "one"),
    (None, random_text(4, 50)),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a documents DataFrame from `ROWS`, with a null `lang` and extra columns to test name collisions."""
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    docs = docs.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return docs.withColumns(
        {name: F.lit("extra") for name in (*CLASHING_COLUMNS, "dotted.name")}
    )


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_matches_duckdb(
    df: DataFrame, data_dir: str, table_name: str, sql: str
) -> None:
    """Assert that column names and rows match a DuckDB query over one table in `data_dir`, ignoring row order."""
    with duckdb.connect() as connection:
        expected = connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        ).sql(sql)
        assert df.columns == expected.columns
        assert Counter(map(tuple, df.collect())) == Counter(expected.fetchall())


def brute_force_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component, using BFS over all pairs."""
    component_ids = [-1] * num_nodes
    for start in range(num_nodes):
        frontier = [start] if component_ids[start] < 0 else []
        for node in frontier:
            component_ids[node] = start
            for other in range(num_nodes):
                if component_ids[other] < 0 and has_edge(node, other):
                    component_ids[other] = start
                    frontier.append(other)
    return component_ids


def min_ids_by_group(ids: list, groups: list) -> list:
    """Return the smallest non-null ID in each item's group, or None if the group has none."""
    min_ids = {}
    for item_id, group in zip(ids, groups, strict=True):
        if item_id is not None:
            min_ids[group] = min(item_id, min_ids.get(group, item_id))
    return [min_ids.get(group) for group in groups]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
