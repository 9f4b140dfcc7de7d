from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tillhouse.functions.dates import month_index, month_start, parse_date
from tillhouse.functions.numbers import (
    fraction_sort_key,
    growth_percent,
    min_count_for_share,
)
from tillhouse.operators import joins
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import (
    lead,
    group_max,
    number_rows,
    lag,
    running_sum,
    apply_range_partitioned_window,
)


@pytest.fixture
def fixed_partitions(spark):
    """Use six shuffle partitions with AQE coalescing disabled, so tests can inspect the row distribution."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 11 > 0 THEN id % 500 END AS key"
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    df = make_skewed_df(spark, 5_000)
    lookup_df = spark.range(300).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        collect_rows(lookup(df, {"key": lookup_df}, how, spread_by="id")),
        collect_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("nothing_is_small", "fixed_partitions")
def test_lookup_distributes_skewed_key_evenly_across_partitions(spark):
    joined_df = lookup(
        make_skewed_df(spark, 60_000),
        {"key": spark.range(500).toDF("key")},
        spread_by="id",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 6


def test_row_numbers_are_contiguous_regardless_of_sort_key_distribution(spark):
    values = [
        -(2**63),
        -(2**40) - 1,
        -1,
        0,
        *range(2**16 - 3, 2**16 + 3),
        2**40 - 1,
        2**40,
        2**63 - 1,
    ]
    rows = [
        (day, value) for day in (date(2025, 1, 1), date(2025, 1, 2)) for value in values
    ]
    numbered_df = number_rows(
        spark.createDataFrame(rows[::-1], "day date, value long"),
        ["day", "value"],
        "key",
        after=-5,
    )
    assert_same_rows(
        collect_rows(numbered_df),
        [(*row, key) for key, row in enumerate(rows, start=-4)],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_range_partitioned_window_matches_native_window(spark):
    df = make_skewed_df(spark, 3_000)
    value = F.hash("id") % 100
    window = Window.partitionBy("key").orderBy("id")
    native_cols = (
        F.sum(value).over(window),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    result_df = apply_range_partitioned_window(
        df,
        ["key"],
        ["id"],
        a=running_sum(value),
        b=lag(value),
        c=lead(value),
        d=group_max(value),
    )
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(
            df.select("*", *native_cols, F.max(value).over(Window.partitionBy("key")))
        ),
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    expected = {
        "1/2/2024": date(2024, 1, 2),
        "02/29/2024": date(2024, 2, 29),
        "2024-12-31": date(2024, 12, 31),
    }
    expected |= dict.fromkeys(
        [
            "2/29/2023",
            "2024-1-2",
            "1/2/24",
            "1/2/2024 ",
            "2024-01-02\n",
            "2024-01-02T00",
            "0/1/2024",
        ]
    )
    parsed_df = spark.createDataFrame(
        [(text,) for text in expected], "text string"
    ).select("text", parse_date("text"))
    assert dict(collect_rows(parsed_df)) == expected


def test_month_index_converts_back_to_month_start(spark):
    dates_df = spark.createDataFrame(
        [(date(2023, 12, 31),), (date(2024, 1, 1),), (date(1, 2, 3),)], "day date"
    )
    month_starts_df = dates_df.select("day", month_start(month_index("day")))
    assert all(start == day.replace(day=1) for day, start in month_starts_df.collect())


def test_growth_percent_rounds_once_half_away_from_zero(spark):
    cases = [
        ("200.01", "200"),
        ("199.99", "200"),
        ("-5", "-4"),
        ("5", "-4"),
        ("1e15", "0.01"),
    ]
    cases += [("20001000000000.01", "20000000000000.01")]
    rows = [(Decimal(value), Decimal(base)) for value, base in cases]
    amounts_df = spark.createDataFrame(
        [*rows, (Decimal(1), Decimal(0))], "value decimal(22,2), base decimal(22,2)"
    )
    expected = [
        (100 * (value - base) / base).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value, base in rows
    ]
    assert [
        row[0] for row in amounts_df.select(growth_percent("value", "base")).collect()
    ] == [*expected, None]


def test_min_count_for_share_uses_exact_arithmetic(spark):
    # In double precision, 0.07 * 100 is slightly greater than 7.
    counts_df = spark.createDataFrame(
        [(100,), (101,), (10**18,)], "whole long"
    ).select(min_count_for_share("whole", 0.07))
    assert collect_rows(counts_df) == [(7,), (8,), (7 * 10**16,)]


def test_fraction_sort_key_orders_values_beyond_double_precision(spark):
    base = 10**11
    fractions = [
        (base, base + 1, base - 1),
        (base, base, base),
        (base, base + 2, base - 2),
        (1, 3, 1),
        (3, 1, 1),
    ]
    sorted_df = spark.createDataFrame(fractions, "n long, a long, b long").orderBy(
        fraction_sort_key("n", "a", "b")
    )
    assert collect_rows(sorted_df) == sorted(
        fractions, key=lambda row: Fraction(row[0], row[1] * row[2])
    )


@pytest.mark.parametrize(("words", "most_flagged"), [(1 << 20, 1_200), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_regardless_of_saturation(
    spark, monkeypatch, words, most_flagged
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    lookup_df = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    flags = dict(
        collect_rows(
            joins.flag_bloom_matches(spark.range(20_000), lookup_df, ["id"], "flag")
        )
    )
    assert len(flags) == 20_000 and all(flags[key] for key in range(0, 20_000, 20))
    assert sum(flags.values()) <= most_flagged
