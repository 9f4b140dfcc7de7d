"""Order-dependent operations that avoid processing a whole table, or one large group, in a single task.

A standard window sorts each partition in one task. Here the data is first range-partitioned into similar-sized ranges.
Windows run within each range, and one summary row per range propagates counts and adjacent values across boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.constants import array_literal
from tillhouse.runtime import (
    is_small,
    get_shuffle_partitions,
    stage,
    stage_unless_small,
)

# Multiple ranges per task reduce skew when ranges are hashed to tasks. Each staged range writes one file.
_RANGES_PER_TASK = 16
_STAGED_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 5


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    ordered_like: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive bigint row number starting at `after` + 1. The `order_by` key must be unique and non-null.

    Range boundaries are estimated once and embedded in the plan as literals, so range assignment is deterministic
    across scans and task retries, and a poor estimate can only cause skew. The sort columns are scanned several
    times, so callers should either stage expensive input or pass a cheaper DataFrame with exactly the same values
    in those columns as `ordered_like`. Input that passes `is_small` is numbered in a single partition.
    """
    scan_df = rows if ordered_like is None else ordered_like
    if is_small(scan_df):
        # Repartition expensive input: coalesce would move its upstream computation into the single task too.
        single_partition_df = (
            rows.coalesce(1) if ordered_like is None else rows.repartition(1)
        )
        sorted_df = single_partition_df.sortWithinPartitions(*order_by)
        return sorted_df.withColumn(
            output_col, F.monotonically_increasing_id() + after + 1
        )
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    range_count = _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    with_range_id = _ranges(scan_df, sort_key, range_count)

    range_sizes = dict(with_range_id(scan_df).groupBy("_range").count().collect())
    offsets = list(
        accumulate((range_sizes.get(i, 0) for i in range(range_count)), initial=after)
    )
    offset = F.get(array_literal(offsets, "array<bigint>"), "_range")
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        with_range_id(rows)
        .withColumn(output_col, offset + local_row_number)
        .drop("_range")
    )


def _ranges(
    rows: DataFrame, sort_key: str, range_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds a `_range` ID by sort key. A fixed number of samples per range balances sizes."""
    keys = rows.selectExpr(f"{sort_key} AS key")
    sample_df = keys.sample(
        min(1.0, range_count * _SAMPLES_PER_RANGE / max(keys.count(), 1)), seed=0
    )
    sorted_keys = [
        row.asDict(recursive=True)["key"] for row in sorted(sample_df.collect())
    ]
    bounds = (
        [
            sorted_keys[i * len(sorted_keys) // range_count]
            for i in range(1, range_count)
        ]
        if sorted_keys
        else []
    )
    bounds_array = array_literal(bounds, f"array<{keys.dtypes[0][1]}>")

    def with_range_id(df: DataFrame) -> DataFrame:
        # Binary search with one projection per step: projections use codegen, while a lambda is interpreted per row.
        df = df.withColumns({"_key": F.expr(sort_key), "_range": F.lit(0)})
        range_id = F.col("_range")
        for step in (2**power for power in reversed(range(len(bounds).bit_length()))):
            at_or_above_bound = F.get(bounds_array, range_id + (step - 1)) <= F.col(
                "_key"
            )
            df = df.withColumn(
                "_range", range_id + F.when(at_or_above_bound, step).otherwise(0)
            )
        return df.drop("_key")

    return with_range_id


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into the four steps used by `apply_range_partitioned_window`.

    `within` runs over a group's rows in one range, and `summarize` aggregates those rows, given their sort key.
    `carry` runs over the group's per-range summaries, and `combine` merges the results of `within` and `carry`.
    """

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowFunction:
    """Build a cumulative sum per group, including the current row. `value` must be non-null."""
    return WindowFunction(
        within=lambda rows: F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize=lambda _: F.sum(value),
        carry=lambda range_sums, window: F.sum(range_sums).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def group_max(value: Column) -> WindowFunction:
    """Build a window function that returns the maximum value in the group."""

    def unbounded_max(values: Column, window: WindowSpec) -> Column:
        return F.max(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowFunction(
        within=lambda rows: unbounded_max(value, rows),
        summarize=lambda _: F.max(value),
        carry=unbounded_max,
        combine=F.greatest,
    )


def lag(value: Column) -> WindowFunction:
    """Build a one-row lag within the group. `value` must be non-null; wrapping it in a struct guarantees this."""
    return WindowFunction(
        within=F.lag(value).over,
        summarize=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda last_values, window: F.lag(last_values).over(window),
        combine=F.coalesce,
    )


def lead(value: Column) -> WindowFunction:
    """Build a one-row lead within the group. `value` must be non-null; wrapping it in a struct guarantees this."""
    return WindowFunction(
        within=F.lead(value).over,
        summarize=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first_values, window: F.lead(first_values).over(window),
        combine=F.coalesce,
    )


def apply_range_partitioned_window(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **functions: WindowFunction,
) -> DataFrame:
    """Add one column per window function, over groups of any size. `order_by` must be unique within a group."""
    rows = stage_unless_small(rows)
    if is_small(rows):
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return rows.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )

    # Staging materializes the range assignment, so both passes below stay consistent across task retries.
    range_count = _STAGED_RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ranged_df = rows.repartitionByRange(range_count, *group_by, *order_by)
    ranged_df = stage(
        ranged_df.withColumn("_range", F.spark_partition_id())
    ).withColumn("_group", F.struct(*group_by))

    # Only groups that span a range boundary need carry values, so at most two rows per range are broadcast.
    group_window = Window.partitionBy("_group")
    carry_cols = (
        f.carry(F.col(name), group_window.orderBy("_range")).alias(name)
        for name, f in functions.items()
    )
    carry_df = (
        ranged_df.groupBy(*group_by, "_range")
        .agg(
            *(
                function.summarize(F.struct(*order_by)).alias(name)
                for name, function in functions.items()
            )
        )
        .withColumn("_group", F.struct(*group_by))
        .withColumns(
            {
                "_carried": F.struct(*carry_cols),
                "_ranges": F.count("*").over(group_window),
            }
        )
        .filter("_ranges > 1")
        .select("_group", "_range", "_carried")
    )
    local_window = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    result_cols = {
        name: f.combine(f.within(local_window), F.col("_carried")[name])
        for name, f in functions.items()
    }
    return (
        ranged_df.join(F.broadcast(carry_df), ["_group", "_range"], "left")
        .withColumns(result_cols)
        .select(*rows.columns, *functions)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with all columns. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with all columns."""
    return _one_per_key(rows, keys, order_by, F.max_by)


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def top_n(
    rows: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows overall or per group, with their row number as `position`.

    In both cases Spark keeps only `n` rows per task and group before the shuffle.
    """
    if not group_by:
        rows = rows.orderBy(*order_by).limit(n)
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    value_cols = (name for name in rows.columns if name not in group_by)
    return rows.select(*group_by, position.alias("position"), *value_cols).filter(
        f"position <= {n}"
    )
