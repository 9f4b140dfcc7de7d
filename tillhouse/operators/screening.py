"""Deciding which order lines may enter the warehouse, and why the others may not.

Copies are found by a 128-bit digest of a line's content, so the search shuffles 16 bytes per line instead of the
line. A batch then compares the few suspects by value. A stream keeps only the digests of earlier lines; the chance
that any two of a trillion different lines share one is about one in 10^15.

Whole lines are only shuffled if they are suspects. The others are told apart where they lie, by a Bloom filter.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR, DateRange, date_key, parse_date
from tillhouse.functions.rules import any_null, any_over_limit, first_matching_name
from tillhouse.operators.joins import flag_bloom_matches, lookup
from tillhouse.runtime import is_small, stage
from tillhouse.schemas import MEASURE_TYPES, ORDER_FIELDS, TEXT

ESSENTIAL_COLUMNS = ("order_id", "customer_id", "product_id", "sales", "quantity")
NAME_COLUMNS = ("customer_name", "product_name", "region")

# Deduplication key: every source column, with the parsed order date in place of the raw one.
CONTENT = tuple(
    "order_day" if name == "order_date" else name for name in ORDER_FIELDS.names
)
DIGEST = ("digest_1", "digest_2")


def with_order_day(lines: DataFrame) -> DataFrame:
    """Add `order_day`, the parsed order date.

    Wrapping the parse in a generator stops the optimizer from repeating it in every filter on this column.
    """
    return lines.withColumn("order_day", F.explode(F.array(parse_date("order_date"))))


def outside_calendar(calendar: DateRange) -> str:
    """Return a SQL predicate that is true when `order_day` is non-null and outside the calendar range."""
    return f"(order_day NOT BETWEEN DATE '{calendar.first}' AND DATE '{calendar.last}') IS TRUE"


def validate_lines(lines: DataFrame, calendar: DateRange = CALENDAR) -> DataFrame:
    """Add `order_day`, the content digest, and `reason`: the first failed validation rule, or null for valid lines."""
    rules = {
        "incomplete": any_null(ESSENTIAL_COLUMNS),
        "bad_date": "order_day IS NULL",
        "outside_calendar": outside_calendar(calendar),
        "missing_name": any_null(NAME_COLUMNS),
        "over_limit": any_over_limit(ORDER_FIELDS.names),
    }
    return _with_digest(
        with_order_day(lines).withColumn("reason", first_matching_name(rules))
    )


def _with_digest(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            digest_col: F.expr(_hash(CONTENT, seed))
            for seed, digest_col in enumerate(DIGEST)
        }
    )


def valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines with no rejection `reason`."""
    return validated_df.filter("reason IS NULL")


def deduplicate_valid_lines(validated_df: DataFrame, *content: str) -> DataFrame:
    """Return `line_no`, `batch_date` and the `content` columns for the first occurrence of each valid line.

    Partial aggregation collapses heavily duplicated lines before the shuffle. Text columns would exhaust the
    aggregation's memory, so for large inputs with text only the candidate duplicates are aggregated.
    """
    agg_exprs = (
        F.min("line_no").alias("line_no"),
        F.min_by("batch_date", "line_no").alias("batch_date"),
    )
    valid_df = valid_lines(validated_df)

    def deduplicate(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*DIGEST, *content).agg(*agg_exprs).drop(*DIGEST)

    if is_small(valid_df) or all(
        valid_df.schema[name].dataType != TEXT for name in content
    ):
        return deduplicate(valid_df)
    flagged_df = flag_bloom_matches(
        valid_df,
        stage(find_duplicate_digests(validated_df).select(DIGEST[0])),
        DIGEST[:1],
        "_suspect",
    )
    unique_df = flagged_df.filter("NOT _suspect").select(
        *content, "line_no", "batch_date"
    )
    return unique_df.unionByName(deduplicate(flagged_df.filter("_suspect")))


def stage_and_mark_duplicates(validated_df: DataFrame) -> DataFrame:
    """Stage all validated lines without digests and mark later duplicates as rejected; see `mark_duplicates`."""
    lines = _with_first_line(
        validated_df, stage(find_duplicate_digests(validated_df)), keep=stage
    )
    content = F.struct(*CONTENT).alias("content")
    candidates = valid_lines(lines).filter("first_line_no IS NOT NULL")
    first_by_content = candidates.groupBy("first_line_no", content).agg(
        F.min("line_no").alias("first_equal")
    )
    collisions = first_by_content.filter("first_equal <> first_line_no").drop(
        "first_line_no"
    )
    if not collisions.isEmpty():
        lines = lookup(
            lines.select("*", content),
            {"content": stage(collisions)},
            "left",
            spread_by="line_no",
        )
        first_line_no = F.coalesce("first_equal", "first_line_no")
        lines = lines.withColumn("first_line_no", first_line_no).drop(
            "content", "first_equal"
        )
    return _reject_duplicates(lines)


def find_duplicate_digests(validated_df: DataFrame) -> DataFrame:
    """Return `first_line_no` and the row count (`copies`) for each duplicated digest. Supports streaming input."""
    counts = validated_df.groupBy(*DIGEST).agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("copies")
    )
    return counts.filter("copies > 1")


def mark_duplicates(validated_df: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
    """Set `reason` to 'duplicate' on valid lines that repeat an earlier line, and reference it in `duplicate_of`.

    Both inputs should be staged so that the result is cheap to rescan. The digest columns are dropped.
    """
    return _reject_duplicates(
        _with_first_line(validated_df, duplicate_digests, keep=lambda lines: lines)
    )


def _with_first_line(
    validated_df: DataFrame,
    duplicate_digests: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace the digest with `first_line_no` (null for unique digests). `keep` may stage the full scan's output."""

    def join_first_line_no(lines: DataFrame) -> DataFrame:
        tables = {DIGEST: duplicate_digests}
        joined_df = lookup(
            lines,
            tables,
            "left",
            spread_by="line_no",
            typical_rows=duplicate_digests,
            counted_in="copies",
        )
        return joined_df.drop("copies", *DIGEST)

    if is_small(duplicate_digests):
        return keep(join_first_line_no(validated_df))
    flagged_df = keep(
        flag_bloom_matches(
            validated_df, duplicate_digests, DIGEST[:1], "_suspect"
        ).drop(*DIGEST)
    )
    candidates = stage(join_first_line_no(_with_digest(flagged_df.filter("_suspect"))))
    return (
        flagged_df.filter("NOT _suspect")
        .unionByName(candidates, allowMissingColumns=True)
        .drop("_suspect")
    )


def _reject_duplicates(lines: DataFrame) -> DataFrame:
    is_duplicate = "reason IS NULL AND line_no <> first_line_no"
    rejection_cols = {
        "reason": F.expr(f"IF({is_duplicate}, 'duplicate', reason)"),
        "duplicate_of": F.expr(f"IF({is_duplicate}, first_line_no, NULL)"),
    }
    return lines.withColumns(rejection_cols).drop("first_line_no")


def refused_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original columns, `reason` and `duplicate_of`."""
    return validated_df.filter("reason IS NOT NULL").drop("order_day", *DIGEST)


def cast_to_warehouse_types(lines: DataFrame) -> DataFrame:
    """Add `date_key`, truncate the quantity and round the other measures to cents. Null measures default to 0."""
    measures = {
        name: F.expr(
            f"CAST(coalesce({name}, 0) AS {MEASURE_TYPES[name].simpleString()})"
        )
        for name in lines.columns
        if name in MEASURE_TYPES
    }
    return lines.withColumns({"date_key": date_key("order_day"), **measures})


def fingerprint(df: DataFrame) -> str:
    """Return a string identifying an input batch by row count and checksum, regardless of row order or file layout."""
    count, checksum = df.selectExpr(
        "count(*)", f"sum(CAST({_hash(df.columns)} AS DECIMAL(20, 0)))"
    ).collect()[0]
    return f"{count}-{int(checksum or 0) % 2**64:016x}"


def _hash(columns: list[str] | tuple[str, ...], seed: int = 0) -> str:
    """Build an `xxhash64` SQL expression. It includes a null bitmask because Spark's hash skips nulls."""
    null_mask = " | ".join(
        f"IF({name} IS NULL, {2**bit}L, 0L)" for bit, name in enumerate(columns)
    )
    return f"xxhash64({seed}, {null_mask}, {', '.join(columns)})"
