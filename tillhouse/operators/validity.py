"""Point-in-time lookup of dimension versions, without comparing every date with every version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange
from tillhouse.operators.joins import lookup
from tillhouse.runtime import stage

# Histories with more than this many versions are split into bins of this many days for the range join.
_BLOCK = 32


def versions_as_of(
    customer_dates: DataFrame, customers: DataFrame, date_range: DateRange
) -> DataFrame:
    """Look up the effective version's key (`valid_key`) for distinct (`customer_id`, `full_date`) pairs in `date_range`.

    Overlapping versions are resolved by latest start date, then highest key. Customers with a single version need
    no lookup and are omitted, as are dates with no valid version.

    A plain range join would be quadratic for a customer with many versions and many dates. Long histories are
    therefore binned by date, and versions covering the same interval of a bin are deduplicated by the precedence
    above. Each date then joins to a bounded number of versions, regardless of history length.
    """
    day_count = (date_range.last - date_range.first).days + 1

    def day_offset_expr(date_col: str) -> str:
        return f"least(greatest(datediff({date_col}, DATE '{date_range.first}'), 0), {day_count})"

    version_counts = customers.groupBy("customer_id").count().filter("count > 1")
    bin_sizes = stage(
        version_counts.selectExpr(
            "customer_id", f"IF(count > {_BLOCK}, {_BLOCK}, {day_count}) AS length"
        )
    )
    intervals = (
        customers.groupBy("customer_id", "start_date", "end_date")
        .agg(F.max("customer_key").alias("customer_key"))
        .selectExpr(
            "*",
            f"{day_offset_expr('start_date')} AS start",
            f"{day_offset_expr('end_date')} AS stop",
        )
        .filter("start < stop")
    )
    binned_intervals = (
        lookup(
            intervals,
            {"customer_id": bin_sizes},
            spread_by="customer_key",
            typical_rows=customers,
        )
        .selectExpr(
            "*", "explode(sequence(start div length, (stop - 1) div length)) AS block"
        )
        .groupBy(
            "customer_id",
            "block",
            F.expr("greatest(start, block * length) AS start"),
            F.expr("least(stop, (block + 1) * length) AS stop"),
        )
        .agg(F.max(F.struct("start_date", "customer_key")).alias("version"))
    )
    return (
        customer_dates.join(bin_sizes, "customer_id")
        .selectExpr(
            "*",
            f"{day_offset_expr('full_date')} AS day",
            f"{day_offset_expr('full_date')} div length AS block",
        )
        .join(binned_intervals, ["customer_id", "block"])
        .filter("start <= day AND day < stop")
        .groupBy("customer_id", "full_date")
        .agg(F.max("version")["customer_key"].alias("valid_key"))
    )
