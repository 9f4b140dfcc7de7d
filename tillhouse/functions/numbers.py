"""Exact arithmetic on monetary amounts and counts."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.schemas import RAW_NUMBER, TOTAL

_DECIMAL_PATTERN = r"\A-?[0-9]{1,14}(\.[0-9]{1,4})?\z"


def parse_number(text: Column) -> Column:
    """Parse a plain decimal with up to 14 integer and 4 fractional digits; other input ($12.00, 1e3) yields null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).cast(RAW_NUMBER)


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly; return null for empty or all-null input."""
    return F.sum(amount).cast(TOTAL)


def sum_money_or_zero(amount: Column | str, result_type: DecimalType = TOTAL) -> Column:
    """Sum monetary amounts exactly; return zero for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(result_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; return null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_percent(value: str, base: str) -> Column:
    """Return 100 * (value - base) / base, rounded half away from zero to two decimals; null if base is null or zero.

    Integer division truncates the quotient to three decimals, avoiding the double rounding of ordinary division.
    """
    delta = f"({value} - {base})"
    quotient, remainder = (
        f"({delta} {operator} nullif({base}, 0))" for operator in ("div", "%")
    )
    percent = f"CAST({quotient} AS DECIMAL(20, 0)) * 100 + ({remainder} * 100000 div nullif({base}, 0)) * 0.001"
    return F.expr(f"CAST({percent} AS DECIMAL(28, 2))")


def min_count_for_share(total: str, share: float) -> Column:
    """Return the smallest count that is at least `share` of `total`, treating `share` as an exact fraction."""
    ratio = Fraction(str(share))
    return F.expr(
        f"({_cast_to_decimal(total)} * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def share_sort_key(count: str, total: str) -> Column:
    """Return count / total to 25 decimals, enough to distinguish unequal ratios for totals up to three trillion."""
    return F.expr(f"CAST({count} AS DECIMAL(25, 12)) / CAST({total} AS DECIMAL(13, 0))")


def fraction_sort_key(numerator: str, *factors: str) -> Column:
    """Build an exact sort key for count / (count * count), since doubles lack the precision to order close fractions.

    The key is the quotient to 60 decimals, computed by long division 12 digits at a time. Any two distinct fractions
    with denominators below 10^26 differ within 52 decimals.
    """
    dividend = _cast_to_decimal(numerator)
    denominator = f"({' * '.join(map(_cast_to_decimal, factors))})"
    digit_groups = []
    for _ in range(6):
        digit_groups.append(f"{dividend} div {denominator}")
        dividend = f"({dividend} % {denominator} * {10**12})"
    return F.expr(f"array({', '.join(digit_groups)})")


def _cast_to_decimal(count: str) -> str:
    """Return SQL that casts a count to decimal, since products of counts can overflow a bigint."""
    return f"CAST({count} AS DECIMAL(38, 0))"
