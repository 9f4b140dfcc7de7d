"""Order date parsing, date keys and month arithmetic."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_US_DATE_PATTERN = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


# Default range of valid sale dates, used unless a job is given another range.
CALENDAR = DateRange(date(2020, 1, 1), date(2026, 12, 31))


def parse_date(text: Column | str) -> Column:
    """Parse a date strictly as M/D/YYYY or YYYY-MM-DD; return null for invalid input, such as 2/30/2024."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    ymd_text = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    raw_text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(raw_text.rlike(_US_DATE_PATTERN), ymd_text)
        .when(raw_text.rlike(_ISO_DATE_PATTERN), raw_text)
        .try_cast("date")
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def period_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as a label, such as 2023-04."""
    return F.format_string("%d-%02d", year, month)


def month_index(date_col: Column | str) -> Column:
    """Return the date's sequential month index; January of any year is a multiple of 12."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), index)
