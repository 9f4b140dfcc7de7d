"""Warehouse column constraints as SQL predicates. Each is true on a violation, and false or null otherwise."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MEASURE_TYPES, MAX_TEXT_LENGTHS


def _any_of(predicates: Iterable[str]) -> str:
    return f"({' OR '.join(predicates) or 'false'})"


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if any of the columns is null."""
    return _any_of(f"{name} IS NULL" for name in columns)


def over_limit(column: str) -> str:
    """Build a predicate that is true if a string exceeds its max length or a number does not fit its warehouse type."""
    if column in MAX_TEXT_LENGTHS:
        return f"length({column}) > {MAX_TEXT_LENGTHS[column]}"
    return f"({column} IS NOT NULL AND try_cast({column} AS {MEASURE_TYPES[column].simpleString()}) IS NULL)"


def any_over_limit(columns: Iterable[str]) -> str:
    """Build a predicate that is true if any column exceeds its limit, skipping columns that have none."""
    return _any_of(
        over_limit(name)
        for name in columns
        if name in MAX_TEXT_LENGTHS or name in MEASURE_TYPES
    )


def first_matching_name(predicates: Mapping[str, str]) -> Column:
    """Return the name of the first matching predicate, or null if none match."""
    branches = (
        f"WHEN {predicate} THEN '{name}'" for name, predicate in predicates.items()
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def matching_names(predicates: Mapping[str, str]) -> Column:
    """Return an array with the names of all matching predicates, in input order."""
    return F.array_compact(
        F.array(
            *(F.when(F.expr(predicate), name) for name, predicate in predicates.items())
        )
    )
