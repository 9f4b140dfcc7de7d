"""Small lookup arrays embedded in the query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal of the given Spark type from a list of numbers, dates, lists or dicts.

    Spark parses the JSON once during planning. Unlike `lit`, this sends the list to the JVM in one call regardless
    of its length, and plans that differ only in the values reuse the same generated code.
    """
    return F.from_json(
        F.lit(json.dumps(values, default=str)), data_type, {"mode": "FAILFAST"}
    )


def search_sorted(sorted_values: list, element_type: str, value: Column) -> Column:
    """Count the entries of a sorted list that are less than or equal to `value`, using binary search."""
    entries = array_literal(sorted_values, f"array<{element_type}>")
    steps = array_literal(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(entries, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
