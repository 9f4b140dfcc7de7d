"""Year-end close variants of the date-dependent jobs, effective on the day after the calendar ends.

Loads and customer batches normally use the current date as their effective date. Fixing the date makes their output
deterministic.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import CALENDAR
from tillhouse.plans import extracts, history, loading

CLOSING_DAY = CALENDAR.last + timedelta(days=1)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial SCD2 version of each customer in an extract, effective from the closing day."""
    return extracts.build_dim_customer(spark, data_dir, load_date=CLOSING_DAY)


def load_star_schema(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load `order_lines` into a new warehouse, using the closing day as the load date."""
    return loading.load_star_schema(
        spark, data_dir, load_date=CLOSING_DAY, store_dir=store_dir
    )


def scd2_batch_update(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Merge `customer_updates` into the customer dimension as one batch, effective from the closing day."""
    return history.scd2_batch_update(
        spark, data_dir, effective=CLOSING_DAY, store_dir=store_dir
    )
