"""Star schema access layer that joins the fact table to the dimensions a query needs."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.joins import hint_shuffle_hash_if_fits, lookup
from tillhouse.runtime import is_small
from tillhouse.schemas import DIMENSIONS, primary_key
from tillhouse.sources.store import Store

_DIMENSION_BY_COLUMN = {
    column: table for table, schema in DIMENSIONS.items() for column in schema.names[1:]
}


def fact_aggregates() -> list[Column]:
    """Return expressions that pre-aggregate facts. `Star.totals` accepts the result in place of line-level facts."""
    return [
        sum_money("total_amount").alias("total_amount"),
        sum_money("profit").alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("lines"),
    ]


@dataclass(frozen=True)
class Star:
    """The five warehouse tables. `table` is a reader like `Store.read`, called only for the tables a query uses."""

    table: Callable[..., DataFrame]
    typical_facts: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> "Star":
        """Open the star schema stored at `store_dir`."""
        return cls(Store(spark, store_dir).read)

    @property
    def facts(self) -> DataFrame:
        """The fact table, without dimension joins."""
        return self.table("fact_sales")

    def with_table(self, name: str, df: DataFrame) -> "Star":
        """Return a copy with the table `name` replaced by `df`."""
        return replace(
            self,
            table=lambda table_name, **kwargs: (
                df if table_name == name else self.table(table_name, **kwargs)
            ),
        )

    def with_facts(
        self, facts: DataFrame, typical_facts: DataFrame | None = None
    ) -> "Star":
        """Return a copy with the facts replaced. For streams, `typical_facts` is a batch used to detect hot keys."""
        return replace(
            self.with_table("fact_sales", facts), typical_facts=typical_facts
        )

    def during(self, dates_df: DataFrame) -> "Star":
        """Return a copy filtered to the given `dim_date` rows. The fact scan prunes other month partitions and days."""
        date_keys = [
            key for (key,) in dates_df.select("date_key").collect() if key is not None
        ]
        facts = self.table(
            "fact_sales", partitions=sorted({int(key / 100) for key in date_keys})
        )
        date_filter = F.col("date_key").between(
            min(date_keys, default=None), max(date_keys, default=None)
        )
        return self.with_table("dim_date", dates_df).with_facts(
            facts.filter(date_filter)
        )

    def in_year(self, year: int) -> "Star":
        """Return a copy filtered to one calendar year."""
        return self.during(self.table("dim_date").filter(F.col("year") == year))

    def sales(self, *attributes: str) -> DataFrame:
        """Join the given dimension attributes onto the facts, dropping facts unmatched in any of those dimensions."""
        tables = {
            key: hint_shuffle_hash_if_fits(table)
            for key, table in self.dimensions(attributes).items()
        }
        return lookup(
            self.facts, tables, spread_by="sale_key", typical_rows=self.typical_facts
        )

    def totals(self, *attributes: str) -> DataFrame:
        """Aggregate `revenue`, `profit`, `units` and `lines` for each attribute combination that has facts.

        Small dimensions are broadcast. Facts are pre-aggregated by surrogate key before joining a large dimension,
        so that join processes only a few rows per product or customer regardless of sales volume.
        """
        df = self.facts
        if "lines" not in df.columns:
            df = df.withColumn("lines", F.lit(1))
        df = df.withColumnsRenamed({"total_amount": "revenue", "quantity": "units"})
        agg_exprs = [sum_money(name).alias(name) for name in ("revenue", "profit")]
        agg_exprs += [F.sum(name).alias(name) for name in ("units", "lines")]

        joined_attributes, large_dimensions = [], {}
        for key, dimension in self.dimensions(attributes).items():
            if is_small(dimension):
                df = df.join(F.broadcast(dimension), key)
                joined_attributes += dimension.columns[1:]
            else:
                large_dimensions[key] = dimension
        if large_dimensions:
            df = df.groupBy(*joined_attributes, *large_dimensions).agg(*agg_exprs)
            for key, dimension in large_dimensions.items():
                df = df.join(dimension, key)
        return df.groupBy(*attributes).agg(*agg_exprs)

    def dimensions(self, attributes: Iterable[str]) -> dict[str, DataFrame]:
        """Map surrogate key names to the required dimensions, each projected to its key and requested attributes."""
        cols_by_table: dict[str, list[str]] = {}
        for name in attributes:
            cols_by_table.setdefault(_DIMENSION_BY_COLUMN[name], []).append(name)
        return {
            primary_key(t): self.table(t).select(primary_key(t), *cols)
            for t, cols in cols_by_table.items()
        }
