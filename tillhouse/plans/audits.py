"""Data quality audits and repairs. File storage does not enforce key constraints or SCD Type 2 history rules.

A repair rewrites only the monthly fact partitions it changes, so none are rewritten in a consistent warehouse.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR, DateRange
from tillhouse.functions.numbers import sum_money
from tillhouse.functions.rules import any_null, any_over_limit, matching_names
from tillhouse.operators.joins import JoinKey, lookup
from tillhouse.operators.ordering import (
    lead,
    group_max,
    last_per_key,
    lag,
    apply_range_partitioned_window,
)
from tillhouse.operators.star import Star
from tillhouse.operators.validity import versions_as_of
from tillhouse.operators.versions import merge_consecutive_versions
from tillhouse.plans.warehouse import open_warehouse, read_star_with_lineage
from tillhouse.runtime import run_in_parallel, is_small, stage
from tillhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    DIMENSIONS,
    OPEN_END_DATE,
    TOTAL,
    WAREHOUSE,
    primary_key,
)
from tillhouse.sources.store import Store, read_table

QUARANTINED_FACTS = "quarantined_facts"
REMOVED_FACTS = "removed_facts"
REPOINTED_FACTS = "repointed_facts"

# Natural key expression that must be unique in each dimension; null for rows excluded from the check.
_NATURAL_KEYS = {
    "dim_product": "product_id",
    "dim_region": "region_name",
    "dim_customer": "IF(is_current, customer_id, NULL)",
}

_MISSES_ANY = " OR ".join(DIMENSIONS)


def _with_orphan_flags(star: Star) -> DataFrame:
    """Return the facts with a boolean column per dimension that is true when the foreign key has no match.

    Large dimensions are anti-joined with the distinct fact keys first, so the facts only join the few missing keys.
    """
    key_lookups, orphan_flags = {}, {}
    for table in DIMENSIONS:
        key = primary_key(table)
        keys = star.table(table).select(key)
        if is_small(keys):
            orphan_flags[table] = F.isnull(table)
        else:
            keys = stage(star.facts.select(key).distinct().join(keys, key, "left_anti"))
            orphan_flags[table] = F.isnotnull(table)
        key_lookups[key] = keys.withColumn(table, F.lit(True))
    return lookup(star.facts, key_lookups, "left", spread_by="sale_key").withColumns(
        orphan_flags
    )


def find_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact and unmatched foreign key. The result is empty if referential integrity holds."""
    keys = ", ".join(
        f"struct('{t}' AS dimension, {primary_key(t)} AS missing_key, {t} AS missed)"
        for t in DIMENSIONS
    )
    orphans = _with_orphan_flags(Star.open(spark, data_dir)).filter(_MISSES_ANY)
    return (
        orphans.selectExpr("sale_key", f"inline(array({keys}))")
        .filter("missed")
        .drop("missed")
    )


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, primary key, length, foreign key and natural key violations per table."""
    star = Star.open(spark, data_dir)
    results = [
        _count_violations(
            _with_orphan_flags(star).filter(_MISSES_ANY),
            "fact_sales",
            foreign_key="count(*)",
        )
    ]
    for name, schema in WAREHOUSE.items():
        required_cols = (column.name for column in schema if not column.nullable)
        rules = {
            "not_null": f"count_if({any_null(required_cols)})",
            "primary_key": f"count(*) - count(DISTINCT {primary_key(name)})",
            "length": f"count_if({any_over_limit(schema.names)})",
        }
        if key := _NATURAL_KEYS.get(name):
            rules["natural_key"] = f"count({key}) - count(DISTINCT {key})"
        results.append(_count_violations(star.table(name), name, **rules))
    return reduce(DataFrame.union, results)


def _count_violations(df: DataFrame, table: str, **rule_exprs: str) -> DataFrame:
    counts = df.selectExpr(
        f"'{table}' AS table_name",
        *(f"{expr} AS {rule}" for rule, expr in rule_exprs.items()),
    )
    return counts.unpivot("table_name", list(rule_exprs), "rule", "violations")


def customer_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer version and SCD Type 2 issue: gaps, overlaps, wrong flags, redundant versions."""
    attributes = f"struct({', '.join(CUSTOMER_ATTRIBUTES)})"
    versions = apply_range_partitioned_window(
        read_table(spark, data_dir, "dim_customer"),
        ["customer_id"],
        ["start_date", "customer_key"],
        before=lag(F.expr(f"struct(end_date, {attributes} AS attributes)")),
        next_key=lead(F.col("customer_key")),
        current_key=group_max(F.expr("IF(is_current, customer_key, NULL)")),
    )
    issues = {
        "backwards": "end_date < start_date",
        "flag_mismatch": f"is_current <> (end_date = DATE '{OPEN_END_DATE}')",
        "gap": "start_date > before.end_date",
        "overlap": "start_date < before.end_date",
        "no_change": f"{attributes} = before.attributes",
        "extra_current": "is_current AND customer_key < current_key",
        "no_current": "current_key IS NULL AND next_key IS NULL",
    }
    return versions.select(
        "customer_key", F.explode(matching_names(issues)).alias("issue"), "customer_id"
    )


def repair_double_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table after a repeated load and return the removed facts.

    Duplicates match on order, date, measures and the dimensions' natural keys (product id, customer id, region name).
    The lowest `sale_key` in each group is kept, as is every fact with no match in one of those dimensions.
    """
    store = open_warehouse(spark, data_dir, store_dir)
    with store.transaction():
        removed = store.append(REMOVED_FACTS, _find_duplicate_facts(Star(store.read)))
        store.rewrite(
            "fact_sales",
            removed,
            lambda facts: facts.join(removed, "sale_key", "left_anti"),
        )
    return removed.drop("date_key")


def _find_duplicate_facts(star: Star) -> DataFrame:
    """Find duplicate facts, prefiltering by hash so only a few candidates are joined to dimensions and compared."""
    fact_cols = "sale_id, date_key, quantity, discount, total_amount, profit"
    natural_keys = ("product_id", "customer_id", "region_name")
    candidates = stage(
        _find_facts_with_shared_value(star.facts, f"xxhash64({fact_cols})").drop(
            "kept_sale_key"
        )
    )
    enriched = star.with_facts(candidates).sales(*natural_keys)
    duplicates = _find_facts_with_shared_value(
        enriched, f"struct({fact_cols}, {', '.join(natural_keys)})"
    )
    to_remove = duplicates.filter("sale_key > kept_sale_key")
    return to_remove.select(
        "sale_key", "kept_sale_key", "sale_id", "date_key", "total_amount"
    )


def _find_facts_with_shared_value(facts: DataFrame, value: str) -> DataFrame:
    """Return facts for which the SQL expression `value` is not unique, with each group's lowest `sale_key`."""
    facts = facts.selectExpr("*", f"{value} AS _value")
    groups = facts.groupBy("_value").agg(
        F.min("sale_key").alias("kept_sale_key"), F.count("*").alias("_size")
    )
    duplicates = stage(groups.filter("_size > 1"))
    matched = lookup(
        facts,
        {"_value": duplicates},
        spread_by="sale_key",
        typical_rows=duplicates,
        counted_in="_size",
    )
    return matched.drop("_value", "_size")


def rebind_facts_to_sale_date(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Remap facts to the customer version valid on the sale date and return the updated facts.

    Loads assign the version current at load time. If no version was valid on the sale date, the key is unchanged.
    """
    store = open_warehouse(spark, data_dir, store_dir)
    star = Star(store.read)
    join_key = ("customer_key", "date_key")
    key_mapping = _find_customer_key_corrections(star)
    affected_facts = lookup(star.facts, {join_key: key_mapping}, spread_by="sale_key")
    store.rewrite(
        "fact_sales", key_mapping, partial(_remap_customer_keys, join_key, key_mapping)
    )
    return affected_facts.selectExpr(
        "sale_key",
        "customer_id",
        "full_date",
        "customer_key AS old_customer_key",
        "new_customer_key",
        "city",
        "state",
    )


def _remap_customer_keys(key: JoinKey, moves: DataFrame, facts: DataFrame) -> DataFrame:
    joined = lookup(facts, {key: moves}, "left", spread_by="sale_key")
    return joined.withColumn(
        "customer_key", F.coalesce("new_customer_key", "customer_key")
    ).select(facts.columns)


def _find_customer_key_corrections(star: Star) -> DataFrame:
    """Return the correct customer version for each (`customer_key`, `date_key`) pair that references the wrong one."""
    pairs = star.facts.select("customer_key", "date_key").distinct()
    # Each customer key has at most one row per day here, so these joins need no skew handling.
    for key, dimension in star.dimensions(["full_date", "customer_id"]).items():
        pairs = pairs.join(dimension, key)
    pairs = stage(pairs)

    min_date, max_date = (
        star.table("dim_date").agg(F.min("full_date"), F.max("full_date")).first()
    )
    date_range = DateRange(min_date, max_date) if min_date else CALENDAR
    customers = star.table("dim_customer")
    join_key = ("customer_id", "full_date")
    valid_versions = versions_as_of(
        pairs.select(*join_key).distinct(), customers, date_range
    )
    locations = customers.selectExpr("customer_key AS valid_key", "city", "state")
    joined = lookup(
        pairs,
        {join_key: valid_versions.join(locations, "valid_key")},
        spread_by="customer_key",
    )
    return stage(
        joined.filter("valid_key <> customer_key").withColumnRenamed(
            "valid_key", "new_customer_key"
        )
    )


def repair_customer_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Merge redundant customer versions, fix gaps, overlaps and flags, and remap the affected facts.

    The dimension and facts are committed in one transaction. Returns the repaired dimension with each version's
    `source_rows`, and the count and revenue of its stored facts.
    """
    store = open_warehouse(spark, data_dir, store_dir, "dim_customer", "fact_sales")
    merged, keys = merge_consecutive_versions(store.read("dim_customer"))
    key_mapping = stage(
        keys.filter("merged_key <> customer_key").withColumnRenamed(
            "merged_key", "new_customer_key"
        )
    )
    to_remap = lookup(
        store.read("fact_sales"),
        {"customer_key": key_mapping},
        "left_semi",
        spread_by="sale_key",
    )
    with store.transaction():
        run_in_parallel(
            spark,
            lambda: store.overwrite("dim_customer", merged.drop("source_rows")),
            lambda: store.rewrite(
                "fact_sales",
                to_remap,
                partial(_remap_customer_keys, "customer_key", key_mapping),
            ),
        )
    measures = F.count("*").alias("facts"), sum_money("total_amount").alias("revenue")
    sales_totals = store.read("fact_sales").groupBy("customer_key").agg(*measures)
    return (
        store.read("dim_customer")
        .join(merged.select("customer_key", "source_rows"), "customer_key")
        .join(sales_totals, "customer_key", "left")
        .withColumns(
            {
                "facts": F.expr("coalesce(facts, 0)"),
                "revenue": F.expr("coalesce(revenue, 0)").cast(TOTAL),
            }
        )
    )


def restore_referential_integrity(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the product and region dimensions, remap their facts, and quarantine orphan facts.

    For each product id or region name, the row with the highest key is kept. Orphan facts move to `quarantined_facts`
    with a list of their missing dimensions. All tables are committed in one transaction. Returns every fact as
    stored, with its `status`: kept, repointed or quarantined.
    """
    store = open_warehouse(spark, data_dir, store_dir)
    star = read_star_with_lineage(store)
    flagged = _with_orphan_flags(star)
    missing_dims = matching_names({table: table for table in DIMENSIONS})
    orphans = flagged.filter(_MISSES_ANY).select(
        *star.facts.columns, missing_dims.alias("missing_dimensions")
    )
    with store.transaction():
        mappings = {
            primary_key(table): _deduplicate_dimension(store, table)
            for table in ("dim_product", "dim_region")
        }
        join_mappings = partial(
            lookup,
            tables=mappings,
            how="left",
            spread_by="sale_key",
            typical_rows=star.facts,
        )
        needs_remap = " OR ".join(f"staying_{key} IS NOT NULL" for key in mappings)
        to_remap = join_mappings(flagged.filter(f"NOT ({_MISSES_ANY})")).filter(
            needs_remap
        )
        repointed, excluded = run_in_parallel(
            spark,
            lambda: store.append(
                REPOINTED_FACTS, to_remap.select("sale_key", "date_key", *mappings)
            ),
            lambda: store.append(QUARANTINED_FACTS, orphans),
        )

        def repair_facts(facts: DataFrame) -> DataFrame:
            df = join_mappings(
                facts.join(excluded, "sale_key", "left_anti"), typical_rows=facts
            )
            return df.withColumns(
                {key: F.coalesce(f"staying_{key}", key) for key in mappings}
            ).select(facts.columns)

        store.rewrite(
            "fact_sales",
            repointed.select("date_key").union(excluded.select("date_key")),
            repair_facts,
        )

    statuses = (
        store.read(REPOINTED_FACTS)
        .selectExpr("sale_key", "'repointed' AS status")
        .distinct()
    )
    stored = (
        Star(store.read)
        .sales("product_name", "region_name")
        .join(statuses, "sale_key", "left")
    )
    quarantined = store.read(QUARANTINED_FACTS).withColumn(
        "status", F.lit("quarantined")
    )
    all_facts = stored.fillna({"status": "kept"}).unionByName(
        quarantined, allowMissingColumns=True
    )
    return all_facts.select(
        "sale_key", "status", *mappings, "product_name", "region_name", "total_amount"
    )


def _deduplicate_dimension(store: Store, table: str) -> DataFrame:
    """Deduplicate a dimension by natural key and return the mapping from removed to retained surrogate keys."""
    df = store.read(table)
    natural_key = _NATURAL_KEYS[table]
    key = primary_key(table)
    deduped = store.overwrite(table, last_per_key(df, [natural_key], [key]))
    key_mapping = lookup(
        df,
        {natural_key: deduped.selectExpr(natural_key, f"{key} AS staying_{key}")},
        spread_by=key,
    )
    return stage(
        key_mapping.filter(f"{key} <> staying_{key}").select(key, f"staying_{key}")
    )
