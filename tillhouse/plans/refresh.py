"""End-to-end pipeline from the flat extract to the saved analyses, run in resumable stages."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import CALENDAR, DateRange
from tillhouse.operators.screening import fingerprint
from tillhouse.operators.star import Star
from tillhouse.plans import baskets, forecasts, loading, segments, summary, warehouse
from tillhouse.plans.extracts import LOADED
from tillhouse.runtime import scratch_scope
from tillhouse.schemas import WAREHOUSE
from tillhouse.sources.store import Store, read_table

log = logging.getLogger(__name__)

OUTPUTS = (
    *WAREHOUSE,
    summary.SUMMARY,
    forecasts.FORECAST,
    segments.SEGMENTS,
    baskets.TOP_RULES,
)

_PROGRESS = f"{LOADED} by a full refresh"


def full_refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date | None = None,
    calendar: DateRange = CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the warehouse, summary, forecast, segments and rules from `order_lines`; return each one's row count.

    A stage is published together with the record that it finished, or not at all, so running again with the same
    extract and settings skips the finished stages. With another extract, or after a reset, all is built anew.
    """
    store = Store(spark, store_dir)
    extract = read_table(spark, data_dir, "order_lines")
    star = Star(store.read)
    run_key = f"extract {fingerprint(extract)} on {load_date} for {calendar}"

    def reload_warehouse() -> None:
        if any(store.folders(name) for name in WAREHOUSE if name != "dim_date"):
            loading.reset_warehouse(store)
        loading.load_extract(store, extract, load_date, calendar)

    stages = {
        "tables": lambda: warehouse.create_tables(store),
        "calendar": lambda: warehouse.fill_calendar(store, calendar),
        "load": reload_warehouse,
        "summary": lambda: summary.save_summary(store, star),
        "forecast": lambda: forecasts.save_forecast(store, star),
        "segments": lambda: store.export(
            segments.SEGMENTS, segments.fit_segments(star)
        ),
        "rules": lambda: baskets.save_top_rules(store, star),
    }
    completed_stages = (store.mark(_PROGRESS) or {}).get(run_key, [])
    for name, run_stage in stages.items():
        if name in completed_stages:
            log.info("Stage %s has finished before", name)
            continue
        with scratch_scope(), store.transaction():
            run_stage()
            store.set_mark(
                _PROGRESS, {run_key: (completed_stages := [*completed_stages, name])}
            )
        log.info("Stage %s finished", name)
    counts = (
        store.read(name).selectExpr(f"'{name}' AS output", "count(*) AS row_count")
        for name in OUTPUTS
    )
    return reduce(DataFrame.union, counts)
