from datetime import date

import pytest

from tests import by_hand
from tests.compare import assert_same_rows, collect_rows
from tests.tables import read_rows, write_tables
from tillhouse.plans import audits, history, loading
from tillhouse.schemas import OPEN_END_DATE
from tillhouse.sources.store import Store


def sorted_valid_updates(data_dir: str) -> list[dict]:
    deduplicated = {
        record["update_no"]: record
        for record in read_rows(data_dir, "customer_updates")
    }
    return sorted(
        filter(by_hand.is_usable, deduplicated.values()),
        key=lambda r: (r["batch_date"], r["update_no"]),
    )


def test_apply_each_record_matches_sequential_updates_and_is_idempotent(
    spark, awkward_dir, store_dir
):
    expected = by_hand.CustomerDimension(read_rows(awkward_dir, "dim_customer"))
    for record in sorted_valid_updates(awkward_dir):
        expected.apply(record, record["batch_date"])
    for _ in range(2):
        result_df = history.scd2_apply_each_record(
            spark, awkward_dir, store_dir=store_dir
        )
        assert_same_rows(
            collect_rows(result_df.drop("version_no")), expected.as_tuples()
        )
    invalid_records = [
        record
        for record in read_rows(awkward_dir, "customer_updates")
        if not by_hand.is_usable(record)
    ]
    assert Store(spark, store_dir).read(history.REFUSED_RECORDS).count() == len(
        invalid_records
    )


def test_backfill_in_two_runs_matches_daily_processing(spark, awkward_dir, store_dir):
    first_daily_updates = {}
    for record in sorted_valid_updates(awkward_dir):
        first_daily_updates.setdefault(
            (record["batch_date"], record["customer_id"]), record
        )
    expected = by_hand.CustomerDimension(read_rows(awkward_dir, "dim_customer"))
    for (day, _), record in first_daily_updates.items():
        expected.apply(record, day)

    partial_count = history.scd2_daily_backfill(
        spark, awkward_dir, through=date(2025, 1, 9), store_dir=store_dir
    ).count()
    result_df = history.scd2_daily_backfill(spark, awkward_dir, store_dir=store_dir)
    assert partial_count < len(expected.rows)
    assert_same_rows(collect_rows(result_df.drop("version_no")), expected.as_tuples())


def test_batch_update_is_atomic_and_idempotent(spark, awkward_dir, store_dir, stop_at):
    with stop_at(Store, "set_mark"):
        history.scd2_batch_update(spark, awkward_dir, store_dir=store_dir)
    initial_rows = by_hand.CustomerDimension(
        read_rows(awkward_dir, "dim_customer")
    ).as_tuples()
    assert_same_rows(
        collect_rows(Store(spark, store_dir).read("dim_customer")), initial_rows
    )
    updated_rows = collect_rows(
        history.scd2_batch_update(spark, awkward_dir, store_dir=store_dir)
    )
    assert len(updated_rows) > len(initial_rows)
    rerun_df = history.scd2_batch_update(
        spark, awkward_dir, effective=date(2027, 2, 1), store_dir=store_dir
    )
    assert_same_rows(collect_rows(rerun_df), updated_rows)


def test_single_record_updates_produce_valid_scd2_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, dim_customer=[{"segment": "Retail", "city": "Salem"}]
    )
    store = Store(spark, data_dir)
    effective_date = date(2025, 3, 1)
    for city, segment in [("Austin", "Retail"), ("Austin", "Retail"), ("Austin", None)]:
        history.apply_customer_record(
            store, "C1", "Ana", segment, city, None, effective_date
        )
    versions_df = store.read("dim_customer").orderBy("customer_key")
    assert collect_rows(versions_df.drop("customer_id", "customer_name", "state")) == [
        (1, "Retail", "Salem", date(2020, 1, 1), effective_date, False),
        (2, "Retail", "Austin", effective_date, effective_date, False),
        (3, None, "Austin", effective_date, OPEN_END_DATE, True),
    ]
    assert audits.customer_history_audit(spark, data_dir).isEmpty()
    (current,) = history.current_customers(spark, data_dir, customer_id="C1").collect()
    assert (current.customer_key, current.versions) == (3, 3)
    assert history.current_customers(spark, data_dir, customer_id="c1").isEmpty()
    assert (
        history.customers_as_of(spark, data_dir, day=date(2025, 2, 28))
        .first()
        .customer_key
        == 1
    )
    assert (
        history.customers_as_of(spark, data_dir, day=effective_date)
        .first()
        .customer_key
        == 3
    )
    with pytest.raises(ValueError, match="over_limit"):
        history.apply_customer_record(store, "C" * 21, "Ana", None, None, None)


@pytest.mark.parametrize(
    "job", [history.scd2_apply_each_record, history.scd2_daily_backfill]
)
def test_late_arriving_update_is_applied_unless_superseded(
    spark, tmp_path, store_dir, job
):
    def make_update(update_no: int, day: int, customer_id: str) -> dict:
        return {
            "update_no": update_no,
            "batch_date": date(2025, 1, day),
            "customer_id": customer_id,
            "city": f"#{update_no}",
        }

    first_dir = write_tables(
        tmp_path / "first", dim_customer=[], customer_updates=[make_update(1, 5, "C1")]
    )
    second_dir = write_tables(
        tmp_path / "second",
        customer_updates=[make_update(2, 4, "C2"), make_update(3, 4, "C1")],
    )
    for batch_dir in (first_dir, second_dir, second_dir, first_dir):
        customers_df = job(spark, batch_dir, store_dir=store_dir)
    versions = collect_rows(customers_df.select("customer_id", "city", "start_date"))
    assert_same_rows(
        versions, [("C1", "#1", date(2025, 1, 5)), ("C2", "#2", date(2025, 1, 4))]
    )
    rejected_df = Store(spark, store_dir).read(history.REFUSED_RECORDS)
    assert collect_rows(rejected_df.select("update_no", "reason")) == [(3, "overtaken")]


def test_effective_date_defaults_to_today_for_batch_updates_and_loads(spark, tmp_path):
    update = {"update_no": 1, "city": "Reno"}
    line = {"line_no": 1, "customer_id": "C2"}
    data_dir = write_tables(
        tmp_path, dim_customer=[{}], customer_updates=[update], order_lines=[line]
    )
    run_date = date.today()
    loading.incremental_load(spark, data_dir, store_dir=data_dir)
    current = history.scd2_batch_update(spark, data_dir).filter("is_current").collect()
    assert len(current) == 2 and all(
        run_date <= version.start_date <= date.today() for version in current
    )
