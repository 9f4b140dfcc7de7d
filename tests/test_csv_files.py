import random
from datetime import date
from decimal import Decimal

import pytest

from tests import by_hand
from tests.compare import assert_same_rows, query, collect_rows
from tests.tables import read_rows, write_tables
from tillhouse.plans import extracts, history, loading
from tillhouse.plans.extracts_sql import CLEAN_ORDER_LINES
from tillhouse.sources import csv_files
from tillhouse.sources.store import Store
from tillhouse.streaming import increments
from tillhouse.streaming.feeds import stream_csv_ingest


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def parse_reference_files(data_dir: str) -> dict[int, list[dict | None]]:
    files = sorted(read_rows(data_dir, "order_files"), key=lambda file: file["file_id"])
    return {file["file_id"]: by_hand.read_csv(file["content"]) for file in files}


def expected_typed_rows(records_by_file: dict[int, list[dict | None]]) -> list[tuple]:
    return [
        (
            file_id,
            record_no,
            *(
                record | {"order_date": by_hand.parse_order_date(record["order_date"])}
            ).values(),
        )
        for file_id, records in records_by_file.items()
        for record_no, record in enumerate(records, start=1)
        if record
    ]


def test_parsed_and_quarantined_records_match_python_csv_reader(
    spark, data_dir, store_dir
):
    files = parse_reference_files(data_dir)
    assert_same_rows(
        collect_rows(extracts.read_order_csv(spark, data_dir, store_dir=store_dir)),
        expected_typed_rows(files),
    )
    malformed_keys = [
        (file_id, n)
        for file_id, records in files.items()
        for n, record in enumerate(records, 1)
        if not record
    ]
    quarantined_df = Store(spark, store_dir).read(extracts.MALFORMED_RECORDS)
    assert malformed_keys
    assert_same_rows(
        collect_rows(quarantined_df.select("file_id", "record_no")), malformed_keys
    )


@pytest.mark.usefixtures("tiny_splits", "nothing_is_small")
def test_handles_input_splits_inside_quoted_multiline_fields(spark, tmp_path):
    names = [
        '"' + 'a line, with ""quotes""\r\n\n' * count + '"'
        for count in (0, 1, 200, 3, 0, 70, 1)
    ]
    content = "\r\n".join(
        ["Product Name,Order ID", *(f"{name},O{n}" for n, name in enumerate(names))]
    ).encode()
    (tmp_path / "7.csv").write_bytes(content)
    assert (
        csv_files.read_text_lines(spark.read, str(tmp_path))
        .select("split")
        .distinct()
        .count()
        > 3
    )
    result = extracts.read_order_csv(spark, "unused", csv_dir=str(tmp_path))
    assert_same_rows(
        collect_rows(result), expected_typed_rows({7: by_hand.read_csv(content)})
    )


@pytest.mark.usefixtures("tiny_splits")
def test_quote_in_unquoted_field_is_literal_regardless_of_split_boundaries(
    spark, tmp_path
):
    fields = [
        '12" wide',
        'a""b"',
        "plain",
        '"x,\n""y"",z"',
        '"\n"',
        '"5"" tall\n\n7"',
        '"""\n,"',
        '"a,b"c"',
        "",
    ]
    rng = random.Random(0)
    content = "\n".join(
        [
            "Product Name,City",
            *(",".join(rng.choices(fields, k=2)) for _ in range(1500)),
        ]
    ).encode()
    (tmp_path / "7.csv").write_bytes(content)
    result = collect_rows(
        extracts.read_order_csv(spark, "unused", csv_dir=str(tmp_path))
    )
    assert len(result) == 1500
    assert_same_rows(result, expected_typed_rows({7: by_hand.read_csv(content)}))


def test_very_long_record_is_well_formed(spark, tmp_path):
    name = ("x" * 2**20 + "\n") * 65
    (tmp_path / "1.csv").write_text(f'Order ID,Product Name\nO1,"{name}"\n')
    records = csv_files.filter_well_formed(
        csv_files.read_order_records(spark, str(tmp_path))
    )
    assert collect_rows(records.selectExpr("order_id", "length(product_name)")) == [
        ("O1", len(name))
    ]


def test_unterminated_quote_only_invalidates_rest_of_same_file(spark, tmp_path):
    # Both files are synthetic; the first is deliberately malformed.
    (tmp_path / "a b+c.csv").write_text(
        'Order ID,City\nO1,Zürich\nO2,"12 wide\nO3,Bern\n', encoding="utf-8"
    )
    (tmp_path / "d.csv").write_text("Order ID,City\nO4,Genève\n", encoding="utf-8")
    records = csv_files.read_order_records(spark, str(tmp_path), "utf8")
    assert_same_rows(
        collect_rows(
            csv_files.filter_well_formed(records).select("file_name", "file_no", "city")
        ),
        [("a b+c.csv", 1, "Zürich"), ("d.csv", 2, "Genève")],
    )
    assert_same_rows(
        collect_rows(csv_files.malformed(records).select("text")),
        [('O2,"12 wide',), ("O3,Bern",)],
    )


def test_rejects_encodings_not_splittable_on_line_feeds(spark, tmp_path):
    with pytest.raises(ValueError, match="encoding"):
        csv_files.read_order_records(spark, str(tmp_path), "utf-16")


def test_csv_load_matches_order_lines_load_and_is_idempotent(
    spark, awkward_dir, store_dir, tmp_path
):
    records = [
        record
        for records in parse_reference_files(awkward_dir).values()
        for record in records
    ]
    lines_dir = write_tables(
        tmp_path,
        order_lines=[line | {"line_no": n} for n, line in enumerate(records) if line],
    )
    count_exprs = "count(DISTINCT product_id), count(DISTINCT customer_id), count(DISTINCT region), count(*)"
    expected = query(
        lines_dir,
        f"SELECT {count_exprs}, sum(sales), sum(profit) FROM ({CLEAN_ORDER_LINES})",
    )
    for load_date in (date(2027, 1, 1), date(2027, 1, 2)):
        report = loading.load_warehouse_from_csv(
            spark, awkward_dir, load_date=load_date, store_dir=store_dir
        )
        assert collect_rows(report) == expected

    store = Store(spark, store_dir)
    assert_same_rows(
        collect_rows(store.read("dim_product")),
        collect_rows(extracts.build_dim_product(spark, lines_dir)),
    )
    tables = ("fact_sales", extracts.REFUSED_LINES, extracts.MALFORMED_RECORDS)
    assert sum(store.read(table).count() for table in tables) == len(records)


def test_scd2_update_from_csv_uses_first_record_per_customer(spark, awkward_dir):
    first_record_by_customer = {}
    for records in parse_reference_files(awkward_dir).values():
        for record in filter(by_hand.is_usable, filter(None, records)):
            first_record_by_customer.setdefault(record["customer_id"], record)
    expected = by_hand.CustomerDimension(read_rows(awkward_dir, "dim_customer"))
    for record in first_record_by_customer.values():
        expected.apply(record, date(2027, 1, 1))
    merged_df = history.scd2_update_from_csv(
        spark, awkward_dir, effective=date(2027, 1, 1)
    )
    assert_same_rows(collect_rows(merged_df), expected.as_tuples())


def expected_log_entries(data_dir: str) -> list[tuple]:
    required_columns = ("order_id", "customer_id", "product_id", "sales", "quantity")
    entries = []
    for file_id, records in parse_reference_files(data_dir).items():
        well_formed = list(filter(None, records))
        num_incomplete = sum(
            any(record[name] is None for name in required_columns)
            for record in well_formed
        )
        total_sales = sum((record["sales"] or 0 for record in well_formed), Decimal(0))
        entries.append(
            (
                file_id,
                len(well_formed),
                len(records) - len(well_formed),
                num_incomplete,
                total_sales,
            )
        )
    return entries


def test_archived_files_are_ingested_once(spark, data_dir, store_dir):
    for _ in range(2):
        assert_same_rows(
            collect_rows(stream_csv_ingest(spark, data_dir, store_dir=store_dir)),
            expected_log_entries(data_dir),
        )


@pytest.fixture
def checkpoint_compacted_often(spark):
    spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    yield
    spark.conf.unset("spark.sql.streaming.fileSource.log.compactInterval")


@pytest.mark.usefixtures("checkpoint_compacted_often")
def test_new_files_are_ingested_exactly_once_across_restarts(
    spark, awkward_dir, store_dir, tmp_path, stop_at
):
    landing_dir = tmp_path / "landing"
    files = read_rows(awkward_dir, "order_files")
    landing_dir.mkdir()

    def run_ingest():
        return stream_csv_ingest(
            spark,
            "unused",
            csv_dir=str(landing_dir),
            store_dir=store_dir,
            files_per_increment=3,
        )

    after_publishing = (increments.log, "info")
    before_publishing = (Store, "_publish")
    for new_files, failure_point in [
        (files[4:], after_publishing),
        (files[:4], before_publishing),
    ]:
        for file in new_files:
            (landing_dir / f"{file['file_id']}_May orders+é.csv").write_bytes(
                file["content"]
            )
        with stop_at(*failure_point):
            run_ingest()
        log_df = run_ingest()
    expected = expected_log_entries(awkward_dir)
    assert_same_rows(collect_rows(log_df), expected)
    assert Store(spark, store_dir).read("order_records").count() == sum(
        entry[1] for entry in expected
    )
