"""Read a folder of CSV extracts by header name, preserving each record's position.

Spark's CSV source is unsuitable here: it applies one column order to all files, does not number records, and reads
each file in a single task in multiLine mode. Instead, files are read as splittable text, and window functions track
the quote state across lines to find record boundaries, so a file of any size is processed in parallel. Quoting
follows RFC 4180, but only a quote at the start of a field opens a quoted field, so an inch mark is plain text. Lines
after an unterminated quote are reported as malformed rather than dropped.
"""

import codecs
from datetime import date

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.numbers import parse_number
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import stage
from tillhouse.schemas import MEASURE_TYPES

LATIN_1 = "ISO-8859-1"

# Maps the CSV headers of an order extract to column names.
ORDER_HEADERS = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "City": "city",
    "State": "state",
    "Region": "region",
    "Product ID": "product_id",
    "Product Name": "product_name",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

# Maps Python codecs to Spark charsets. Limited to encodings where a line feed is one byte that occurs nowhere else.
_CHARSETS = {"iso8859-1": LATIN_1, "utf-8": "UTF-8", "ascii": "US-ASCII"}

_LINE_NUMBERS_PER_FILE = 10**12
_OPEN_FIELD = '"[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = f'({_OPEN_FIELD}"[^,]*+|[^,]*+),'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'
_RECORD_KEY = ("file_name", "record_no")


def read_order_records(
    spark: SparkSession, folder: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read all records from the order files in a folder. See `order_records` for the output columns."""
    return order_records(read_text_lines(spark.read, folder, encoding))


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read a folder's files as decoded lines, in batch or streaming mode, with each line's input `split` offset."""
    charset = _CHARSETS.get(codecs.lookup(encoding).name)
    if charset is None:
        raise ValueError(
            f"encoding must be one of {sorted(_CHARSETS.values())}, not {encoding!r}"
        )
    return reader.text(folder, lineSep="\n").select(
        decode_file_name("_metadata.file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.decode(F.col("value").cast("binary"), charset).alias("text"),
    )


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of each zero-byte file in a folder. Spark lists these but produces no rows for them."""
    files = spark.read.format("binaryFile").load(folder)
    all_paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    non_empty_files = files.filter("length > 0").select(
        decode_file_name("_metadata.file_name")
    )
    return all_paths.select(decode_file_name("path")).join(
        non_empty_files, "file_name", "left_anti"
    )


def decode_file_name(path_col: str) -> Column:
    """Extract the decoded `file_name` from a column containing a URL-encoded name or path."""
    return F.expr(
        f"url_decode(replace(substring_index({path_col}, '/', -1), '+', '%2B')) AS file_name"
    )


def file_id(file_name: Column | str) -> Column:
    """Parse the numeric prefix of a file name, returning null if there is none."""
    return (
        F.regexp_extract(file_name, "^-?[0-9]+", 0).try_cast("bigint").alias("file_id")
    )


def order_records(lines: DataFrame) -> DataFrame:
    """Parse `read_text_lines` output into one row per record, with file metadata, `record_no` and the source columns.

    The file metadata is `file_name`, `file_id` and `file_no`, which numbers the files by id and then name. Empty
    fields, missing columns and unparseable numbers become null; `order_date` remains a string. `malformed` holds the
    raw text of a record whose field count differs from its header's, and is null for well-formed records.
    """
    records = _merge_multiline_records(stage(_assign_record_numbers(lines))).withColumn(
        "fields", _split_fields()
    )
    headers = ", ".join(f"'{header}'" for header in ORDER_HEADERS)
    files = (
        records.filter("record_no = 0")
        .groupBy(file_id("file_name"), "file_name")
        .agg(F.expr("max(IF(runaway, NULL, fields)) AS header"))
        .selectExpr(
            "file_id",
            "file_name",
            f"coalesce(file_id, {-(2**63)}L) AS known_id",
            "size(header) AS width",
            f"transform(array({headers}), name -> int(array_position(header, name)) - 1) AS positions",
        )
    )
    files = stage(number_rows(stage(files), ["known_id", "file_name"], "file_no"))
    data_rows = lookup(
        records.filter("record_no > 0 OR runaway"),
        {"file_name": files},
        spread_by="record_no",
    )
    aligned = data_rows.selectExpr(
        "*", "transform(positions, place -> nullif(get(fields, place), '')) AS values"
    )
    projected = aligned.selectExpr(
        "file_id",
        "file_no",
        *_RECORD_KEY,
        *(
            f"values[{index}] AS {name}"
            for index, name in enumerate(ORDER_HEADERS.values())
        ),
        "IF(NOT runaway AND size(fields) = width, NULL, text) AS malformed",
    )
    return projected.withColumns(
        {name: parse_number(F.col(name)) for name in MEASURE_TYPES}
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records whose field count matches their header's."""
    return records.filter("malformed IS NULL").drop("malformed")


def malformed(records: DataFrame) -> DataFrame:
    """Return the malformed records with their position, raw text and a `reason`."""
    return records.filter("malformed IS NOT NULL").selectExpr(
        "file_id", *_RECORD_KEY, "malformed AS text", "'malformed' AS reason"
    )


def to_order_lines(records: DataFrame, batch_date: date) -> DataFrame:
    """Combine the well-formed records into one extract. `line_no` increases by file and position, with gaps."""
    line_no = f"file_no * {_LINE_NUMBERS_PER_FILE} + record_no AS line_no"
    columns = (
        line_no,
        f"DATE '{batch_date}' AS batch_date",
        *ORDER_HEADERS.values(),
        *_RECORD_KEY,
    )
    return filter_well_formed(records).selectExpr(*columns)


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Assign each line its `record_no` (0 for the header) and drop empty lines between records.

    A split may begin inside a quoted field, so record starts are counted for both initial quote states. A window
    over one row per split then resolves the actual state and the number of preceding records.
    """
    split_window = Window.partitionBy("file_name", "split").orderBy("ordinal")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    end_states = (
        F.concat(F.lit(prefix), "text").rlike(_ENDS_IN_QUOTES).cast("int")
        for prefix in ("", '"')
    )
    transition = F.when(F.col("text").contains('"'), F.array(*end_states)).otherwise(
        F.expr("array(0, 1)")
    )
    start_counts = (
        F.expr(f"count_if(filled AND before[{state}] = 0)").over(running_window)
        for state in (0, 1)
    )
    line_states = (
        # Generated at the scan, so the ids preserve line order within a split.
        lines.selectExpr(
            "*",
            "monotonically_increasing_id() AS ordinal",
            r"text NOT IN ('', '\r') AS filled",
        )
        .withColumn("effect", transition)
        .transform(_with_initial_quote_state, split_window)
        .withColumn("starts", F.array(*start_counts))
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_states = (
        line_states.groupBy("file_name", "split")
        .agg(
            F.expr(
                "array(max_by(effect[before[0]], ordinal), max_by(effect[before[1]], ordinal)) AS effect"
            ),
            F.expr("array(max(starts[0]), max(starts[1])) AS starts"),
        )
        .transform(_with_initial_quote_state, file_window)
        .withColumn("in_quotes", F.col("before")[0])
        .withColumn(
            "records_before",
            F.coalesce(
                F.expr("sum(starts[in_quotes])").over(preceding_window), F.lit(0)
            ),
        )
        .drop("effect", "before", "starts")
    )
    return (
        line_states.join(split_states, ["file_name", "split"])
        .filter("filled OR before[in_quotes] = 1")
        .selectExpr(
            "file_name",
            "records_before + starts[in_quotes] - 1 AS record_no",
            "struct(split, ordinal) AS place",
            "text",
            "effect[before[in_quotes]] = 0 AS ends_record",
            "before[in_quotes] = 0 AND effect[0] = 0 AS whole_record",
        )
    )


def _with_initial_quote_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `before`: whether a row starts inside quotes (1) or not (0), indexed by its window's initial state.

    A row's `effect` maps its start state to its end state, so it preserves, toggles or unconditionally sets the state.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn(
            "swaps", F.expr("count_if(effect[0] > effect[1])").over(preceding)
        )
        .withColumn(
            "last_set",
            F.expr(
                "last(IF(effect[0] = effect[1], effect[0] + swaps, NULL), true)"
            ).over(preceding),
        )
        .withColumn(
            "before",
            F.array(
                *(
                    F.expr(f"int((coalesce(last_set, {state}) + swaps) % 2)")
                    for state in (0, 1)
                )
            ),
        )
        .drop("swaps", "last_set")
    )


def _merge_multiline_records(numbered_lines: DataFrame) -> DataFrame:
    """Reassemble the rare multiline records. Those with an unterminated quote (`runaway`) remain separate lines."""
    fragments = numbered_lines.filter("NOT whole_record")
    unterminated_flags = fragments.groupBy(*_RECORD_KEY).agg(
        F.expr("NOT any(ends_record) AS runaway")
    )
    merged = (
        lookup(fragments, {_RECORD_KEY: unterminated_flags}, spread_by="place")
        .groupBy(*_RECORD_KEY, "runaway", F.expr("IF(runaway, place, NULL)"))
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(place, text))).text, '\n') AS text"
            )
        )
        .select(*_RECORD_KEY, "runaway", "text")
    )
    single_line_records = numbered_lines.filter("whole_record").selectExpr(
        *_RECORD_KEY, "false AS runaway", "text"
    )
    without_trailing_cr = F.expr(
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return single_line_records.union(stage(merged)).withColumn(
        "text", without_trailing_cr
    )


def _split_fields() -> Column:
    quoted, suffix = (
        f"""regexp_extract(field, '(?s)({_OPEN_FIELD})"(.*)', {group})"""
        for group in (1, 2)
    )
    unquoted = f"""IF(field LIKE '"%', replace(substr({quoted}, 2), '""', '"') || {suffix}, field)"""
    quote_aware_split = f"transform(regexp_extract_all(text || ',', '{_FIELD_AND_COMMA}'), field -> {unquoted})"
    return F.expr(f"""IF(contains(text, '"'), {quote_aware_split}, split(text, ','))""")
