"""The facts of a warehouse as a stream: files that land in `fact_sales.parquet`, and what loads publish.

A store's version files appear only once a load is complete, and each names the folders that the load added. So the
stream follows those files, and never sees a load that stopped halfway.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.star import Star
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.folders import resolve_worker_filesystem
from tillhouse.sources.store import VERSIONS_DIR, Store, is_plain
from tillhouse.streaming.increments import create_file_stream_reader, stream_files

_START_VERSION_MARKER = "facts followed from"
_VERSION_SCHEMA = "version bigint, tables struct<fact_sales: struct<parts: array<string>, added: array<string>>>"

_STALE_DIMENSIONS_ERROR = (
    "The warehouse was loaded after the stream had read its dimensions"
)
_FACTS_CHANGED_ERROR = "Facts that the stream has counted were changed or removed; start it anew with another store"


def run_fact_stream(
    data_dir: str,
    store: Store,
    files_per_increment: int | None,
    run_query: Callable[[Star], None],
) -> None:
    """Call `run_query` with a star schema whose facts are a stream and whose aggregates are written to `store`.

    Facts must join to the dimension rows loaded with them. If a load commits while the stream is running, the stream
    stops before processing that load and `run_query` is called again with refreshed dimensions.
    """
    while True:
        source = Store(store.spark, data_dir)
        star = Star(source.read)
        try:
            return run_query(
                star.with_facts(
                    _read_fact_stream(source, store, files_per_increment), star.facts
                )
            )
        except StreamingQueryException as error:
            if (
                _STALE_DIMENSIONS_ERROR not in str(error)
                or Store(store.spark, data_dir).version == source.version
            ):
                raise


def _read_fact_stream(
    source: Store, store: Store, files_per_increment: int | None
) -> DataFrame:
    """Stream the snapshot of facts at the stream's initial version, followed by facts appended in later versions."""
    spark = source.spark
    if not store.mark(_START_VERSION_MARKER):
        store.set_mark(
            _START_VERSION_MARKER,
            {
                "version": source.version,
                "plain": [*filter(is_plain, source.folders("fact_sales"))],
            },
        )
    start_marker = store.mark(_START_VERSION_MARKER)

    versions_df = (
        create_file_stream_reader(spark, files_per_increment)
        .schema(_VERSION_SCHEMA)
        .json(f"{source.root}/{VERSIONS_DIR}/*.json")
    )
    fact_metadata = F.col("tables.fact_sales")
    new_parts = (
        F.when(F.col("version") == start_marker["version"], fact_metadata.parts)
        .when(fact_metadata.added.isNull(), F.raise_error(_FACTS_CHANGED_ERROR))
        .when(
            (F.col("version") > source.version) & (F.size(fact_metadata.added) > 0),
            F.raise_error(_STALE_DIMENSIONS_ERROR),
        )
        .otherwise(fact_metadata.added)
    )
    part_uri = F.when(F.col("part").contains(":"), F.col("part")).otherwise(
        F.concat(F.lit(f"{source.root}/"), "part")
    )
    facts_df = (
        versions_df.filter(
            (F.col("version") >= start_marker["version"]) & fact_metadata.isNotNull()
        )
        .select(F.explode_outer(new_parts).alias("part"))
        .filter(~F.col("part").endswith(".parquet"))
        .select(part_uri.alias("folder"))
        .mapInArrow(_list_files, "file string")
        .repartition("file")
        .mapInArrow(_read_files, FACT_SALES.toNullable())
    )
    for folder in start_marker["plain"]:
        facts_df = facts_df.union(
            stream_files(spark, folder, FACT_SALES, files_per_increment)
        )
    return facts_df


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        filesystem, path = resolve_worker_filesystem(folder)
        file_names = (
            file_info.base_name
            for file_info in filesystem.get_file_info(FileSelector(path))
            if file_info.extension == "parquet"
        )
        yield pa.record_batch(
            {"file": pa.array([f"{folder}/{name}" for name in file_names], pa.string())}
        )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        filesystem, path = resolve_worker_filesystem(uri)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for fact_batch in parquet_file.iter_batches(
                columns=FACT_SALES.names, use_threads=False
            ):
                # Column nullability varies between files, but a task's batches must share one schema.
                yield pa.record_batch(fact_batch.columns, names=fact_batch.schema.names)
