"""Helpers for writing a stream to a store, committing each micro-batch exactly once."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.runtime import is_local, scratch_scope
from tillhouse.schemas import TABLES
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

# Exact results for arbitrarily late data require unbounded state, so it is kept on disk in RocksDB by default.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_increment: int | None
) -> DataStreamReader:
    """Create a reader that processes files in arrival order, up to `files_per_increment` per trigger if set."""
    # By default Spark ignores files with a timestamp more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_increment)
        if files_per_increment
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read `<table_name>.parquet` as a stream with the table's declared schema."""
    source = Store(spark, data_dir)
    if source.folders(table_name) != [f"{source.root}/{table_name}.parquet"]:
        raise ValueError(
            f"A stream follows the files that land in {table_name}.parquet, but jobs write {table_name} in {data_dir}"
        )
    return stream_files(
        spark, *source.folders(table_name), TABLES[table_name], files_per_increment
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_increment: int | None
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a stream."""
    parent_dir, _, basename = path.rpartition("/")
    # A glob pattern lets the path match either a single file or a directory.
    return (
        create_file_stream_reader(spark, files_per_increment)
        .schema(schema)
        .parquet(f"{parent_dir}/{{{basename}}}")
    )


def run_micro_batches(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> None:
    """Call `process_batch` on each micro-batch, in a transaction that also records the batch ID.

    Spark may replay the last batch after a restart; the recorded ID shows whether it was already committed.
    `process_batch` must read a stateful batch exactly once, so it has to stage any batch it needs to reuse.
    """
    progress_key = f"last increment of {stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.transaction():
            if store.mark(progress_key) == batch_id:
                # Spark's state store only advances if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            store.set_mark(progress_key, batch_id)
            process_batch(batch_df)
        log.info("Published increment %d of %s", batch_id, stream_name)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _default_state_settings(store.spark):
        query = writer.start(
            checkpointLocation=f"{store.root}/_checkpoints/{stream_name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset session configs. A query copies them at startup, so they are reverted on exit."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Spark shuffles every row to the task that holds its state. Deduplicating each Arrow batch first prevents a hot
    key from overloading that task.
    """
    return stream_df.mapInArrow(
        _deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates()


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_rows = (
            pa.Table.from_batches([batch])
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct_rows.to_batches()


def add_to_totals(
    store: Store, table_name: str, amounts_df: DataFrame, keys: list[str]
) -> None:
    """Add `amounts_df` to the stored totals by key and upsert the result. Keys must be non-null."""
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in amounts_df.drop(*keys).schema
    ]
    totals_df = amounts_df.groupBy(keys).agg(*sum_exprs)
    if store.has(table_name):
        totals_df = (
            store.read(table_name)
            .join(totals_df, keys, "left_semi")
            .union(totals_df)
            .groupBy(keys)
            .agg(*sum_exprs)
        )
    store.upsert(table_name, totals_df, keys)
