"""The raw file archive: a table with one row per received file, including its binary content."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.runtime import create_scratch_dir
from tillhouse.sources.folders import Folder, create_from_task


def restore_files(archive: DataFrame, folder: str | None = None) -> str:
    """Restore each archived file byte for byte as `FILE_ID.csv` in `folder` or scratch space, and return the folder.

    Files are written on the executors and committed by rename, so task retries are idempotent.
    """
    spark = archive.sparkSession
    folder = (
        Folder(spark, folder).create() if folder else create_scratch_dir(spark, "files")
    )
    written_ids = archive.select("file_id", "content").mapInArrow(
        partial(_write_files, folder), "file_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()
    return folder


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content in zip(*batch.columns, strict=True):
            with create_from_task(folder, f"{file_id}.csv") as stream:
                stream.write(content.as_py())
        yield batch.select(["file_id"])
