"""Reading and writing web archives in the WARC format (ISO 28500), one file per task.

Files are streamed record by record, so they can be of any size. `captures` assembles the parsed records.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.texts import decode_utf8, utf8
from tillhouse.operators.joins import lookup
from tillhouse.runtime import create_scratch_dir, stage
from tillhouse.sources.folders import (
    Folder,
    create_from_task,
    resolve_worker_filesystem,
)

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "header": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

# Defined by the standards: the header and record terminator, the gzip magic number, and the revisit profile URI.
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Characters allowed unescaped in a URI, in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_PAGES_PER_WRITE = 64
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    gzip_level: int = 3,
) -> str:
    """Write `page_id`, `url` and `html` as WARC files to a new folder or a scratch directory, and return its path.

    Each page produces a request, a response, and a metadata record with its id, each as a separate gzip member.
    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest id (nulls last) gets the response, and the
    others get a revisit record that refers to it. Null html is written as empty, a null URL becomes about:blank, and
    invalid URI characters are percent-encoded. Record ids are derived from the content, so duplicate rows form one
    capture. Other columns are ignored.
    """
    spark = pages.sparkSession
    if folder and Folder(spark, folder).has(""):
        raise FileExistsError(f"{folder} exists already")
    folder = (
        Folder(spark, folder).create()
        if folder
        else create_scratch_dir(spark, "archives")
    )

    rows = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    rows = rows.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "capture"))[
        "capture"
    ]
    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = stage(
        by_digest.agg(
            first_capture.alias("original"), F.count("*").alias("pages")
        ).where("pages > 1")
    )
    rows = lookup(
        rows,
        {"digest": duplicates.drop("pages")},
        "left",
        spread_by="capture",
        typical_rows=duplicates,
        counted_in="pages",
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    written_files = rows.mapInArrow(
        partial(_write_file, folder, date, gzip_level), "file string"
    )
    written_files.write.format("noop").mode("append").save()
    return folder


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the *.warc and *.warc.gz files in a folder, returning one row per record.

    `header` contains all WARC named fields as text. HTTP messages are split into `http_head` and `payload`, which is
    not decoded; any other block goes entirely into `payload`. A corrupt file fails the job with an error naming it.
    """
    # Without the content column, Spark only lists the files and assigns them to tasks by size.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filename = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
    with create_from_task(folder, filename) as stream:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_WRITE):
                pages = batch.slice(start, _PAGES_PER_WRITE).to_pylist()
                records = (
                    record
                    for page in pages
                    for record in _serialize_capture(date, **page)
                )
                stream.write(
                    b"".join(
                        zlib.compress(record, level, 16 + zlib.MAX_WBITS)
                        for record in records
                    )
                )
    yield pa.record_batch({"file": [filename]})


def _serialize_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    capture: str,
    original: str | None,
) -> Iterator[bytes]:
    target_uri = quote(url or "about:blank", _URI_SAFE_CHARS)
    host, _, path = target_uri.partition("#")[0].partition("://")[2].partition("/")

    def build_record(
        record_type: str, role: str, content_type: str, block: bytes, *fields: str
    ) -> bytes:
        header = (
            "WARC/1.1",
            f"WARC-Type: {record_type}",
            f"WARC-Record-ID: {_record_id(capture, role)}",
            f"WARC-Date: {date}",
            f"WARC-Target-URI: {target_uri}",
            *fields,
            f"Content-Type: {content_type}",
            f"Content-Length: {len(block)}",
        )
        return b"".join(("\r\n".join(header).encode(), _BLANK_LINE, block, _BLANK_LINE))

    concurrent_to = f"WARC-Concurrent-To: {_record_id(capture, 'answer')}"
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request", "request", "application/http;msgtype=request", request, concurrent_to
    )

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, fields = "response", [f"WARC-Payload-Digest: sha256:{digest}"]
    if original not in (None, capture):
        record_type, payload = "revisit", b""
        fields += (
            f"WARC-Refers-To: {_record_id(original, 'answer')}",
            f"WARC-Profile: {_IDENTICAL_PAYLOAD_PROFILE}",
        )
    yield build_record(
        record_type,
        "answer",
        "application/http;msgtype=response",
        http_head.encode() + payload,
        *fields,
    )

    metadata = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    yield build_record(
        "metadata", "metadata", "application/warc-fields", metadata, concurrent_to
    )


def _record_id(capture: str, role: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture}/{role}').urn}>"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for record in _read_file(uri):
            records.append(record)
            buffered_bytes += len(record["header"]) + len(record["payload"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    filesystem, path = resolve_worker_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek().startswith(_GZIP_MAGIC)
            else raw
        )
        try:
            for line in stream:
                if line.strip():
                    yield {"file": uri} | _read_record(line, stream)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> dict:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {first_line[:20]!r}")
    lines = []
    while (line := stream.readline()).strip():
        # Unfold headers: a line that starts with whitespace continues the previous line.
        lines.append(
            (lines.pop() + b" " if lines and line[:1].isspace() else b"") + line.strip()
        )
    header = decode_utf8(b"\n".join(lines))
    pairs = [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in header.split("\n"))
    ]
    fields = dict(pairs)

    length = int(fields.get("content-length", -1))
    if length < 0 or len(block := stream.read(length)) < length:
        raise ValueError(
            f"record {fields.get('warc-record-id')} is cut short or has no length"
        )
    http_head = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, block = block.partition(_BLANK_LINE)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "concurrent_to": [
            value for name, value in pairs if name == "warc-concurrent-to"
        ],
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "header": header,
        "http_head": http_head and http_head.decode("latin-1"),
        "payload": block,
    }
