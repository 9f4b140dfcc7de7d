"""Exact deduplication that shuffles fingerprints instead of the corpus (Sanders, Schlag and Müller, 2013).

1. Each partition sorts truncated hashes of its texts and sends them, Golomb-coded, to the reducer for each hash range.
2. Each reducer responds to every message with a bitmap of the hashes that it received more than once.
3. Each partition is read again along with its responses. A text with a unique hash has no duplicate. Only the
   remaining duplicate candidates are shuffled and compared byte for byte.

Responses are stored in the shared checkpoint directory. A row with no response, because the second read was
partitioned differently, is treated as a candidate. Neither this nor a hash collision can change the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.golomb import decode, encode
from tillhouse.operators.joins import lookup
from tillhouse.runtime import create_scratch_dir, get_shuffle_partitions, stage
from tillhouse.sources.folders import resolve_worker_filesystem

# Matches any run of ASCII whitespace other than a single space.
_UNEVEN_SPACE = r"\s(?:\s+|(?<! ))"

_HASHES_PER_SENDING = 1 << 20
_HASHES_PER_OWNER = 1 << 21
_SENDERS_PER_MAILBOX = 8


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def exact_duplicates(
    docs: DataFrame,
    *,
    spare_bits: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id column, `keep_id`, `group_size`, `kept` and `text_sha256` of its whitespace-normalized text.

    Exactly one row is kept per distinct normalized text, even when entire rows are duplicated: one with the smallest
    id, nulls last. Other columns are ignored. About one in 2 ** `spare_bits` unique texts is a false positive and is
    shuffled unnecessarily.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), normalize_whitespace(text_column).alias("text")
    )
    flagged = stage(
        texts.select(
            _dedup_sort_key("id").alias("row"),
            F.sha2("text", 256).alias("text_sha256"),
            F.when(
                build_duplicate_candidate_filter(texts, F.col("text"), spare_bits),
                F.col("text"),
            ).alias("text"),
        )
    )
    candidates = flagged.filter("text IS NOT NULL")
    groups = stage(
        candidates.groupBy("text").agg(
            F.min("row").alias("keeper"), F.count("*").alias("size")
        )
    )
    verified = lookup(
        candidates,
        {"text": groups},
        spread_by="row",
        typical_rows=groups,
        counted_in="size",
    )
    unique = flagged.filter("text IS NULL").withColumns(
        {"keeper": F.col("row"), "size": F.lit(1)}
    )
    return verified.unionByName(unique).select(
        F.col("row.id").alias(id_column),
        F.col("keeper.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.expr("row.number = keeper.number").alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    spare_bits: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all columns and the original text."""
    is_candidate = build_duplicate_candidate_filter(
        docs, normalize_whitespace(text_column), spare_bits
    ).alias("suspect")
    flagged = stage(
        docs.select(
            F.struct("*").alias("doc"),
            _dedup_sort_key(id_column).alias("row"),
            is_candidate,
        )
    )
    groups = flagged.filter("suspect").groupBy(
        normalize_whitespace(F.col("doc")[text_column])
    )
    deduplicated = groups.agg(F.min_by("doc", "row").alias("doc"))
    return (
        flagged.filter("NOT suspect")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def build_duplicate_candidate_filter(
    df: DataFrame, value: Column, spare_bits: int = 10
) -> Column:
    """Run the fingerprint exchange and return a predicate on `df` that is false only where `value` is unique."""
    spark, row_count = df.sparkSession, df.count()
    hash_bits = min(62, max(1, row_count.bit_length() + spare_bits))
    num_ranges = max(
        get_shuffle_partitions(spark), math.ceil(row_count / _HASHES_PER_OWNER)
    )
    range_size = -(-(2**hash_bits) // num_ranges)
    fingerprint = F.shiftrightunsigned(F.xxhash64(value), 64 - hash_bits)

    message_schema = "sender int, range_start bigint, code binary"
    messages = df.select(fingerprint.alias("hash")).mapInArrow(
        partial(_route_hashes, range_size), message_schema
    )
    responses = messages.groupBy("range_start").applyInArrow(
        _flag_repeated_hashes, f"{message_schema}, repeated binary"
    )
    response_dir = create_scratch_dir(spark, "answers")
    partitioned = responses.withColumn(
        "mailbox", F.expr(f"sender DIV {_SENDERS_PER_MAILBOX}")
    ).repartition("mailbox")
    partitioned.write.mode("append").partitionBy("mailbox").parquet(response_dir)

    def is_candidate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unique_hashes = _read_unique_hashes(
            response_dir, TaskContext.get().partitionId()
        )
        for batch in batches:
            hashes = batch.to_numpy()
            yield pa.array(
                unique_hashes.searchsorted(hashes, "left")
                == unique_hashes.searchsorted(hashes, "right")
            )

    return F.arrow_udf(is_candidate, "boolean").asNondeterministic()(fingerprint)


def _dedup_sort_key(id_column: str) -> Column:
    """Build a key that sorts by id, nulls last, and uniquely identifies duplicate rows once it is staged."""
    tiebreaker = F.monotonically_increasing_id()
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        tiebreaker.alias("number"),
    )


def _route_hashes(
    range_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty(0, np.int64)
    for batch in batches:
        buffer = np.append(buffer, batch["hash"].to_numpy())
        if len(buffer) >= _HASHES_PER_SENDING:
            yield _build_hash_messages(buffer, range_size)
            buffer = buffer[:0]
    if len(buffer):
        yield _build_hash_messages(buffer, range_size)


def _build_hash_messages(hashes: np.ndarray, range_size: int) -> pa.RecordBatch:
    """Build one message per hash range. Each hash is sent at most twice, so large duplicate groups cause no skew."""
    values, counts = np.unique(hashes, return_counts=True)
    range_ids, offsets = np.divmod(np.repeat(values, np.minimum(counts, 2)), range_size)
    distinct_range_ids, start_indices = np.unique(range_ids, return_index=True)
    sender = np.full(len(distinct_range_ids), TaskContext.get().partitionId(), np.int32)
    codes = [encode(part) for part in np.split(offsets, start_indices[1:])]
    return pa.record_batch(
        {
            "sender": sender,
            "range_start": distinct_range_ids * range_size,
            "code": codes,
        }
    )


def _flag_repeated_hashes(messages: pa.Table) -> pa.Table:
    decoded = [decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    is_repeated = counts[inverse] > 1
    offsets = np.cumsum([0, *map(len, decoded)])
    bitmaps = [
        np.packbits(is_repeated[start:end]).tobytes()
        for start, end in pairwise(offsets)
    ]
    return messages.append_column("repeated", pa.array(bitmaps))


def _read_unique_hashes(response_dir: str, sender: int) -> np.ndarray:
    """Return the sorted hashes from partition `sender` that occur exactly once in the corpus."""
    fs, root = resolve_worker_filesystem(response_dir)
    selector = FileSelector(
        f"{root}/mailbox={sender // _SENDERS_PER_MAILBOX}", allow_not_found=True
    )
    unique_hashes = [np.empty(0, np.int64)]
    for file_info in fs.get_file_info(selector):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=fs) as parquet_file:
                responses = parquet_file.read(use_threads=False)
            for response in responses.filter(
                pc.equal(responses["sender"], sender)
            ).to_pylist():
                hashes = response["range_start"] + decode(response["code"])
                is_repeated = np.unpackbits(
                    np.frombuffer(response["repeated"], np.uint8), count=len(hashes)
                )
                unique_hashes.append(hashes[is_repeated == 0])
    return np.sort(np.concatenate(unique_hashes))
