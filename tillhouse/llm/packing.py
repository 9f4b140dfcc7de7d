"""Sequence packing for training, using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built only from the histogram of chunk lengths, so its size depends on the sequence capacity
rather than the corpus size. Chunks are then assigned to positions in the plan by rank, longest first.
"""

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import array_literal, search_sorted
from tillhouse.llm.bpe import ID_BYTES, BytePairTokenizer
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import stage

_PLACEMENTS_TYPE = "array<struct<first_rank: bigint, first_sequence: bigint, sequences: bigint, offset: bigint>>"


class Pattern(NamedTuple):
    """A layout shared by `sequences` packs: `runs` of (length, chunk count), longest first, using `filled` tokens."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        """Return the pattern produced by appending a chunk of `length` to `num_sequences` of these sequences."""
        *longer_runs, (last_length, count) = self.runs
        runs = (
            (*longer_runs, (last_length, count + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.filled + length, runs, num_sequences)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunks, longest first, to the least-filled sequences, opening new sequences when they do not fit.

    Each length adds at most two patterns. Patterns are returned fullest first.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heappop(patterns)
            num_placed = min(remaining, shortest.sequences)
            heappush(patterns, shortest.extended(length, num_placed))
            if num_placed < shortest.sequences:
                heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_placed),
                )
            remaining -= num_placed
        # Only a new sequence has room for this length, so fill each one before opening the next.
        num_full, remainder = divmod(remaining, capacity // length)
        for num_chunks, num_sequences in (capacity // length, num_full), (remainder, 1):
            if num_chunks and num_sequences:
                heappush(
                    patterns,
                    Pattern(
                        num_chunks * length, ((length, num_chunks),), num_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def chunk_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int,
    *,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of `capacity` tokens. The last may be shorter.

    Returns the ID column, `start` (token offset within the document), `length`, `ids` (little-endian 32-bit token
    IDs as bytes) and `doc_tokens`. Other columns are dropped. A null or empty text yields one chunk containing only
    `end_id`. Every row is chunked, including duplicates and rows with a null ID.
    """
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES
    chunk_type = pa.struct(
        {
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
            "doc_tokens": pa.int64(),
        }
    )

    def split_chunks(ids: bytes) -> list[tuple]:
        slices = (
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        )
        return [
            (i * capacity, len(chunk) // ID_BYTES, chunk, len(ids) // ID_BYTES)
            for i, chunk in enumerate(slices)
        ]

    chunks = tokenizer.encode_into(
        text_column,
        lambda encoded: pa.array(
            [split_chunks(ids + eos_bytes) for ids in encoded], pa.list_(chunk_type)
        ),
        "array<struct<start: bigint, length: bigint, ids: binary, doc_tokens: bigint>>",
    )
    return docs.select(id_column, chunks.alias("pieces")).select(
        id_column, F.inline("pieces")
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, *, shuffle_by: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, both zero-based and without gaps.

    Raises ValueError unless every `length` is between 1 and `capacity`. Equal-length chunks are ordered by a hash of
    `shuffle_by`, which separates chunks adjacent in the corpus and keeps reruns deterministic. Duplicate rows each
    get their own position. Existing `sequence_id` and `offset` columns are replaced. All other columns are carried
    through, so drop the token IDs first if only the layout is needed.
    """
    staged = stage(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            (capacity - F.col("length")).alias("room"),
            F.xxhash64(*shuffle_by).alias("turn"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # Map all out-of-range lengths to null to keep the histogram bounded.
    length = F.when(F.col("room").between(0, capacity - 1), capacity - F.col("room"))
    histogram = dict(staged.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = _build_placements(plan_patterns(histogram, capacity))
    run_index = (
        search_sorted(
            [placement["first_rank"] for placement in placements],
            "bigint",
            F.col("rank"),
        )
        - 1
    )
    return (
        number_rows(staged, ["room", "turn", "row"], "rank", after=-1)
        .withColumn(
            "place", F.get(array_literal(placements, _PLACEMENTS_TYPE), run_index)
        )
        .selectExpr(
            "piece.*",
            "place.first_sequence + (rank - place.first_rank) % place.sequences AS sequence_id",
            "place.offset + (rank - place.first_rank) DIV place.sequences * piece.length AS offset",
        )
    )


def _build_placements(patterns: list[Pattern]) -> list[dict[str, int]]:
    """Return one placement per run of each pattern, ordered by the rank of its first chunk."""
    runs, first_seq = [], 0
    for pattern in patterns:
        offset = 0
        for length, num_chunks in pattern.runs:
            runs.append((-length, first_seq, pattern.sequences, offset, num_chunks))
            offset += length * num_chunks
        first_seq += pattern.sequences
    placements, rank = [], 0
    for _, first_seq, num_seqs, offset, num_chunks in sorted(runs):
        placements.append(
            {
                "first_rank": rank,
                "first_sequence": first_seq,
                "sequences": num_seqs,
                "offset": offset,
            }
        )
        rank += num_seqs * num_chunks
    return placements


def assemble_sequences(
    packed: DataFrame, capacity: int, *, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and the chunk `lengths` for the attention mask."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )
