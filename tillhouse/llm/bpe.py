"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

Both operations are column expressions, so they need no shuffle. Each task caches the token ids of the words it has
seen, so only a small fraction of the words go through the merge algorithm.
"""

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Hashable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.texts import (
    BoundedCache,
    SliceFunction,
    decode_utf8,
    list_array,
    map_texts,
    slice_by_size,
)

ID_BYTES = 4

# Splits text into words: contractions, letters, numbers, other symbols and whitespace. Merges never span two words.
_PRETOKENIZE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# A space before non-whitespace always starts a word, and is far cheaper to match than the full pattern.
_LEADING_SPACE = re.compile(r" (?=\S)")

# Bytes that a vocabulary file maps to the same code point. The rest map to consecutive code points from U+0100.
_VISIBLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))

Merge = tuple[float, Hashable]


def merge_symbols(
    initial_symbols: Iterable[Hashable], get_merge: Callable[[tuple], Merge | None]
) -> list:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost on ties, in O(n log n).

    `get_merge` returns the rank and merged symbol for a pair, or None. Symbols are stored in a doubly linked list and
    candidate merges in a heap. Stale heap entries are skipped when popped.
    """
    # The trailing None is a sentinel for both ends of the list, since index -1 also points to it.
    symbols = [*initial_symbols, None]
    prev_idx = list(range(-1, len(symbols) - 1))
    next_idx = list(range(1, len(symbols) + 1))
    heap = [
        (merge[0], i, pair, merge[1])
        for i, pair in enumerate(pairwise(symbols))
        if (merge := get_merge(pair))
    ]
    heapify(heap)
    while heap:
        _, left, pair, merged = heappop(heap)
        right = next_idx[left]
        if symbols[left] != pair[0] or symbols[right] != pair[1]:
            continue
        symbols[left], symbols[right] = merged, None
        predecessor = prev_idx[left]
        successor = next_idx[right]
        next_idx[left], prev_idx[successor] = successor, left
        if merge := get_merge(pair := (symbols[predecessor], merged)):
            heappush(heap, (merge[0], predecessor, pair, merge[1]))
        if merge := get_merge(pair := (merged, symbols[successor])):
            heappush(heap, (merge[0], left, pair, merge[1]))
    return [symbol for symbol in symbols if symbol is not None]


class _Encoder:
    """Per-task encoder. Token ids are packed as little-endian 32-bit integers, so concatenation is a memory copy."""

    def __init__(
        self, byte_ids: list[int], merges: dict[tuple, Merge], added_ids: dict[str, int]
    ):
        self._byte_ids = byte_ids
        self._merge_of = merges.get
        self._added = {
            token: struct.pack("<I", token_id) for token, token_id in added_ids.items()
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_ids, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})").split
        self._find_words = regex.compile(_PRETOKENIZE_PATTERN).findall
        self._of_word = BoundedCache(self._merge_word).__getitem__
        self._after_space = BoundedCache(self._encode_after_space).__getitem__

    def encode(self, text: bytes) -> bytes:
        parts = self._around_added(decode_utf8(text))
        return b"".join(
            self._added.get(part) or self._encode_plain(part) for part in parts
        )

    def _encode_plain(self, text: str) -> bytes:
        chunks = iter(_LEADING_SPACE.split(text))
        return b"".join(
            [
                *map(self._of_word, self._words(next(chunks))),
                *map(self._after_space, chunks),
            ]
        )

    def _encode_after_space(self, chunk: str) -> bytes:
        """Encode a chunk that follows a space. Most chunks are one word or start with an already cached word."""
        first, *rest = (" " + chunk,) if chunk.isalpha() else self._words(" " + chunk)
        if not rest:
            return self._merge_word(first)
        return self._after_space(first[1:]) + b"".join(map(self._of_word, rest))

    def _words(self, chunk: str) -> list[str]:
        if chunk.isascii() or "Cn" not in map(unicodedata.category, chunk):
            return self._find_words(chunk)
        # Whether a recently added character is a letter depends on the Unicode version, so defer to `tokenizers`.
        return [
            chunk[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                chunk
            )
        ]

    def _merge_word(self, word: str) -> bytes:
        ids = merge_symbols(
            map(self._byte_ids.__getitem__, word.encode()), self._merge_of
        )
        return struct.pack(f"<{len(ids)}I", *ids)


class _TiktokenEncoder(_Encoder):
    """Equivalent encoder backed by tiktoken's native code, which ranks merges by the id of the merged token."""

    def __init__(
        self,
        byte_ids: list[int],
        merges: dict[tuple, Merge],
        added_ids: dict[str, int],
        token_bytes: list[bytes],
    ):
        super().__init__(byte_ids, merges, added_ids)
        ranks = {
            token_bytes[i]: i
            for i in (*byte_ids, *(merged for _, merged in merges.values()))
        }
        self._compiled = tiktoken.Encoding(
            "merges",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _encode_plain(self, text: str) -> bytes:
        try:
            return (
                self._compiled.encode_to_numpy(text).astype("<u4", copy=False).tobytes()
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
            return super()._encode_plain(text)


class BytePairTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizers` JSON file and broadcast, so executors don't need the file."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_ids = [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)]
        self._encoding = spark.sparkContext.broadcast((byte_ids, merges, added_ids))
        self._ids_follow_ranks = all(
            prev[1] < curr[1] for prev, curr in pairwise(merges.values())
        )

        token_bytes = {
            token_id: (
                token.encode()
                if token in added_ids
                else bytes(map(byte_decoder.get, token))
            )
            for token, token_id in (vocab | added_ids).items()
        }
        self._strings = spark.sparkContext.broadcast(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array<int> of token ids. Null or empty text yields an empty array.

        No tokens are added or truncated. A special token that appears in the text is encoded as its own id.
        """
        encoding = self._encoding

        def to_list_array(packed_ids: list[bytes]) -> pa.Array:
            return list_array(
                np.frombuffer(b"".join(packed_ids), "<i4"),
                [len(row) // ID_BYTES for row in packed_ids],
            )

        return _encode_column(
            text, lambda: _Encoder(*encoding.value), to_list_array, "array<int>"
        )

    def encode_into(
        self, text: Column | str, convert: SliceFunction, data_type: str
    ) -> Column:
        """Encode text for bulk output, using `convert` to build column values from packed little-endian 32-bit ids.

        When token ids follow merge order, as they usually do, this uses tiktoken and is several times faster.
        """
        encoding, vocab = self._encoding, self._strings
        if self._ids_follow_ranks:
            return _encode_column(
                text,
                lambda: _TiktokenEncoder(*encoding.value, vocab.value),
                convert,
                data_type,
            )
        return _encode_column(
            text, lambda: _Encoder(*encoding.value), convert, data_type
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text, including special tokens.

        Null and unknown ids are skipped, a null array yields an empty string, and a truncated character becomes U+FFFD.
        """
        vocab = self._strings

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Negative and too-large ids are both clipped to the trailing empty entry.
            token_bytes = np.array([*vocab.value, b""], object)
            for batch in batches:
                for rows in slice_by_size(batch, batch.value_lengths()):
                    parts = token_bytes[
                        rows.flatten()
                        .fill_null(-1)
                        .to_numpy()
                        .clip(-1, len(token_bytes) - 1)
                    ].tolist()
                    end_offsets = np.cumsum(
                        rows.value_lengths().fill_null(0).to_numpy()
                    )
                    texts = [
                        decode_utf8(b"".join(parts[start:end]))
                        for start, end in pairwise([0, *end_offsets])
                    ]
                    yield pa.array(texts, pa.string())

        return F.arrow_udf(decode_batches, "string")(ids)


def _encode_column(
    text: Column | str,
    encoder_factory: Callable[[], _Encoder],
    convert: SliceFunction,
    data_type: str,
) -> Column:
    def build_encode_fn() -> SliceFunction:
        encoder = encoder_factory()
        return lambda texts: convert([encoder.encode(text) for text in texts])

    # Without `evaluate_once`, Spark re-encodes the text for every Python UDF that consumes the ids.
    return map_texts(text, build_encode_fn, data_type, evaluate_once=True)


def _build_byte_decoder() -> dict[str, int]:
    printable = [byte for span in _VISIBLE_BYTES for byte in span]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    """Check that the spec is byte-level BPE with no options that would make `tokenizers` differ from this module."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
