"""Utilities for processing text on Python workers in size-bounded slices."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps working memory proportional to one slice, regardless of Spark's Arrow batch size.
_SLICE_BYTES = 1 << 18

# About 120 MB, just below the threshold at which a dict doubles its hash table.
_CACHE_MAX_ENTRIES = 690_000
_CACHE_MAX_KEY_LENGTH = 48
_COMPUTE_BATCH_SIZE = 20_000

SliceFunction = Callable[[list[bytes]], pa.Array]


def utf8(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8. Spark does not validate strings, so invalid bytes become U+FFFD instead of failing the job."""
    return text.decode(errors="replace")


def slice_by_size(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Yield size-bounded slices of an array. Values are never split, so a slice's last value may exceed the limit."""
    lengths = sizes.fill_null(0).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(offsets // _SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*boundaries, len(values)]):
        yield values[start:end]


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], SliceFunction],
    data_type: str,
    *,
    evaluate_once: bool = False,
) -> Column:
    """Map each text to one value. Each task calls `make_mapper` once and applies the result to every slice of texts.

    `evaluate_once` marks the UDF nondeterministic so the optimizer does not inline it into downstream expressions.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch)):
                yield mapper(texts.to_pylist())

    udf = F.arrow_udf(map_batches, data_type)
    return (udf.asNondeterministic() if evaluate_once else udf)(utf8(text))


def list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Build a zero-copy Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. The folder defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BoundedCache(dict):
    """A memoization cache with dict-speed lookups. It stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value

    def of_all(self, keys: list, compute_batch: Callable[[list], list]) -> list:
        """Look up distinct keys, computing cache misses for short keys in batches. Values must not be None."""
        values = [*map(self.get, keys)]
        missing_indices = [i for i, value in enumerate(values) if value is None]
        for start in range(0, len(missing_indices), _COMPUTE_BATCH_SIZE):
            batch_indices = missing_indices[start : start + _COMPUTE_BATCH_SIZE]
            if len(self) + len(batch_indices) > _CACHE_MAX_ENTRIES:
                self.clear()
            if cacheable_keys := [
                keys[i] for i in batch_indices if len(keys[i]) <= _CACHE_MAX_KEY_LENGTH
            ]:
                self.update(
                    zip(cacheable_keys, compute_batch(cacheable_keys), strict=True)
                )
            for i in batch_indices:
                values[i] = self[keys[i]]
        return values
