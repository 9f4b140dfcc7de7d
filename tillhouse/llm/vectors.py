"""Utilities for converting Arrow batches of variable-length vectors to NumPy matrices."""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and an L2-normalized float64 matrix per dimension. Vectors must be finite and non-zero."""
    for indices, matrix in _matrices_by_dimension(vectors):
        # Scale first to avoid overflow or underflow when squaring very large or very small components.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def digests(vectors: pa.Array) -> pa.Array:
    """Return each vector's 128-bit BLAKE2b digest, or null if it is null, empty, zero or has a non-finite value."""
    hashes = [None] * len(vectors)
    for indices, matrix in _matrices_by_dimension(vectors):
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        # Adding zero normalizes -0.0 to 0.0.
        for index, vector in zip(
            indices[is_valid].tolist(), matrix[is_valid] + 0.0, strict=True
        ):
            hashes[index] = blake2b(vector, digest_size=16).digest()
    return pa.array(hashes, pa.binary())


def _matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        values = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
        yield indices, values.astype(np.float64).reshape(len(indices), length)
