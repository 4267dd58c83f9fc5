"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def columns_to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a NumPy matrix with one row per input column."""
    return np.vstack([column.to_numpy(zero_copy_only=False) for column in columns])


def columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns of a table as NumPy arrays."""
    return [table[name].to_numpy() for name in names]
