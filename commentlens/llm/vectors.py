"""Reading vectors out of Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the vectors that have a direction.

    Vectors take no part if they are null, empty, zero, of another length than
    ``width`` (or than the first usable one), or hold null or non-finite numbers.
    """
    numbers = column.flatten()
    values = numbers.to_numpy(zero_copy_only=False).astype(np.float64)
    if numbers.null_count:
        values[numbers.is_null().to_numpy(zero_copy_only=False)] = np.nan
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    ends = np.cumsum(sizes)
    if width is None:
        width = int(sizes.max(initial=0))
    right = np.flatnonzero((sizes == width) & (width > 0))
    if not len(right):
        return right, np.zeros((0, width or 0))
    rows = values[(ends[right] - width)[:, None] + np.arange(width)]
    good = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    return right[good], rows[good]


def units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small numbers."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
