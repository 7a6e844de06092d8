"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tillscope.sources.shipping import ship_library

# Text processing uses tens of bytes of memory per input byte, so tasks work in slices of this size.
_SLICE_BYTES = 2 << 20

Helper = TypeVar("Helper")


@lru_cache(maxsize=1)
def per_worker(make: Callable[..., Helper], setting: Hashable) -> Helper:
    """Return `make(setting)`, cached across tasks. Each worker caches only the latest result."""
    return make(setting)


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each a few megabytes unless one text is larger."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = (np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1).tolist()
    yield from map(slice, [0, *split_indices], [*split_indices, len(texts)])
    # Workers are reused across tasks and would otherwise retain the peak memory of earlier jobs.
    release_freed_memory()


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
) -> Column:
    """Apply `batch_fn` to slices of `text_col` in an Arrow UDF, passing nulls as empty strings."""
    ship_library(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_in_slices, return_type)(coalesce(text_col, lit("")))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose i-th list is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
