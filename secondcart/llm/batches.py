"""Run NumPy kernels on Arrow batches, sliced by byte size to bound memory usage."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
ROW_OVERHEAD_BYTES = 64

# Maps a batch slice to the values of the new columns.
Kernel = Callable[[pa.RecordBatch], Sequence[Any]]


def map_arrow_batches(
    df: DataFrame,
    keep_cols: Sequence[str],
    schema: str,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to ``df``, returning ``keep_cols`` followed by the new columns in ``schema``.

    ``kernel_factory`` is called once per non-empty task, and may load a model or a vocabulary.
    """
    kernel_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [*[df.schema[name] for name in keep_cols], *kernel_schema.fields]
    )
    arrow_types = to_arrow_schema(kernel_schema).types

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_bytes):
                kernel = kernel or kernel_factory()
                arrays = [
                    pa.array(*args)
                    for args in zip(kernel(batch_slice), arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [*batch_slice.select(keep_cols).columns, *arrays],
                    output_schema.names,
                )

    return df.mapInArrow(process_partition, output_schema)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, from 0 to total length."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    lengths: Sequence[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split flat ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``slice_bytes``, not counting the first row of each slice."""
    sizes = np.full(len(batch), ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (pa.string(), pa.large_string()):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1))
    for start, end in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
