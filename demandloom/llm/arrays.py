"""Helpers for processing Arrow arrays of texts and token IDs in Spark tasks.

Token ID columns are binary, holding little-endian unsigned 32-bit integers readable with `np.frombuffer(ids, "<u4")`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from demandloom.shipping import ship_package

TOKEN_ID = np.dtype("<u4")

# Processing a text uses tens of times its size in memory, so tasks process their batches in slices.
SLICE_BYTES = 2 * 1024**2


def iter_slices(values: pa.Array, limit_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole strings, each at most `limit_bytes` plus the size of its last string."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // limit_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def apply_in_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
) -> Column:
    """Apply `func` to a string or binary column as an Arrow UDF, one slice at a time."""
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[batch_slice]) for batch_slice in iter_slices(batch))

    # Mark the UDF nondeterministic so that a filter on the result does not evaluate it a second time.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`. Offsets are measured in elements of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def split_on_whitespace(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts on ASCII whitespace and return each word's text index and the dictionary-encoded words, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        words.filter(non_empty).dictionary_encode(),
    )
