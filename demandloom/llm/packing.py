"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed to minimize the sum
of N(g)^2. This keeps many gap sizes available, so later pieces can find an exact fit. Pieces are hash-partitioned
into groups of bounded size, each a sample of the length distribution, and the groups are packed in parallel.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.arrays import from_buffers, run_indices_and_positions, iter_slices
from demandloom.llm.expressions import text_or_empty
from demandloom.llm.subwords import Encoder, encode_with_end
from demandloom.shipping import ship_package

# Target text size per group, including a fixed per-row overhead. Each group wastes about one sequence in thousands.
GROUP_BYTES = 32 * 1024**2
_ROW_BYTES = 128

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length`, `token_ids`, `sequence_id` and `offset`.

    Every document ends with `end_id`, which is the only token for null or empty text. Only documents longer than
    `capacity` are split, into full pieces and a remainder. Pieces in a sequence are contiguous from offset 0. Every
    row is packed, including duplicates and rows with a null integer id; pieces of equal length are placed in id
    order. Other columns are ignored, and empty input returns no rows. The result is independent of partitioning.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    pieces = texts.mapInArrow(
        partial(_split_into_pieces, encoder, end_id, capacity),
        from_arrow_schema(_PIECES_SCHEMA),
    )
    pieces = pieces.withColumn("draw", xxhash64("doc_id", "piece", "token_ids"))
    groups = pieces.withColumn(
        "group", pmod("draw", lit(math.ceil(total_bytes / group_bytes)))
    ).groupBy("group")
    output_schema = (
        from_arrow_schema(_PIECES_SCHEMA)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return groups.applyInArrow(
        lambda group: _pack_group(group, capacity), output_schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, with the `doc_ids` and `lengths` of its pieces for attention masks."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, tolerance: int = 0
) -> np.ndarray:
    """Pack `lengths` in input order and return the bin index of each. Ties go to the tightest fit.

    A bin with at most `tolerance` remaining capacity is closed and excluded from the sum of squares.
    """
    gap_counts = np.zeros(capacity + 1, np.int32)
    bins_by_gap = defaultdict(list)
    num_bins = 0
    assignments = np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        gaps = np.append(
            np.flatnonzero(gap_counts[length:capacity] > 0) + length, capacity
        )
        cost_delta = np.where(
            gaps - length > tolerance, 2 * gap_counts[gaps - length] + 1, 0
        )
        cost_delta[:-1] -= 2 * gap_counts[gaps[:-1]] - 1
        gap = int(gaps[cost_delta.argmin()])
        if gap == capacity:
            bin_idx, num_bins = num_bins, num_bins + 1
        else:
            bin_idx = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap - length > tolerance:
            bins_by_gap[gap - length].append(bin_idx)
            gap_counts[gap - length] += 1
        assignments[i] = bin_idx
    return assignments


def pack_multi_pass(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Run `pack_sum_of_squares`, then repeatedly repack the items in open bins with an increasing tolerance.

    A single pass leaves its remaining gaps unfilled, and penalizes gaps that no item can fill even when they are
    unavoidable. Each repacking is accepted unless it needs more bins.
    """
    assignments = pack_sum_of_squares(lengths, capacity)
    tolerance = 0
    while tolerance < capacity and assignments.max() >= math.ceil(
        lengths.sum() / capacity
    ):
        is_open = capacity - np.bincount(assignments, lengths) > tolerance
        in_open_bin = is_open[assignments]
        repacked = assignments.copy()
        repacked[in_open_bin] = len(is_open) + pack_sum_of_squares(
            lengths[in_open_bin], capacity, tolerance
        )
        used_bins, renumbered = np.unique(repacked, return_inverse=True)
        if len(used_bins) <= len(is_open):
            assignments = renumbered
        tolerance = 2 * tolerance or 1
    return assignments


def _split_into_pieces(
    encoder: Encoder, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        token_ids, offsets = encode_with_end(encoder, rows["text"], end_id)
        doc_idx, piece_idx = run_indices_and_positions(
            (np.diff(offsets) + capacity - 1) // capacity
        )
        boundaries = np.append(offsets[doc_idx] + piece_idx * capacity, len(token_ids))
        columns = [
            rows["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            np.diff(boundaries),
            from_buffers(token_ids, boundaries),
        ]
        yield pa.record_batch(columns, schema=_PIECES_SCHEMA)


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    order = pc.sort_indices(
        group,
        [("length", "descending"), ("doc_id", "ascending"), ("draw", "ascending")],
    )
    order = order.to_numpy()
    lengths = group["length"].to_numpy()
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    bin_loads = np.zeros_like(lengths)
    bins[order] = pack_multi_pass(lengths[order], capacity)
    for piece_idx in order.tolist():
        offsets[piece_idx] = bin_loads[bins[piece_idx]]
        bin_loads[bins[piece_idx]] += lengths[piece_idx]
    sequence_ids = group["group"][0].as_py() << 32 | bins
    return (
        group.select(_PIECES_SCHEMA.names)
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )
