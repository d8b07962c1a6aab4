"""Convert documents to sets of shingles (hashed word n-grams), sorted by ascending corpus-wide document frequency.

Documents are hash-partitioned into shards, and shingles are partitioned into the same number of hash ranges. Each
shard sends each range its distinct hashes and their counts as one packed row, and receives a one-byte rarity score
per hash. A shingle is therefore shuffled once per shard regardless of how many documents contain it, and no task
holds more than one shard or range in memory.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.arrays import (
    split_on_whitespace,
    from_buffers,
    lengths_to_offsets,
    iter_slices,
    to_buffers,
)
from demandloom.llm.expressions import text_or_empty
from demandloom.shipping import ship_package

SHARD_BYTES = 8 * 1024**2
_ROW_BYTES = 128

# The rarity score is stored in the bits above the hash, so sorting shingles as integers puts the rarest first.
_HASH_BITS = 56
_COUNTED_BITS = 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "range": pa.int64(),
        "hashes": pa.binary(),
        "counts": pa.binary(),
    }
)
_RARITIES_SCHEMA = pa.schema(
    {"shard": pa.int64(), "range": pa.int64(), "rarities": pa.binary()}
)
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "grams": pa.list_(pa.int64()),
    }
)


def frequency_ordered_shingles(
    texts: DataFrame,
    ngram_size: int,
    threshold: Fraction,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the shingle set `size` and the shared shingles (`grams`, rarest first) for each `doc_id`, `text` row.

    Shingles unique to a row would sort first and are omitted. If they alone rule out reaching the similarity
    `threshold` with any other row, both `grams` and `digest` (the hash used to detect identical sets) are null.
    """
    ship_package(texts.sparkSession)
    texts = texts.select("doc_id", text_or_empty("text").alias("text"))
    num_shards = math.ceil(
        (texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1)
        / shard_bytes
    )
    sharded = texts.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(num_shards))
    )
    counts = sharded.groupBy("shard").applyInArrow(
        lambda docs: _count_shingles(docs, ngram_size, num_shards),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    rarities = counts.groupBy("range").applyInArrow(
        _compute_rarities, from_arrow_schema(_RARITIES_SCHEMA)
    )
    cogrouped = (
        sharded.toDF(*sharded.columns)
        .groupBy("shard")
        .cogroup(rarities.groupBy("shard"))
    )
    return cogrouped.applyInArrow(
        lambda docs, shard_rarities: _sort_shingles_by_rarity(
            docs, shard_rarities, ngram_size, threshold
        ),
        from_arrow_schema(_SETS_SCHEMA),
    )


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text.

    A text with fewer than `ngram_size` words yields a single shingle, or none if it has no words.
    """
    text_indices, tokens = split_on_whitespace(pc.ascii_lower(texts))
    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[tokens.indices.to_numpy()]
    lengths = np.bincount(text_indices, minlength=len(texts))
    padding = np.where(lengths > 0, np.maximum(ngram_size - lengths, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(lengths), padding), 0)

    shingles = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        shingles ^= shingles >> 32
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _ODD_MULTIPLIER
    shingles = (shingles >> 64 - _HASH_BITS).view(np.int64)
    spans = pairwise(lengths_to_offsets(lengths + padding).tolist())
    return [
        _sorted_unique(shingles[start : max(stop - ngram_size + 1, start)])
        for start, stop in spans
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _shingle_documents(docs: pa.Table, ngram_size: int) -> list[np.ndarray]:
    batches = (
        chunk[row_slice]
        for chunk in docs["text"].chunks
        for row_slice in iter_slices(chunk)
    )
    return [
        shingles for texts in batches for shingles in shingle_sets(texts, ngram_size)
    ]


def _count_shingles(docs: pa.Table, ngram_size: int, num_ranges: int) -> pa.Table:
    """Count each shingle's document frequency within a shard, returning one packed row per hash range.

    Within a range, hashes are identified by their low bits. A collision can only overestimate a frequency.
    """
    shingles, counts = np.unique(
        np.concatenate(_shingle_documents(docs, ngram_size)), return_counts=True
    )
    range_ids, sizes = np.unique(
        (shingles >> _COUNTED_BITS) * num_ranges >> _HASH_BITS - _COUNTED_BITS,
        return_counts=True,
    )
    packed = (
        from_buffers(values.astype(np.uint32), lengths_to_offsets(sizes))
        for values in (shingles, counts)
    )
    return pa.table(
        [pa.repeat(docs["shard"][0], len(range_ids)), range_ids, *packed],
        schema=_COUNTS_SCHEMA,
    )


def _compute_rarities(counted: pa.Table) -> pa.Table:
    """Compute rarity scores: 0 for a shingle in a single row, plus 3 for each doubling of its document frequency."""
    hashes, offsets = to_buffers(counted["hashes"].combine_chunks())
    counts, _ = to_buffers(counted["counts"].combine_chunks())
    _, shingle_indices = np.unique(hashes.view(np.uint32), return_inverse=True)
    rarities = (
        3 * np.log2(np.bincount(shingle_indices, counts.view(np.uint32)))
    ).astype(np.uint8)[shingle_indices]
    return pa.table(
        [counted["shard"], counted["range"], from_buffers(rarities, offsets // 4)],
        schema=_RARITIES_SCHEMA,
    )


def _sort_shingles_by_rarity(
    docs: pa.Table, shard_rarities: pa.Table, ngram_size: int, threshold: Fraction
) -> pa.Table:
    doc_shingles = _shingle_documents(docs, ngram_size)
    sizes = [len(shingles) for shingles in doc_shingles]
    rarities, _ = to_buffers(
        shard_rarities.sort_by("range")["rarities"].combine_chunks()
    )
    _, shingle_indices = np.unique(np.concatenate(doc_shingles), return_inverse=True)
    digests, sorted_shingles = [], []
    for shingles, doc_rarities in zip(
        doc_shingles,
        np.split(rarities[shingle_indices], np.cumsum(sizes)[:-1]),
        strict=True,
    ):
        shared_indices = np.flatnonzero(doc_rarities)
        can_match = (
            0
            < len(shingles) * threshold.numerator
            <= len(shared_indices) * threshold.denominator
        )
        digests.append(xxhash.xxh3_128_digest(shingles) if can_match else None)
        sorted_shingles.append(
            np.sort(
                doc_rarities[shared_indices].astype(np.int64) << _HASH_BITS
                | shingles[shared_indices]
            )
            if can_match
            else None
        )
    return pa.table(
        [docs["doc_id"], sizes, digests, sorted_shingles], schema=_SETS_SCHEMA
    )
