"""Exact deduplication that avoids skew by keeping the most duplicated texts out of the shuffle.

Misra-Gries summaries identify a bounded set of candidate heavy-hitter digests. The candidates are counted exactly,
and the ID to keep for each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side. All other
digests are shuffled, and none accounts for more than 1 / (`counters` + 1) of the rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    sha2,
    struct,
)

from demandloom.llm.expressions import lower_ascii
from demandloom.shipping import ship_package
from demandloom.workspace import materialize

MISRA_GRIES_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = MISRA_GRIES_COUNTERS,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained row's ID), `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared ignoring ASCII case, and null is treated as empty. Exactly one row per group is kept: the
    one with the largest ID, with null IDs ranked lowest and ties broken arbitrarily. Other columns are ignored,
    and empty input returns no rows.
    """
    digests = materialize(docs.select(_dedup_columns(id_column, text_column)))
    joined_df = _join_heavy_hitters(digests, find_heavy_hitters(digests, counters))
    hot_key_duplicates = joined_df.filter("beaten").withColumns(
        {"keep_id": col("winner"), "kept": lit(False)}
    )
    digest_window = Window.partitionBy("text_sha256")
    shuffled_df = joined_df.filter(~col("beaten")).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "kept": _is_first_of_group(),
            "group_size": coalesce("group_size", count("*").over(digest_window)),
        }
    )
    return hot_key_duplicates.unionByName(shuffled_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = MISRA_GRIES_COUNTERS,
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving all input columns regardless of their names."""
    hashed_df = docs.select(
        *_dedup_columns(id_column, text_column), struct("*").alias("row")
    )
    heavy_hitters = find_heavy_hitters(materialize(hashed_df.drop("row")), counters)
    candidates = _join_heavy_hitters(hashed_df, heavy_hitters).filter(~col("beaten"))
    return (
        candidates.withColumn("kept", _is_first_of_group())
        .filter("kept")
        .select("row.*")
    )


def find_heavy_hitters(
    digests: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Find every duplicated `text_sha256` that accounts for more than 1 / (`counters` + 1) of the rows.

    Each is returned with its exact `group_size` and its largest ID as `winner`. Merging summaries preserves the
    guarantee that such a digest is among the top `counters` by count (Agarwal et al., "Mergeable summaries", 2012).
    This also bounds the size of both broadcasts.
    """
    ship_package(digests.sparkSession)
    summaries = digests.select("text_sha256").mapInArrow(
        partial(_misra_gries_summary, counters), "text_sha256 string, n long"
    )
    top_digests = (
        summaries.groupBy("text_sha256")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"))
        .limit(counters)
    )
    candidates = digests.join(broadcast(top_digests), "text_sha256", "left_semi")
    exact_counts = candidates.groupBy("text_sha256").agg(
        count("*").alias("group_size"), F.max("doc_id").alias("winner")
    )
    return materialize(
        exact_counts.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def _misra_gries_summary(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's Misra-Gries summary. On overflow, decrement all counts by the (`counters` + 1)-th largest."""
    summary = pa.table(
        {"text_sha256": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            [batch["text_sha256"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        merged = (
            pa.concat_tables([summary, batch_counts])
            .group_by("text_sha256", False)
            .aggregate([("n", "sum")])
        )
        counts = merged["n_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table(
            [merged["text_sha256"], counts], schema=summary.schema
        ).filter(counts > 0)
    yield from summary.to_batches()


def _dedup_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        col(id_column).alias("doc_id"),
        sha2(lower_ascii(text_column), 256).alias("text_sha256"),
    ]


def _join_heavy_hitters(df: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Broadcast join the heavy hitters and flag matched rows whose ID differs from `winner` as `beaten`."""
    is_duplicate = col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(
        col("winner")
    )
    return df.join(broadcast(heavy_hitters), "text_sha256", "left").withColumn(
        "beaten", is_duplicate
    )


def _is_first_of_group() -> Column:
    return (
        row_number().over(
            Window.partitionBy("text_sha256").orderBy(desc_nulls_last("doc_id"))
        )
        == 1
    )
