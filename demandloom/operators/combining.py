"""Helpers for combining DataFrames: unions, summary joins and skew-aware lookup joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from demandloom.workspace import materialize

BROADCAST_BYTES = 64 * 1024**2

# A key is hot if it accounts for more than 1 / HOT_KEYS of the rows, so this also bounds the number of hot keys.
HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, adding each DataFrame's name in a leading column."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def expand_scopes(rows: DataFrame, dimension: str) -> DataFrame:
    """Emit each row with `scope` and `member` set to 'all', and again for its `dimension` value if not null."""
    overall_scope = struct(lit("all").alias("scope"), lit("all").alias("member"))
    member_scope = struct(lit(dimension).alias("scope"), col(dimension).alias("member"))
    return (
        rows.select(inline(array(overall_scope, member_scope)), "*")
        .drop(dimension)
        .dropna(subset="member")
    )


def attach(rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the columns of a summary that has one row per group.

    Without grouping keys, the summary must have at most one row and is added as a scalar subquery instead of a join.
    """
    if by:
        return rows.join(summary, list(by), "left")
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan a DataFrame to check whether it is small enough to broadcast; planner estimates can be far off."""
    var_sizes = [
        f"octet_length(string(`{name}`))"
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = [
        str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)),
        *(f"coalesce({size}, 0)" for size in var_sizes),
    ]
    total_bytes = df.selectExpr(f"sum({' + '.join(row_bytes)})").first()[0]
    return (total_bytes or 0) <= limit_bytes


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in the materialized `keys_df`, using a hash join to avoid sorting them.

    Keys within the session's broadcast threshold are broadcast. Otherwise each task holds only its partition of them.
    """
    can_broadcast = fits_broadcast(
        keys_df, keys_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    build_side = broadcast(keys_df) if can_broadcast else keys_df.hint("shuffle_hash")
    return rows.join(build_side, keys_df.columns, "left_semi").select(*rows.columns)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    limit_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup table with unique keys onto rows whose join keys may be skewed.

    A small lookup is broadcast. For a large one, only the hot keys' entries are broadcast, so their rows are
    not shuffled. The remaining rows, now free of skew, go through a shuffle join.
    """
    keys = list(keys)
    if fits_broadcast(lookup, limit_bytes):
        return rows.join(broadcast(lookup), keys, "left")
    counts = rows.groupBy(*keys).count()
    frequent_keys = counts.filter(
        col("count") > counts.agg(F.sum("count")).scalar() / HOT_KEYS
    ).select(*keys)
    hot_keys = broadcast(materialize(frequent_keys))
    hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
    hot_joined = rows.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, "left")
    return hot_joined.unionByName(
        rows.join(hot_keys, keys, "left_anti").join(lookup, keys, "left")
    )
