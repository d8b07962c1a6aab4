"""Ranks, running totals and samples that avoid sorting a whole table or group in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from demandloom.workspace import materialize

type Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, order: Order, amounts: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<name>` (up to and including the row) and `overall_<name>` for each amount, per group.

    Rows are range-partitioned so that a large group is spread over many tasks. Each partition is summed
    independently, then offset by the totals of the preceding partitions. The partitions are checkpointed
    because their bounds are sampled, and the sums and offsets must use the same bounds.

    `order` must not have ties within a group, and the `by` columns must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    partition_window = Window.partitionBy(*by, "_slice")
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = {
        f"running_{name}": F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    if partitioned.rdd.getNumPartitions() == 1:
        # Spark fit all rows into a single partition, so no offsets are needed.
        overall = {
            f"overall_{name}": F.sum(amount).over(partition_window)
            for name, amount in amounts.items()
        }
        return partitioned.withColumns(running | overall).drop("_slice")

    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned.groupBy(*by, "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.select(
        *by,
        "_slice",
        *(
            coalesce(F.sum(name).over(offset_window), lit(0)).alias(
                f"_before_running_{name}"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"overall_{name}") for name in amounts),
    )
    with_offsets = partitioned.withColumns(running).join(
        offsets, [*by, "_slice"], "left"
    )
    return with_offsets.select(
        *df.columns,
        *((col(f"_before_{name}") + col(name)).alias(name) for name in running),
        *(f"overall_{name}" for name in amounts),
    )


def with_rank(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add `rank`, each row's 1-based position in its group."""
    counted = running_totals(df, order, {"rows": lit(1)}, by)
    return counted.select(*df.columns, col("running_rows").cast("int").alias("rank"))


def top_k(df: DataFrame, k: int, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `k` rows of each group, with their `rank`.

    For a small `k`, Spark keeps only the top `k` rows per group in each task before the shuffle. Above the
    window group limit threshold, all rows are ranked with the range-partitioned `with_rank`.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(df, order, by).filter(col("rank") <= k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int = 50_000, seed: int = 42
) -> DataFrame:
    """Return a uniform sample without replacement that depends only on the rows' unique keys and the seed.

    The rows with the smallest hashes are selected. A threshold twelve standard deviations above the expected
    cutoff filters rows before the shuffle, so little more than the sample reaches the final sort.
    """
    key_hash = xxhash64(lit(seed), *keys)
    fraction = try_divide(
        lit(size + 12 * math.sqrt(size) + 100), df.agg(count("*")).scalar()
    )
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(size)
    )
