"""Size-based partition counts for operations that hold a partition in memory.

Adaptive query execution never exceeds the session's shuffle partition count, and it coalesces partitions by
compressed size, while a sort or an aggregation needs several times that much memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target one sixteenth of Spark's default file split size per task.
STORED_BYTES_PER_TASK = 8 * 1024**2
_MOST_TASKS_PER_SPLIT = 16


def estimate_partition_count(table: DataFrame) -> int:
    """Estimate the number of partitions needed to aggregate a scanned table, with at least one per input split.

    The result is also capped at a multiple of the split count, since Spark assumes a table of unknown size is huge.
    """
    splits = max(table.rdd.getNumPartitions(), 1)
    stored_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return max(
        splits,
        min(
            math.ceil(stored_bytes / STORED_BYTES_PER_TASK),
            splits * _MOST_TASKS_PER_SPLIT,
        ),
    )


def repartition_by_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scanned table by `keys`, exceeding the session's shuffle partition count if its size requires."""
    conf = table.sparkSession.conf
    # Above this threshold, map tasks would buffer all their rows. Raising it is left to the session config.
    max_partitions = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    num_partitions = min(estimate_partition_count(table), max_partitions)
    if num_partitions > int(conf.get("spark.sql.shuffle.partitions")):
        return table.repartition(num_partitions, *keys)
    return table.repartition(*keys)
