"""Jaccard threshold bounds and filters for sets sorted in the same global order (Xiao et al., PPJoin+, 2008)."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, least, lit

SUFFIX_DEPTH = 2


@dataclass(frozen=True)
class JaccardBounds:
    """Filters for a Jaccard threshold. All use integer arithmetic, so a pair exactly at the threshold matches."""

    threshold: Fraction

    def is_enough[Number: (int, Column)](
        self, overlap: Number, left_size: Number, right_size: Number
    ) -> bool | Column:
        """Check whether sets of these sizes meet the threshold when they share `overlap` elements."""
        return (
            overlap * self.threshold.denominator
            >= (left_size + right_size - overlap) * self.threshold.numerator
        )

    def prefix_length(self, size: Column) -> Column:
        """Return the length of the prefix that is guaranteed to share an element with every matching set."""
        scaled_slack = size * (self.threshold.denominator - self.threshold.numerator)
        return call_function("div", scaled_slack, lit(self.threshold.denominator)) + 1

    def passes_length_filter(self, left_size: Column, right_size: Column) -> Column:
        return self.is_enough(least(left_size, right_size), left_size, right_size)

    def passes_positional_filter(self, left: Column, right: Column) -> Column:
        """Check whether two sets can match, given each one's `size` and the `position` of the first shared element."""
        return self.is_enough(
            least(left.size - left.position, right.size - right.position),
            left.size,
            right.size,
        )

    def allowed_difference(self, left_size: int, right_size: int) -> int:
        """Return the maximum symmetric difference size at which two sets still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (left_size + right_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute `linked` for each (`low`, `high`) candidate pair using the suffix filter, then the exact overlap.

        Each input row has a shared `gram`, plus the `size` and shared `grams` of both sides.
        """
        for batch in batches:
            scalar_columns = (
                batch[name].to_pylist() for name in ("gram", "low_size", "high_size")
            )
            linked = [
                self._are_linked(low.values.to_numpy(), high.values.to_numpy(), *rest)
                for low, high, *rest in zip(
                    batch["low_grams"],
                    batch["high_grams"],
                    *scalar_columns,
                    strict=True,
                )
            ]
            yield batch.select(["low", "high"]).append_column(
                "linked", pa.array(linked, pa.bool_())
            )

    def _are_linked(
        self,
        left: np.ndarray,
        right: np.ndarray,
        gram: int,
        left_size: int,
        right_size: int,
    ) -> bool:
        left_suffix = left[left.searchsorted(gram) :]
        right_suffix = right[right.searchsorted(gram) :]
        prefix_diff = abs(left_size - len(left_suffix) - right_size + len(right_suffix))
        if prefix_diff + symmetric_difference_lower_bound(
            left_suffix, right_suffix
        ) > self.allowed_difference(left_size, right_size):
            return False
        return self.is_enough(
            len(np.intersect1d(left, right, assume_unique=True)), left_size, right_size
        )


def symmetric_difference_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = SUFFIX_DEPTH
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted sets, using a few binary searches.

    Both sets are split at a pivot. On each side, they differ by at least the difference in their sizes.
    """
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    mid = len(left) // 2
    lo = right.searchsorted(left[mid])
    hi = right.searchsorted(left[mid], "right")
    diff_below = symmetric_difference_lower_bound(left[:mid], right[:lo], depth - 1)
    return (
        diff_below
        + int(lo == hi)
        + symmetric_difference_lower_bound(left[mid + 1 :], right[hi:], depth - 1)
    )
