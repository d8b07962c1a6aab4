"""MLlib's random forest as an ensemble member."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import RandomForestRegressor

from demandloom.models.simple import MLlibMember
from demandloom.models.training import MatrixModel, Member, TrainingData, Trial

_DEBUG_STRING_PATTERN = re.compile(
    r"If \(feature (\d+) <= (\S+)\)|Else |Predict: (\S+)"
)

# MLlib adds the partition index to the seed, so sub-forest seeds must differ by more than any partition index.
_SEED_STRIDE = 2**32


class TreeArrays(NamedTuple):
    """A decision tree stored as parallel arrays, with the root at index 0.

    A row goes to the `low` child if its feature value is at most `threshold`, and to `high` otherwise. Leaves point
    to themselves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    @classmethod
    def parse(cls, debug_string: str) -> "TreeArrays":
        """Parse an MLlib tree's `toDebugString`, which lists nodes in pre-order (node, low subtree, high subtree)."""
        nodes, pending_splits = [], []
        for feature, threshold, value in _DEBUG_STRING_PATTERN.findall(debug_string):
            node_index = len(nodes)
            if feature:
                nodes.append(
                    [int(feature), float(threshold), node_index + 1, None, 0.0]
                )
                pending_splits.append(nodes[-1])
            elif value:
                nodes.append([0, 0.0, node_index, node_index, float(value)])
            else:
                pending_splits.pop()[cls._fields.index("high")] = node_index
        return cls(*map(np.array, zip(*nodes, strict=True)))


@dataclass(frozen=True)
class ForestModel(MatrixModel):
    """A fitted forest stored as arrays, so one task can blend it with other ensemble members over successive months."""

    trees: Sequence[TreeArrays]
    depth: int

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        row_indices = np.arange(matrix.shape[1])
        prediction_sum = np.zeros(matrix.shape[1])
        for tree in self.trees:
            node = np.zeros_like(row_indices)
            for _ in range(self.depth):
                is_low = matrix[tree.feature[node], row_indices] <= tree.threshold[node]
                node = np.where(is_low, tree.low[node], tree.high[node])
            prediction_sum += tree.value[node]
        return prediction_sum / max(len(self.trees), 1)


@dataclass(frozen=True)
class RandomForest(Member):
    """Random forest regressor with squared error loss, where each tree is trained on its own bootstrap sample.

    `features_per_split` is MLlib's `featureSubsetStrategy`. MLlib enforces a minimum size on the children rather
    than on the node being split, so the minimum per child is half of `min_split_rows`, rounded down so that a node
    with `min_split_rows` rows can still split.

    The trees are fitted as `groves` parallel sub-forests, each on all rows with its own seed. Unlike adding tasks to
    a single fit, this uses more cores without shuffling more node statistics.
    """

    trees: int = 100
    max_depth: int = 15
    min_split_rows: int = 5
    features_per_split: str = "all"
    groves: int = 4

    def fit(self, data: TrainingData, trials: Sequence[Trial]) -> list[ForestModel]:
        if not data.size:
            return [ForestModel(data.features, [], 0)] * len(trials)
        trees_per_subforest = math.ceil(self.trees / self.groves)
        regressor = RandomForestRegressor(
            numTrees=trees_per_subforest,
            maxDepth=self.max_depth,
            minInstancesPerNode=max(self.min_split_rows // 2, 1),
            featureSubsetStrategy=self.features_per_split,
            # Cache node ids to avoid sending all partially built trees to every task at each level.
            cacheNodeIds=True,
            maxMemoryInMB=48,
        )
        seed_offsets = range(0, self.groves * _SEED_STRIDE, _SEED_STRIDE)
        subforest_trials = [
            replace(trial, seed=trial.seed + offset)
            for trial in trials
            for offset in seed_offsets
        ]
        subforests = (
            fitted.regressor
            for fitted in MLlibMember(regressor).fit(data, subforest_trials)
        )
        parsed_trees = (
            TreeArrays.parse(tree.toDebugString)
            for subforest in subforests
            for tree in subforest.trees
        )
        forests = batched(parsed_trees, self.groves * trees_per_subforest)
        return [
            ForestModel(data.features, trees[: self.trees], self.max_depth)
            for trees in forests
        ]
