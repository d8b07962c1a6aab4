"""Detect and mask credentials using only DataFrame and SQL functions.

High-recall patterns generate candidates, and a random forest trained on labelled findings filters out false
positives. The forest is compiled to a column expression, so texts are scanned and masked per row without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    inline,
    length,
    lit,
    transform,
    when,
)

from demandloom.functions.binding import let
from demandloom.llm.expressions import constant
from demandloom.llm.secret_examples import generate_example_snippets
from demandloom.llm.secret_features import features, kind, segments
from demandloom.models.forest import TreeArrays
from demandloom.workspace import materialize

MASK = "[SECRET]"

_FINDING_COLUMNS = ("value", "before", "after", "path")
_TREE_SCHEMA = "struct<feature: array<int>, threshold: array<double>, low: array<int>, high: array<int>, value: array<double>>"


@dataclass(frozen=True)
class SecretFilter:
    """Random forest classifier for candidate secrets. Each leaf votes 1 for a secret or 0 for a false positive."""

    trees: Sequence[TreeArrays]
    depth: int

    @classmethod
    def of(cls, forest: RandomForestClassificationModel) -> Self:
        return cls(
            [TreeArrays.parse(tree.toDebugString) for tree in forest.trees],
            forest.getMaxDepth(),
        )

    def probability(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the fraction of trees that classify the candidate as a secret."""
        tree_dicts = [
            {name: array.tolist() for name, array in tree._asdict().items()}
            for tree in self.trees
        ]

        def predict_tree(tree: Column, feature_values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = feature_values[tree.feature[node]] <= tree.threshold[node]
                return when(is_low, tree.low[node]).otherwise(tree.high[node])

            return tree.value[
                aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            ]

        def sum_votes(feature_values: Column) -> Column:
            forest = constant(tree_dicts, f"array<{_TREE_SCHEMA}>")
            return aggregate(
                forest,
                lit(0.0),
                lambda acc, tree: acc + predict_tree(tree, feature_values),
            )

        return let(features(value, before, after, path), sum_votes) / len(self.trees)


def generate_synthetic_findings(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate labelled findings from synthetic snippets.

    Add reviewed rows from `scan_secrets` to adapt the filter to a specific corpus.
    """
    snippets = materialize(generate_example_snippets(spark, seed=seed))
    candidates = snippets.select(
        "planted", "path", "is_secret", inline(segments(col("text")))
    ).filter("value != ''")
    return candidates.select(
        *_FINDING_COLUMNS,
        expr("is_secret AND contains(value, right(planted, 6)) AS is_secret"),
    )


def train_secret_filter(
    findings: DataFrame, num_trees: int = 40, max_depth: int = 12, seed: int = 42
) -> SecretFilter:
    """Fit the random forest on findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    Rows without a value or a label are ignored. Raises `ValueError` unless the remaining rows contain both classes.
    """
    labelled = findings.filter("value != '' AND is_secret IS NOT NULL")
    feature_vector = array_to_vector(features(*map(col, _FINDING_COLUMNS)))
    train_df = materialize(
        labelled.select(
            feature_vector.alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
    )
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("The findings must include both secrets and false positives")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
    )
    return SecretFilter.of(classifier.fit(train_df))


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Return one row per candidate secret, with `doc_id`, `start`, `length`, `kind`, `probability` and `is_secret`.

    Texts are scanned in full. `start` is a zero-based character offset, and `min_probability` is inclusive. The
    output also includes `value`, `before`, `after` and `path` for review, so it is as sensitive as the input.

    Null or empty texts have no candidates, and a null path is treated as unknown. Duplicate rows produce duplicate
    findings, and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    source_columns = col(id_column).alias("doc_id"), _path(path_column).alias("path")
    candidates = docs.select(
        *source_columns, inline(segments(col(text_column)))
    ).filter("value != ''")
    scored = candidates.withColumn(
        "probability", secret_filter.probability(*map(col, _FINDING_COLUMNS))
    )
    return scored.select(
        "doc_id",
        "start",
        length("value").cast("long").alias("length"),
        coalesce(kind(col("value")), lit("generic")).alias("kind"),
        "probability",
        (col("probability") >= min_probability).alias("is_secret"),
        *_FINDING_COLUMNS,
    )


def mask_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    min_probability: float = 0.5,
    text_column: str = "text",
    path_column: str | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects with `mask`, preserving all rows, columns and null texts."""

    def mask_segment(segment: Column) -> Column:
        probability = secret_filter.probability(
            segment.value, segment.before, segment.after, _path(path_column)
        )
        masked = (
            when(segment.value == "", "")
            .when(probability >= min_probability, mask)
            .otherwise(segment.value)
        )
        return concat(segment.plain, masked)

    text = col(text_column)
    return docs.withColumn(
        text_column,
        coalesce(array_join(transform(segments(text), mask_segment), ""), text),
    )


def _path(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")
