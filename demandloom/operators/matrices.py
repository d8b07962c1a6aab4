"""Two-way tables in long format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode


def complete_matrix(
    cells: DataFrame, row_axis: DataFrame, column_axis: DataFrame
) -> DataFrame:
    """Return one row per combination of the two axes, with values from `cells` or nulls where missing.

    Each axis is a single column of distinct values. The column axis is collected into one array, so its
    cardinality must be bounded, e.g. the months of the year or a top ten.
    """
    (row_key,), (column_key,) = row_axis.columns, column_axis.columns
    column_values = column_axis.agg(collect_list(column_key)).scalar()
    grid = row_axis.select(row_key, column_values.alias(column_key)).withColumn(
        column_key, explode(column_key)
    )
    return grid.join(cells, [row_key, column_key], "left").select(*cells.columns)
