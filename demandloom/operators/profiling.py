"""Data profiling for any table with a flat schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from demandloom.functions.numeric import percent, total
from demandloom.operators.combining import union_by_name
from demandloom.operators.distributions import describe
from demandloom.workspace import materialize

_STATISTICS = {
    "mean_value": "double",
    "std_value": "double",
    "min_value": "double",
    "q1": "double",
    "median": "double",
    "q3": "double",
    "max_value": "double",
    "top_value": "string",
    "top_count": "bigint",
}


def profile_table(table: DataFrame) -> DataFrame:
    """Return one row per column with its type and counts, plus summary statistics if numeric or its mode otherwise.

    All columns are unpivoted into one value field per data type, so their values are counted in a single pass.
    """
    fields = {
        dtype: f"value_{i}"
        for i, dtype in enumerate(dict.fromkeys(dtype for _, dtype in table.dtypes))
    }

    def to_struct(name: str, col_type: str) -> Column:
        typed = (
            lit(F.col(name) if dtype == col_type else None)
            .cast(dtype)
            .alias(fields[dtype])
            for dtype in fields
        )
        return struct(lit(name).alias("column_name"), *typed)

    counts = materialize(
        count_duplicates(
            table.select(inline(array(*(to_struct(*col) for col in table.dtypes))))
        )
    )
    stats = union_by_name(
        _profile_values(counts.withColumnRenamed(field, "value"))
        for field in fields.values()
    )
    missing_stats = {
        name: lit(None).cast(dtype)
        for name, dtype in _STATISTICS.items()
        if name not in stats.columns
    }
    row_count = counts.agg((total("copies") / len(table.columns)).cast("long")).scalar()
    names, dtypes = map(lit, map(list, zip(*table.dtypes, strict=True)))
    schema_df = table.sparkSession.tvf.explode(map_from_arrays(names, dtypes)).toDF(
        "column_name", "data_type"
    )
    count_cols = ["non_null", "distinct_values"]
    profile = schema_df.join(
        stats.withColumns(missing_stats), "column_name", "left"
    ).fillna(0, count_cols)
    return profile.select(
        *schema_df.columns, row_count.alias("row_count"), *count_cols, *_STATISTICS
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Return the columns that contain nulls, ranked by null count."""
    null_count = F.col("row_count") - F.col("non_null")
    return (
        _column_counts(table)
        .filter(null_count > 0)
        .select(
            "column_name",
            null_count.alias("missing_count"),
            percent(null_count, "row_count").alias("missing_pct"),
            row_number()
            .over(Window.orderBy(null_count.desc(), "column_name"))
            .alias("rank"),
        )
    )


def null_patterns(table: DataFrame) -> DataFrame:
    """Count the rows for each combination of null columns, formatted as a comma-separated list."""
    pattern = concat_ws(",", *(when(isnull(name), name) for name in table.columns))
    return table.groupBy(pattern.alias("missing_columns")).agg(
        count("*").alias("row_count")
    )


def count_duplicates(table: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`. Nulls compare equal."""
    return table.groupBy(*table.columns).agg(count("*").alias("copies"))


def _column_counts(table: DataFrame) -> DataFrame:
    """Return each column's data type, row count and non-null count, computed in a single pass."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count(name).alias("non_null"),
        )
        for name, dtype in table.dtypes
    )
    counts = table.agg(
        count("*").alias("row_count"), array(*column_stats).alias("columns")
    )
    return counts.select("row_count", inline("columns")).select(
        "column_name", "data_type", "row_count", "non_null"
    )


def _profile_values(df: DataFrame) -> DataFrame:
    counts = df.select(
        "column_name", "value", F.col("copies").alias("frequency")
    ).filter(isnotnull("value"))
    if isinstance(counts.schema["value"].dataType, NumericType):
        stats = describe(counts, ["column_name"]).withColumnRenamed(
            "value_count", "non_null"
        )
        return stats.withColumnsRenamed(
            {name: f"{name}_value" for name in ("mean", "std", "min", "max")}
        )
    return counts.groupBy("column_name").agg(
        F.sum("frequency").alias("non_null"),
        count("*").alias("distinct_values"),
        min_by("value", struct(-F.col("frequency"), "value"))
        .cast("string")
        .alias("top_value"),
        F.max("frequency").alias("top_count"),
    )
