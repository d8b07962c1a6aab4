"""Read and parse delivered CSV files, where column order varies by file and records may be malformed.

Deliveries are represented as one row per line: a `file_name`, that file's `header` and a `record`. Each file has
one row with a null record, so that files without records are still tracked.
"""

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat_ws,
    count,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from demandloom.functions.parsing import csv_fields, csv_text, parse_as
from demandloom.operators.combining import lookup_join
from demandloom.sources.filesystem import SharedPath
from demandloom.sources.schemas import Table
from demandloom.workspace import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class ConflictingDeliveryError(ValueError):
    """Raised when the same file name is delivered with different contents, so deduplicating would lose data."""


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob pattern. Large files are split across tasks.

    `file_name` is the path relative to the base directory, which is the directory before the first wildcard.
    """
    raw_lines = spark.read.text(path, lineSep="\n")
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    record = regexp_replace("value", rf"\A{BYTE_ORDER_MARK}|\r\z", "").alias("record")
    lines = materialize(
        raw_lines.select(
            _relative_file_name(spark, path), line_position, record
        ).filter("record != ''")
    )
    headers = lines.groupBy("file_name").agg(
        F.min("place").alias("top"),
        _parse_header(min_by("record", "place")).alias("header"),
    )
    data_record = when(col("place") != col("top"), col("record")).alias("record")
    return lookup_join(lines, materialize(headers), ["file_name"]).select(
        "file_name", "header", data_record
    )


def split_into_lines(files: DataFrame) -> DataFrame:
    """Split files given as `file_name` and `content` rows into lines, deduplicating repeated files."""
    has_conflict = expr("min(xxhash64(content)) < max(xxhash64(content)) AS differ")
    duplicates = (
        files.groupBy("file_name")
        .agg(count("*").alias("copies"), has_conflict)
        .filter("copies > 1")
    )
    if duplicate := duplicates.orderBy(desc("differ")).first():
        if duplicate.differ:
            raise ConflictingDeliveryError(
                f"{duplicate.file_name} was delivered with different contents"
            )
        deduplicated = files.join(duplicates, "file_name", "left_semi").dropDuplicates(
            ["file_name"]
        )
        files = files.join(duplicates, "file_name", "left_anti").unionByName(
            deduplicated
        )
    lines = array_remove(
        split(regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", ""), r"\r?\n"), ""
    )
    with_header = files.select("file_name", lines.alias("lines")).withColumn(
        "header", _parse_header(get("lines", 0))
    )
    exploded = with_header.select(
        "file_name", "header", posexplode_outer("lines").alias("place", "record")
    )
    return exploded.select(
        "file_name", "header", when(col("place") > 0, col("record")).alias("record")
    )


def parse_deliveries(lines: DataFrame, table: Table) -> DataFrame:
    """Parse lines into typed records, mapping columns by each file's header.

    In addition to `file_name` and the table's columns, each row has the raw `record`, its `problems` (the
    columns that fail to parse, or are required but empty) and `is_valid`. Unparseable values become null.
    """

    def get_field(name: str) -> Column:
        return get(
            "fields", array_position("header", table.heading(name)).cast("int") - 1
        )

    records = (
        lines.dropna(subset="record")
        .withColumn("fields", csv_fields(col("record")))
        .withColumns({f"{name}_field": get_field(name) for name in table.columns})
        .withColumns(
            {f"{name}_text": csv_text(col(f"{name}_field")) for name in table.columns}
        )
        .withColumns(
            {
                name: parse_as(col(f"{name}_text"), data_type)
                for name, data_type in table.columns.items()
            }
        )
    )
    invalid_cols = (
        when(
            isnull(name) & (isnotnull(f"{name}_text") | (name in table.required)), name
        )
        for name in table.columns
    )
    validated = records.select(
        "file_name",
        *table.columns,
        "record",
        concat_ws(",", *invalid_cols).alias("problems"),
    )
    return validated.withColumn("is_valid", col("problems") == "")


def _parse_header(line: Column) -> Column:
    return transform(csv_fields(line), csv_text)


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    base_path = SharedPath(
        spark,
        "/".join(
            takewhile(lambda part: not re.search(r"[*?\[{]", part), path.split("/"))
        )
        or ".",
    )
    depth = len(re.findall("[^/]+", base_path.uri())) - base_path.is_file()
    relative_path = regexp_replace("_metadata.file_path", f"^([^/]+/+){{{depth}}}", "")
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")
