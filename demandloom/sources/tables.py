"""Read input tables from Parquet or from CSV with a header, applying their declared schemas."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_count,
    regexp_replace,
    when,
)

from demandloom.functions.parsing import parse_as
from demandloom.sources.filesystem import SharedPath
from demandloom.sources.schemas import DAY, Table
from demandloom.workspace import new_scratch_path

# Embedded quotes are escaped by doubling, and whitespace around a field is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
_TIME_OF_DAY = r"[ T]\d\d:\d\d(:\d\d(\.\d+)?)?\z"


class MalformedRecordError(ValueError):
    """Raised when a CSV record has more or fewer fields than its header."""


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's Parquet path within a data directory."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory. The stored types must match the declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_table(
    spark: SparkSession, path: str, table: Table, multi_line: bool | None = None
) -> DataFrame:
    """Read a CSV or Parquet file or directory, resolving columns by name.

    CSV is parsed once and staged as Parquet in the checkpoint directory. Parsing is strict: the job fails on a wrong
    field count, an unparseable value, an empty key or headers that differ between files. For files of unknown
    quality use `sources.deliveries`, which quarantines invalid records. A time component after a date is ignored.

    Quoted fields may contain line breaks. Such a file is not splittable, so if `multi_line` is None, the input is
    first scanned for a line that ends inside quotes.
    """
    if not _is_csv(spark, path):
        parquet_df = spark.read.parquet(path)
        typed_columns = (
            col(table.heading(name)).cast(dtype).alias(name)
            for name, dtype in table.columns.items()
        )
        return parquet_df.select(*typed_columns)
    if multi_line is None:
        multi_line = (
            not spark.read.text(path)
            .filter(regexp_count("value", lit('"')) % 2 == 1)
            .isEmpty()
        )
    strict_options = {
        "mode": "FAILFAST",
        "columnPruning": False,
        "enforceSchema": False,
    }
    raw_df = spark.read.options(
        **CSV_DIALECT, **strict_options, multiLine=multi_line
    ).csv(path)
    staging_path = new_scratch_path(spark, table.name)
    try:
        raw_df.select(
            *(_parse_strict(table, name) for name in table.columns)
        ).write.parquet(staging_path)
    except (Py4JJavaError, PySparkException) as error:
        if match := re.search("Malformed CSV record: (.*)", str(error)):
            raise MalformedRecordError(
                f"{path} has a record with a wrong number of fields: {match[1]}"
            ) from error
        raise
    return spark.read.schema(table.schema).parquet(staging_path)


def stream_table(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Create a streaming DataFrame from a directory of incoming Parquet files, or from a single file."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and glob patterns.
        path = f"{path[:-1]}[{path[-1]}]"
    # The default maxFileAge skips files over a week older than the newest, which would drop late-arriving files.
    return reader.option("maxFileAge", "36500d").parquet(path)


def _is_csv(spark: SparkSession, path: str) -> bool:
    return path.lower().endswith(_CSV_SUFFIXES) or SharedPath(spark, path).holds(
        f"*{{{','.join(_CSV_SUFFIXES)}}}"
    )


def _parse_strict(table: Table, name: str) -> Column:
    text = col(table.heading(name))
    if table.columns[name] == DAY:
        text = regexp_replace(text, _TIME_OF_DAY, "")
    error_message = concat(
        lit(f"Cannot read {table.name}.{name}: "), coalesce(text, lit("it is empty"))
    )
    must_parse = lit(True) if name in table.required else text.isNotNull()
    return coalesce(
        parse_as(text, table.columns[name]),
        when(must_parse, raise_error(error_message)),
    ).alias(name)
