"""Store a tokenized corpus as bit-packed files sorted by document id, with a manifest that lists them.

Each task attempt writes to unique file names, and only files from attempts that Spark accepted are added to the
manifest. Executor loss and speculative execution can therefore only leave orphaned files, which are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.arrays import from_buffers, iter_slices
from demandloom.llm.expressions import text_or_empty
from demandloom.llm.subwords import Encoder, encode_with_end
from demandloom.llm.token_format import (
    TokenBlock,
    TokenFile,
    bits_per_token,
    write_token_file,
)
from demandloom.operators.ordering import running_totals
from demandloom.shipping import ship_package
from demandloom.sources.filesystem import SharedPath
from demandloom.workspace import checkpoint_and_cleanup

MANIFEST = "manifest"
BLOCKS_PER_FILE = 256

_MANIFEST_INT_COLUMNS = (
    "partition",
    "number",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
_FILES_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_MANIFEST_INT_COLUMNS, pa.int64())
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    blocks_per_file: int = BLOCKS_PER_FILE,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids at the minimum bit width for the vocabulary.

    A null or empty text is stored as just `end_id`. All rows are written, including duplicates, sorted by ascending
    integer id with nulls last and ties broken by a hash of the text. Other columns are ignored. Empty input produces
    an empty manifest. `folder` must be on storage shared by all executors and must not already contain a manifest.
    """
    spark = docs.sparkSession
    output_path = SharedPath(docs.sparkSession, folder)
    if output_path.holds(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    ship_package(spark)
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Range partitioning makes an extra pass to sample its input, so sort before tokenizing.
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    bits = bits_per_token(max(encoder.vocabulary_size, end_id + 1))
    write = partial(
        _write_partition, output_path.uri(), encoder, end_id, bits, blocks_per_file
    )
    files = checkpoint_and_cleanup(
        sorted_texts.mapInArrow(write, from_arrow_schema(_FILES_SCHEMA))
    )
    with_totals = running_totals(
        files, ["partition", "number"], {"tokens": col("n_tokens")}
    )
    manifest = with_totals.select(
        *files.columns, (col("running_tokens") - col("n_tokens")).alias("start")
    )
    manifest.drop("partition", "number").write.parquet(str(output_path / MANIFEST))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `file`, with `first_doc_id`, `last_doc_id`, `n_documents`, `n_tokens` and `start`.

    `start` is the file's global token offset.
    """
    return spark.read.parquet(str(SharedPath(spark, folder) / MANIFEST))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`."""
    ship_package(spark)
    files = read_manifest(spark, folder).select("file", "start")
    read = partial(_read_files, SharedPath(spark, folder).uri())
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def _write_partition(
    folder: str,
    encoder: Encoder,
    end_id: int,
    bits: int,
    blocks_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_block(rows: pa.RecordBatch) -> TokenBlock:
        token_ids, offsets = encode_with_end(encoder, rows["text"], end_id)
        return TokenBlock(
            token_ids, np.diff(offsets), rows["doc_id"].drop_null().to_numpy().copy()
        )

    partition_id = TaskContext.get().partitionId()
    blocks = (
        encode_block(batch[row_slice])
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )
    for file_index, first_block in enumerate(blocks):
        file_name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.bin"
        write_token_file(
            f"{folder}/{file_name}",
            chain([first_block], islice(blocks, blocks_per_file - 1)),
            bits,
        )
        with TokenFile(f"{folder}/{file_name}") as token_file:
            id_range = (
                token_file.doc_ids[[0, -1]] if len(token_file.doc_ids) else (None, None)
            )
            entry = (
                file_name,
                partition_id,
                file_index,
                *id_range,
                len(token_file.document_starts) - 1,
                len(token_file),
            )
        yield pa.record_batch([[value] for value in entry], schema=_FILES_SCHEMA)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with TokenFile(f"{folder}/{entry['file']}") as token_file:
            null_ids = pa.nulls(
                len(token_file.document_starts) - 1 - len(token_file.doc_ids),
                pa.int64(),
            )
            doc_ids = pa.concat_arrays([pa.array(token_file.doc_ids), null_ids])
            for start_doc, stop_doc in pairwise(
                np.searchsorted(token_file.document_starts, token_file.block_starts)
            ):
                offsets = token_file.document_starts[start_doc : stop_doc + 1]
                token_ids = from_buffers(
                    token_file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                columns = [
                    doc_ids[start_doc:stop_doc],
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)
