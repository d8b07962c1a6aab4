"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from demandloom.llm.queries import vocabulary_path

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "ends in blanks   ",
    "  it's   they'll \n\n go 12 345,6 (ok)!?  \n",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "日本語のテキスト \N{IDEOGRAPHIC SPACE}空白 🙂🙂 a\N{NO-BREAK SPACE} b \N{EM SPACE}c \x85d",
    "nul\x00byte \x1c\x1f separators <|endoftext|> special",
    "12345 !!! ???",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row kept score digest text_sha256 node rank size group token_ids host rule vector value path start".split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_rows(*texts: str) -> list[tuple]:
    """Return (id, text) rows: the edge cases, `texts`, a very long text, a duplicated row and a row with a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, random_text(0, 60_000), "this row is repeated"]
        )
    )
    return [*rows, rows[-1], (None, "this row has no id")]


def document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row, strict=False)) for row in rows], DOCUMENTS
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).repartition(num_partitions)


def write_data_dir(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def bytes_to_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return reference token ids by encoding each full text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
