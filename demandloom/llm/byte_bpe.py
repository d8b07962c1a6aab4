"""Byte-level BPE with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandloom.llm.arrays import TOKEN_ID, apply_in_slices
from demandloom.llm.expressions import text_or_empty

# The GPT-2 pre-tokenization pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode White_Space characters, which \s matches in the split pattern. Python's \s matches four more.
_WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A transition from non-whitespace to whitespace is a safe split point: no match spans it or looks past it.
_SAFE_BOUNDARY = re.compile(f"(?<=[^{_WHITESPACE}])[{_WHITESPACE}]")


@dataclass(frozen=True)
class BytePairCodec:
    """BPE tokenizer that holds the rank file contents, which are serialized to executors with each task.

    Texts longer than `chunk_chars` are encoded in chunks, which bounds tiktoken's buffers without changing the IDs.
    """

    rank_file: bytes = field(repr=False)
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, path: str, chunk_chars: int = chunk_chars) -> Self:
        return cls(Path(path).read_bytes(), chunk_chars)

    @property
    def vocabulary_size(self) -> int:
        return _load_encoding(self.rank_file, SPLIT_PATTERN).n_vocab

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs. Special token strings are treated as ordinary text."""
        return pa.array(
            [b"".join(self._encoded_chunks(text)) for text in texts.to_pylist()],
            pa.binary(),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each ID sequence to raw bytes, which may be invalid UTF-8 because a token can end mid-character."""
        decode = _load_encoding(self.rank_file, SPLIT_PATTERN).decode_bytes
        id_lists = (
            np.frombuffer(ids or b"", TOKEN_ID).tolist()
            for ids in token_ids.to_pylist()
        )
        return pa.array(map(decode, id_lists), pa.binary())

    def _encoded_chunks(self, text: str) -> Iterator[bytes]:
        for chunk, pattern in self._chunks(text):
            ids = _load_encoding(self.rank_file, pattern).encode_to_numpy(
                chunk, disallowed_special=()
            )
            yield ids.astype(TOKEN_ID, copy=False).tobytes()

    def _chunks(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield consecutive chunks of a text, each paired with its split pattern."""
        # A long whitespace run is a single match, but matching it with SPLIT_PATTERN overflows tiktoken's regex stack.
        long_whitespace = f"(?<![{_WHITESPACE}])([{_WHITESPACE}]{{{self.chunk_chars},}})(?![^{_WHITESPACE}])"
        for index, part in enumerate(
            re.split(long_whitespace, text) if len(text) > self.chunk_chars else [text]
        ):
            if index % 2:
                yield part, "(?s).+"
                continue
            start = 0
            while boundary := _SAFE_BOUNDARY.search(part, start + self.chunk_chars):
                yield part[start : boundary.start()], SPLIT_PATTERN
                start = boundary.start()
            yield part[start:], SPLIT_PATTERN


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add or replace `output_column` with the token IDs of each full text, as little-endian 32-bit integers.

    Null and empty texts produce no IDs. All rows, including duplicates, and other columns are kept without a shuffle.
    """
    return docs.withColumn(
        output_column,
        apply_in_slices(
            docs.sparkSession, codec.encode, text_or_empty(text_column), "binary"
        ),
    )


def decode_tokens(
    df: DataFrame,
    codec: BytePairCodec,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add or replace the binary `output_column` with the bytes decoded from the token IDs.

    Null decodes to empty bytes. An out-of-vocabulary ID fails the job.
    """
    return df.withColumn(
        output_column,
        apply_in_slices(df.sparkSession, codec.decode, col(ids_column), "binary"),
    )


@lru_cache(maxsize=4)
def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
