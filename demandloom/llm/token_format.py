"""File format for token ids packed at a fixed bit width. Reading does not require a Spark session.

All numbers are little-endian, and those outside the blocks are signed 64-bit integers.

    blocks           whole documents, least significant bit first, padded to a multiple of eight tokens
    block offsets    byte offset of each block
    block starts     token offset of each block, followed by the total token count
    document starts  token offset of each document, followed by the total token count
    document ids     ascending; documents with a null id come last and have no entry
    footer           bits per token, the counts of blocks, documents and document ids, and the magic bytes
"""

import re
import struct
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np
from pyarrow.fs import FileSystem

from demandloom.llm.arrays import TOKEN_ID, lengths_to_offsets

MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<4q8s")

# A group of eight ids is byte-aligned at any bit width, so each position in the group has a fixed shift.
_IDS_PER_GROUP = 8


class TokenBlock(NamedTuple):
    """A block of consecutive documents: concatenated token ids, per-document lengths and non-null document ids."""

    token_ids: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray


def bits_per_token(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every token id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack `ids` at a width of `bits` (1 to 32), zero-padding to a multiple of eight ids."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP).T
    packed = np.zeros((bits, lanes.shape[1]), np.uint8)
    for lane, values in enumerate(lanes):
        byte_offset, shift = divmod(lane * bits, 8)
        num_bytes = (shift + bits + 7) // 8
        packed[byte_offset : byte_offset + num_bytes] |= (
            (values.astype("<u8") << shift).view(np.uint8).reshape(-1, 8).T[:num_bytes]
        )
    return packed.T.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of `pack_bits` into token ids, including any padding."""
    num_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((num_groups, _IDS_PER_GROUP), TOKEN_ID)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(num_groups, "<u8", padded, byte_offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()


def write_token_file(uri: str, blocks: Iterable[TokenBlock], bits: int) -> None:
    """Write one or more blocks, holding only the current block and the index in memory."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as stream:
        block_offsets = []
        block_lengths = []
        doc_lengths = []
        doc_ids = []
        for block in blocks:
            block_offsets.append(stream.tell())
            block_lengths.append(len(block.token_ids))
            doc_lengths.append(block.lengths)
            doc_ids.append(block.doc_ids)
            stream.write(pack_bits(block.token_ids, bits))
        document_starts = lengths_to_offsets(np.concatenate(doc_lengths))
        index = np.concatenate(
            [
                block_offsets,
                lengths_to_offsets(block_lengths),
                document_starts,
                *doc_ids,
            ],
            dtype="<i8",
        )
        stream.write(index.tobytes())
        stream.write(
            _FOOTER.pack(
                bits,
                len(block_offsets),
                len(document_starts) - 1,
                sum(map(len, doc_ids)),
                MAGIC,
            )
        )


class TokenFile:
    """Random-access reader for a token file. Reads only the index and the requested byte ranges."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        index_end = max(self._file.size() - _FOOTER.size, 0)
        footer = self._file.read_at(_FOOTER.size, index_end)
        if not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token file")
        self.bits, num_blocks, num_docs, num_doc_ids, _ = _FOOTER.unpack(footer)
        *section_ends, num_entries = np.cumsum(
            [num_blocks, num_blocks + 1, num_docs + 1, num_doc_ids]
        ).tolist()
        index = np.frombuffer(
            self._file.read_at(8 * num_entries, index_end - 8 * num_entries), "<i8"
        )
        self._block_offsets, self.block_starts, self.document_starts, self.doc_ids = (
            np.split(index, section_ends)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return int(self.block_starts[-1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions `[start, stop)` of this file, which may span documents and blocks."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"Cannot read {start}:{stop} of {len(self)} ids")
        chunks = [np.empty(0, TOKEN_ID)]
        while start < stop:
            block = np.searchsorted(self.block_starts, start, "right") - 1
            count = min(stop, self.block_starts[block + 1]) - start
            group, offset_in_group = divmod(
                start - self.block_starts[block], _IDS_PER_GROUP
            )
            num_groups = (
                offset_in_group + count + _IDS_PER_GROUP - 1
            ) // _IDS_PER_GROUP
            packed = self._file.read_at(
                num_groups * self.bits, self._block_offsets[block] + group * self.bits
            )
            chunks.append(
                unpack_bits(packed, self.bits)[
                    offset_in_group : offset_in_group + count
                ]
            )
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given `doc_id`."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[doc_index : doc_index + 1]:
            raise KeyError(doc_id)
        return self.tokens(*self.document_starts[doc_index : doc_index + 2])


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
