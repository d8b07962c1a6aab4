import zlib
from itertools import accumulate

import numpy as np
import pytest

from demandloom.llm.byte_bpe import BytePairCodec
from demandloom.llm.queries import token_file_round_trip, vocabulary_path
from demandloom.llm.token_format import (
    TokenBlock,
    TokenFile,
    bits_per_token,
    pack_bits,
    unpack_bits,
    write_token_file,
)
from demandloom.llm.token_store import read_manifest, read_tokens, write_tokens
from tests.llm.corpus import (
    ids_to_bytes,
    bytes_to_ids,
    row_multiset,
    write_data_dir,
    document_table,
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [
        bits_per_token(size) for size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_lsb_first_at_every_bit_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(2**bits, size=42), 2**bits - 1
    ).astype("<u4")
    packed = pack_bits(ids, bits)
    assert len(packed) == 48 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        token_id << i * bits for i, token_id in enumerate(ids.tolist())
    )
    assert unpack_bits(packed, bits).tolist() == ids.tolist() + [0] * 5


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], "<u4"), 3)


def test_supports_random_access_by_token_range_and_document_id(tmp_path):
    ids = np.arange(100, 141, dtype="<u4")
    path = str(tmp_path / "ids.bin")
    blocks = [
        TokenBlock(ids[:19], np.array([9, 10]), np.array([3, 7])),
        TokenBlock(ids[19:], np.array([21, 1]), np.array([8])),
    ]
    write_token_file(path, blocks, bits=11)
    with TokenFile(path) as token_file:
        for start in range(42):
            assert all(
                token_file.tokens(start, stop).tolist() == ids[start:stop].tolist()
                for stop in range(start, 42)
            )
        assert token_file.document(8).tolist() == ids[19:40].tolist()
        with pytest.raises(KeyError):
            token_file.document(5)
        with pytest.raises(IndexError):
            token_file.tokens(0, 42)


def test_rejects_truncated_file(tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x02")
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(str(tmp_path / "cut.bin"))


def test_round_trip_matches_reference_tokenizer_in_doc_id_order(spread_spark, tmp_path):
    rows = edge_case_rows()
    token_lists = [
        [*ids, 2]
        for ids in reference_token_ids("byte_bpe_50k.json", (text for _, text in rows))
    ]
    offsets = accumulate(map(len, token_lists), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for row, ids, start in zip(rows, token_lists, offsets)
    ]
    result_df = token_file_round_trip(
        spread_spark, write_data_dir(tmp_path, documents=document_table(rows[::-1]))
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_files_roll_over_and_only_files_in_manifest_are_read(spark, codec, tmp_path):
    session = spark.newSession()
    store_dir = tmp_path / "token store"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    docs = with_conflicting_columns(
        documents(session, [(doc_id, random_text(doc_id, 30)) for doc_id in range(40)])
    )
    write_tokens(docs, str(store_dir), codec, end_id=2**17, blocks_per_file=2)
    (store_dir / "tokens-of-a-lost-attempt.bin").write_bytes(b"unfinished")

    stored_rows = read_tokens(session, str(store_dir)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == list(range(40))
    assert [row.start for row in stored_rows[1:]] == list(
        accumulate(row.n_tokens for row in stored_rows[:-1])
    )
    assert read_manifest(session, str(store_dir)).count() == 5
    entry = (
        read_manifest(session, str(store_dir))
        .filter("17 BETWEEN first_doc_id AND last_doc_id")
        .first()
    )
    with TokenFile(str(store_dir / entry.file)) as token_file:
        assert token_file.bits == 18
        assert token_file.document(17).tolist() == bytes_to_ids(
            stored_rows[17].token_ids
        )
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(store_dir), codec, end_id=0)


def test_empty_input_writes_empty_store(spark, codec, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path / "store"), codec, end_id=0)
    assert read_tokens(spark, str(tmp_path / "store")).collect() == []
