import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from demandloom.llm.packing import (
    assemble_sequences,
    pack_multi_pass,
    pack_documents,
    pack_sum_of_squares,
)
from demandloom.llm.queries import packed_sequences, vocabulary_path
from demandloom.llm.subwords import SubwordTokenizer
from tests.llm.corpus import (
    ids_to_bytes,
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
def tokenizer():
    return SubwordTokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def assert_contiguous_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_each_bin_assignment_minimizes_sum_of_squares():
    def compute_sum_of_squares(gaps, bin_id, length):
        remaining_gaps = [gap - length * (i == bin_id) for i, gap in enumerate(gaps)]
        return sum(
            count**2 for gap, count in Counter(remaining_gaps).items() if 0 < gap < 12
        )

    lengths = np.random.default_rng(0).integers(1, 13, 400)
    gaps = [12]
    for length, bin_id in zip(lengths, pack_sum_of_squares(lengths, 12), strict=True):
        costs = [
            compute_sum_of_squares(gaps, i, length)
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        assert gaps[bin_id] >= length and compute_sum_of_squares(
            gaps, bin_id, length
        ) == min(costs)
        gaps[bin_id] -= length
        if gaps[-1] < 12:
            gaps.append(12)


@pytest.mark.parametrize(
    ("length", "bins"), [(100, 15), (700, 120), (1000, 150), (1500, 300), (4096, 600)]
)
def test_equal_lengths_use_minimum_number_of_bins(length, bins):
    assert pack_multi_pass(np.full(600, length), 4096).max() + 1 == bins


def test_mixed_lengths_use_near_optimal_number_of_bins():
    lengths = -np.sort(
        -(np.random.default_rng(1).lognormal(6, 1.1, 12_000).astype(int) % 4096 + 1)
    )
    bin_loads = np.bincount(pack_multi_pass(lengths, 4096), lengths)
    assert bin_loads.max() <= 4096
    assert len(bin_loads) <= 1.001 * math.ceil(lengths.sum() / 4096)


def test_query_splits_only_long_documents_and_packs_every_chunk(spark, tmp_path):
    rows = edge_case_rows("a " * 4095, "a " * 4096, "a " * 8191)
    expected = [
        (doc_id, start // 4096, start, len(chunk), zlib.crc32(ids_to_bytes(chunk)))
        for (doc_id, _), ids in zip(
            rows,
            reference_token_ids("word_bpe_49k.json", (text for _, text in rows)),
            strict=True,
        )
        for start in range(0, len(ids) + 1, 4096)
        for chunk in [[*ids, 1][start : start + 4096]]
    ]
    chunks = packed_sequences(
        spark, write_data_dir(tmp_path, documents=document_table(rows))
    ).collect()
    assert row_multiset(chunk[:5] for chunk in chunks) == row_multiset(expected)
    assert len(assert_contiguous_sequences(chunks, 4096)) == math.ceil(
        sum(chunk.length for chunk in chunks) / 4096
    )


def test_grouped_packing_is_partition_invariant_and_assembles_into_sequences(
    spread_spark, tokenizer
):
    def run_packing(n_partitions):
        docs = documents(
            spread_spark,
            [(doc_id, random_text(doc_id, doc_id % 23)) for doc_id in range(300)],
            n_partitions,
        )
        return pack_documents(
            with_conflicting_columns(docs),
            tokenizer,
            end_id=1,
            capacity=64,
            group_bytes=12_000,
        )

    assert row_multiset(run_packing(1)) == row_multiset(run_packing(5))
    sequences = assert_contiguous_sequences(run_packing(2).collect(), 64)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 3
    assembled = {
        row.sequence_id: (row.token_ids, row.doc_ids)
        for row in assemble_sequences(run_packing(2)).collect()
    }
    assert assembled == {
        sequence_id: (
            b"".join(chunk.token_ids for chunk in chunks),
            [chunk.doc_id for chunk in chunks],
        )
        for sequence_id, chunks in sequences.items()
    }


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, end_id=1).collect() == []
