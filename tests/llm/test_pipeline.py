import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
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


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, tmp_path
):
    # The credential is a dummy test value.
    texts = {doc_id: random_text(doc_id, 150) for doc_id in range(6)}
    texts |= {
        10: None,
        11: "404 !!!",
        12: texts[1].upper(),
        13: f"{texts[2]} w7",
        14: "w1 password=c81e7a02d94fb6e315",
    }
    rows = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    input_df = docs = with_conflicting_columns(documents(spark, [*rows, rows[0]]))
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        cleaned_df = docs
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    assert doc_ids_by_stage[:2] == [
        [0, 0, 1, 2, 3, 4, 5, 12, 13, 14],
        [0, 2, 3, 4, 5, 12, 13, 14],
    ]
    assert doc_ids_by_stage[2:] == [[0, 2, 3, 4, 5, 12, 14]] * 3
    assert row_multiset(cleaned_df.filter("doc_id != 14")) <= row_multiset(input_df)
    assert cleaned_df.filter("doc_id = 14").select("text", "n_chars").first() == (
        "w1 password=[SECRET]",
        20,
    )
    (ids,) = reference_token_ids("word_bpe_49k.json", ["w1 password=[SECRET]"])
    assert bytes_to_ids(docs.filter("doc_id = 14").first().token_ids) == [*ids, 1]


def test_pipeline_handles_sample_data_and_edge_cases(spark, sample_dir, tmp_path):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_cases = document_table(
        (None if doc_id is None else -1 - doc_id, text, "en")
        for doc_id, text in edge_case_rows()
    )
    data_dir = write_data_dir(
        tmp_path,
        documents=pa.concat_tables([sample.cast(edge_cases.schema), edge_cases]),
    )
    doc_id_counts = row_multiset(
        corpus_pipeline.run(spark, data_dir).filter("piece = 0").select("doc_id")
    )
    assert set(doc_id_counts.values()) == {1}
    assert (None,) in doc_id_counts and (-1,) not in doc_id_counts
    assert (
        0.8 * len(sample)
        < sum((doc_id,) in doc_id_counts for doc_id in sample["doc_id"].to_pylist())
        < len(sample)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path, documents=document_table([]))
        ).collect()
        == []
    )
