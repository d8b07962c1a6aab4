import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex

from demandloom.llm.language_id import (
    ORDERS,
    filter_by_language,
    identify_languages,
    train_language_model,
)
from demandloom.llm.queries import document_languages
from demandloom.workspace import shared_folder
from tests.llm.corpus import (
    row_multiset,
    write_data_dir,
    document_table,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

LABELLED = [
    (
        1,
        "The weather is nothing that the others think about, and the thing is working.",
        "en",
    ),
    (
        2,
        "Die Zeitung und die Rechnung sind schön, und die Wohnung ist schwer zu finden.",
        "de",
    ),
    (3, "Это простой русский текст, и это хорошая погода.", "ru"),
    (4, None, "en"),
    (5, "no language is given", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(with_conflicting_columns(documents(spark, LABELLED)))


def reference_language_id(text):
    """Return the predicted language and its score using per-word n-gram backoff."""

    def tokenize(text):
        return [
            word
            for word in regex.findall(r"[\pL\pM]+", (text or "").lower())
            if regex.search(r"\pL", word)
        ]

    def extract_features(word, order):
        padded = f" {word} " if order > 1 else word
        return (
            [padded[start : start + order] for start in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    counts = {
        order: {
            lang: Counter(
                f for word in tokenize(sample) for f in extract_features(word, order)
            )
            for _, sample, lang in LABELLED[:3]
        }
        for order in ORDERS
    }
    log_scores = dict.fromkeys(["de", "en", "ru"], 0.0)
    n_scored_words = 0
    for word in tokenize(text):
        for order, by_language in counts.items():
            if known_features := [
                f
                for f in extract_features(word, order)
                if any(f in freqs for freqs in by_language.values())
            ]:
                unseen_prob = 0.1 / max(freqs.total() for freqs in by_language.values())
                for lang, freqs in by_language.items():
                    log_scores[lang] += sum(
                        math.log(freqs[f] / freqs.total() or unseen_prob)
                        for f in known_features
                    ) / len(known_features)
                n_scored_words += 1
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, n_scored_words / len(tokenize(text)) / sum(
        math.exp(log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )


@pytest.mark.parametrize(
    "text",
    [
        "the",
        "is ist",
        "Bedeutung",
        "thinking, die!",
        "хорошо",
        "e",
        "xq 日本 und",
        "日本語",
    ],
)
def test_scores_match_per_word_backoff_reference(model, text):
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    language, score = reference_language_id(text)
    assert (prediction["lang_pred"], prediction["score"]) == (
        language,
        pytest.approx(score, rel=1e-5),
    )


def test_unseen_words_are_classified_by_character_ngrams(model):
    predictions = model.predict(
        pa.array(["Bedeutung Schule", "rethinking whether", "простая"])
    ).to_pylist()
    assert [row["lang_pred"] for row in predictions] == ["de", "en", "ru"]


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    rows = edge_case_rows("\N{COMBINING ACUTE ACCENT}", "x" * 300_000)
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = identify_languages(docs, model)
    assert row_multiset(
        predictions.drop("lang_pred", "score", "n_words")
    ) == row_multiset(docs.drop("score"))
    for row in predictions.collect():
        assert (row.lang_pred == "und") == (not regex.search(r"\pL", row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_filter_keeps_full_rows_in_requested_languages(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, "the thing"), (2, "die Zeitung"), (3, "日本語"), (4, "42"), (5,)],
        )
    )
    assert row_multiset(filter_by_language(docs, model)) == row_multiset(
        docs.filter("doc_id <= 2")
    )
    assert row_multiset(filter_by_language(docs, model, ["de"])) == row_multiset(
        docs.filter("doc_id = 2")
    )


@pytest.mark.parametrize("max_features", [600_000, 4 * len(ORDERS)])
def test_filter_drops_gibberish_and_unseen_languages_in_known_script(
    spark, max_features
):
    # The gibberish is synthetic test data.
    unwanted_rows = [
        (20, "xkqzv wrtplm jhgfd qwrtz bnmvc plokij"),
        (21, "Huomenna menemme kauppaan ostamaan maitoa"),
    ]
    clean_rows = [
        (10, "Others are thinking about the weather"),
        (11, "Die Bedeutung ist schwer"),
        (12, "明天天气很好"),
    ]
    docs = documents(
        spark, [*LABELLED[:3], (4, "今天天气不错", "zh"), *clean_rows, *unwanted_rows]
    )
    filtered_df = filter_by_language(
        docs, train_language_model(docs, max_features=max_features)
    )
    assert row_multiset(filtered_df) == row_multiset(docs.filter("doc_id < 20"))


def test_model_is_pruned_to_most_frequent_features(spark):
    pruned_model = train_language_model(
        documents(spark, LABELLED), max_features=3 * len(ORDERS)
    )
    assert sorted(pruned_model.features[0].to_pylist()) == ["die", "the", "это"]


def test_model_too_large_for_one_task_still_scores_with_all_features(spark, model):
    pruned_model = train_language_model(
        documents(spark, LABELLED), max_features=3 * len(ORDERS)
    )
    rows = edge_case_rows(
        "is ist",
        "Bedeutung",
        "the thinking, die!",
        "хорошо",
        "e",
        "xq 日本 und und",
        "𐐨ing",
    )
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = identify_languages(docs, pruned_model)
    assert row_multiset(
        predictions.drop("lang_pred", "score", "n_words")
    ) == row_multiset(docs.drop("score"))
    for row in predictions.collect():
        (expected,) = model.predict(pa.array([row.text or ""])).to_pylist()
        assert row[-3:] == (
            expected["lang_pred"],
            pytest.approx(expected["score"]),
            expected["n_words"],
        )


def test_scoring_many_rare_words_keeps_checkpoint_size_bounded(
    spark, tmp_path, monkeypatch
):
    # The words are synthetic test data.
    rng = random.Random(0)
    texts = [
        " ".join("".join(rng.choices("abcd", k=12)) for _ in range(100))
        for _ in range(1000)
    ]
    docs = documents(
        spark, [(n, text, ["xx", "yy", None][n % 3]) for n, text in enumerate(texts)]
    )
    monkeypatch.setattr("demandloom.workspace.shared_folder", lambda _: str(tmp_path))
    original_dir = shared_folder(spark)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        predictions = (
            identify_languages(docs, train_language_model(docs, max_features=600))
            .orderBy("doc_id")
            .collect()
        )
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)
    checkpoint_bytes = sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
    assert 0 < checkpoint_bytes < 3 * sum(map(len, texts))
    expected = train_language_model(docs).predict(pa.array(texts)).to_pylist()
    assert [(row.lang_pred, row.score) for row in predictions] == [
        (row["lang_pred"], pytest.approx(row["score"])) for row in expected
    ]


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert row_multiset(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == {("und", 0.0): 2}
    assert row_multiset(filter_by_language(docs, empty_model)) == row_multiset(
        docs.filter("doc_id = 1")
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = document_languages(spark, sample_dir).collect()
    assert row_multiset(row[:2] for row in predictions) == row_multiset(
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in labels
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            (n, "hidden", "xx")
            if zlib.crc32(str(n).encode()) % 5 == 0
            else (n, "shown", "en")
        )
        for n in range(30)
    ]
    predictions = document_languages(
        spark,
        write_data_dir(tmp_path, documents=document_table([*rows, (None, "shown")])),
    )
    assert row_multiset(predictions.select("lang_pred")) == {("en",): 31}
